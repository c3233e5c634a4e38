"""Rows with a number of their own, for verdicts that must reach each row whatever ids a table has."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_OF_A_FILE = 1 << 40  # more than any file holds


def free_name(name: str, columns: Sequence[str]) -> str:
    """``name``, with as many underscores before it as make it differ from all ``columns``."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def with_row_numbers(docs: DataFrame, path: str, stored: bool = False) -> tuple[DataFrame, str]:
    """The rows with a number that never changes, and the number's column, whose name no other column has.

    The rows are copied to ``path`` (new, on shared storage) with their numbers. Rows ``stored`` in Parquet files
    and passed on as read need no copy: they are numbered by their places in the files, and ``path`` lists the files.
    """
    spark, row = docs.sparkSession, free_name("_row", docs.columns)
    if not stored:
        docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(path)
        return spark.read.parquet(path), row
    file, index, start = (free_name(name, docs.columns) for name in ("_row_file", "_row_index", "_row_start"))
    place = docs.metadataColumn("_metadata")  # also where a column of the data has this name
    placed = docs.select("*", place["file_path"].alias(file), place["row_index"].alias(index))
    number = (F.row_number().over(Window.orderBy(file)) - 1).cast("bigint") * ROWS_OF_A_FILE  # one row per file
    placed.select(file).distinct().select(file, number.alias(start)).write.parquet(path)
    starts = spark.read.parquet(path)
    return placed.join(starts, file).select(*(f"`{c}`" for c in docs.columns), (F.col(start) + F.col(index)).alias(row)), row
