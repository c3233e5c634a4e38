"""The CSV files as their publishers name the columns (``DATE OCC``, ``Zip Code``), loaded as the typed tables
that the jobs read."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.sources.files import write_parquet
from blotter.sources.tables import CRIME_EXTRACTS, CRIME_SCHEMA, INCOME_SCHEMA, STATION_SCHEMA, crime_reports, table_path

# Declared columns and field separator of each published file.
PUBLISHED_FILES = {name: (CRIME_SCHEMA, ",") for name in CRIME_EXTRACTS} | {
    "police_stations": (STATION_SCHEMA, ","),
    "income_by_zip": (INCOME_SCHEMA, ";"),
}


def column_name(header: str) -> str:
    """A published header as a column name: ``Date Rptd`` is DATE_RPTD, ``Part 1-2`` is PART_1_2."""
    return re.sub(r"[\W_]+", "_", header.upper()).strip("_")


def read_published_csv(spark: SparkSession, path: str, schema: str, sep: str = ",") -> DataFrame:
    """A headed CSV file with the columns of ``schema``, found by their headers in any order.

    Further columns are ignored. A missing column, two headers for one column, and a value that does not fit
    its type are errors. Empty fields become null; other text stays as written. A folder of part files is read
    as one table; all of them must have the same header.
    """
    reader = spark.read.option("sep", sep).option("escape", '"')
    first = reader.csv(path).first()
    names = [column_name(header or "") for header in first or ()]
    wanted = T.StructType.fromDDL(schema)
    for field in wanted:
        if names.count(field.name) != 1:
            raise ValueError(f"{path}: {names.count(field.name)} headers for column {field.name}")
    # Fields are named by place, since ignored columns may repeat a header or have none.
    types = {field.name: field.dataType for field in wanted}
    placed = T.StructType([T.StructField(f"c{k}", types.get(name, T.StringType())) for k, name in enumerate(names)])
    rows = reader.schema(placed).option("header", True).option("mode", "FAILFAST").csv(path)
    found = rows.select(*[F.col(f"c{names.index(name)}").alias(name) for name in wanted.names])
    texts = [f.name for f in wanted if isinstance(f.dataType, T.StringType)]
    return found.withColumns({name: F.nullif(F.col(name), F.lit("")) for name in texts})


def load_published_files(spark: SparkSession, files: Mapping[str, str], folder: str) -> DataFrame:
    """Store published files as tables under ``folder``, which can then serve as the base folder of every job.

    ``files`` gives the path of each file by table name (see PUBLISHED_FILES). Existing tables are not replaced.
    Returns the rows of both crime tables.
    """
    tables = {name: read_published_csv(spark, path, *PUBLISHED_FILES[name]) for name, path in files.items()}
    for name, table in tables.items():
        write_parquet(table, table_path(folder, name), mode="errorifexists")
    return crime_reports(spark, folder)


def load_published_folder(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """:func:`load_published_files` for a folder that holds ``<table>.csv`` for every table."""
    return load_published_files(spark, {name: f"{source.rstrip('/')}/{name}.csv" for name in PUBLISHED_FILES}, folder)
