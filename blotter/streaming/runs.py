"""Streaming runs over a folder of crime extract files (Parquet, declared schema)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.functions.dates import report_timestamp
from blotter.functions.daypart import day_part
from blotter.operators.shares import share_of_total
from blotter.sources.tables import CRIME_COLUMNS, CRIME_SCHEMA

STREET = "STREET"


def crime_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New extract files in ``folder`` as a stream, read with the declared extract schema."""
    reader = spark.readStream.schema(CRIME_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _snapshot_writer(result_path: str) -> Callable[[DataFrame, int], None]:
    """Write complete results in turn to two folders, so that the one before stays readable meanwhile.

    A batch replayed after a restart goes to the same folder again.
    """
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.withColumn("epoch", F.lit(epoch_id)).write.mode("overwrite").parquet(f"{result_path}/turn={epoch_id % 2}")

    return write


def _latest_snapshot(spark: SparkSession, result_path: str) -> DataFrame:
    both = spark.read.parquet(result_path)
    return both.join(both.agg(F.max("epoch").alias("epoch")), "epoch", "left_semi").drop("epoch", "turn")


SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def _start(spark: SparkSession, writer, state_partitions: int | None) -> StreamingQuery:
    """Start ``writer``; with ``state_partitions`` the query's state is split that many ways.

    The count is recorded in the checkpoint at the first start and reused on restarts. The
    session setting is changed only while the query starts (the query keeps its own copy).
    """
    if state_partitions is None:
        return writer.start()
    old = spark.conf.get(SHUFFLE_PARTITIONS_KEY)
    spark.conf.set(SHUFFLE_PARTITIONS_KEY, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS_KEY, old)


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
    return query


def start_day_part_counts(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    result_path: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    wait: bool = True,
    interval: str = "30 seconds",
    state_partitions: int | None = 4,
) -> StreamingQuery:
    """Maintain street-crime counts per day part in ``result_path``.

    The state is one counter per day part, whatever the input size; every row counts however
    old its dates, so no watermark drops anything. Counts are combined on every task before
    the state shuffle, so a few state partitions serve any input size.
    """
    crimes = crime_file_stream(spark, source, max_files_per_trigger)
    counts = (
        crimes.filter(F.col("PREMIS_DESC") == STREET)
        .groupBy(day_part("TIME_OCC").alias("Day_Part"))
        .agg(F.count(F.lit(1)).alias("Crime_Count"))
    )
    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(_snapshot_writer(result_path))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return _run(_start(spark, writer, state_partitions), wait and available_now)


def day_part_share_result(spark: SparkSession, result_path: str) -> DataFrame:
    """The shares from the maintained counts, largest first."""
    counts = _latest_snapshot(spark, result_path)
    return share_of_total(counts, "Crime_Count", fixed_groups=True).orderBy(F.desc("Crime_Count"), "Day_Part")


def start_monthly_counts(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    result_path: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    wait: bool = True,
    interval: str = "30 seconds",
    state_partitions: int | None = 8,
) -> StreamingQuery:
    """Maintain crime counts per year and month of occurrence in ``result_path``.

    Late rows update their old month: the state holds one counter per month ever seen (a
    few hundred), so it needs no watermark to stay small.
    """
    crimes = crime_file_stream(spark, source, max_files_per_trigger)
    ts = report_timestamp("DATE_OCC")
    counts = crimes.groupBy(F.year(ts).alias("year"), F.month(ts).alias("month")).agg(
        F.count(F.lit(1)).alias("crime_total")
    )
    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(_snapshot_writer(result_path))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return _run(_start(spark, writer, state_partitions), wait and available_now)


def monthly_counts_result(spark: SparkSession, result_path: str) -> DataFrame:
    return _latest_snapshot(spark, result_path)


INGESTED_SCHEMA = f"{CRIME_SCHEMA}, batch BIGINT, report_year INT"


def _report_year() -> Column:
    """The two leading digits of the report number."""
    return F.substring(F.col("DR_NO").cast("string"), 1, 2).cast("int")


def _not_known(rows: DataFrame, known: DataFrame) -> DataFrame:
    """The different ``rows`` that ``known`` lacks; rows are the same when every column is, nulls and NaN included.

    Known rows are told apart by their report number and a hash of all columns, so that only those two are sent to where the
    rows meet. The hash skips nulls, so it also takes in which columns are null.
    """
    number = F.coalesce("DR_NO", F.lit(0)).alias("_number")
    row_hash = F.xxhash64(*CRIME_COLUMNS, *(F.isnull(c) for c in CRIME_COLUMNS)).alias("_hash")
    # Merged, as the size of compressed files says little about that of their hashes: a broadcast of them could be large.
    stored = known.select(number, row_hash).hint("merge")
    new = rows.select(*CRIME_COLUMNS, number, row_hash).join(stored, ["_number", "_hash"], "left_anti")
    different = new.dropDuplicates(["_number", "_hash"])  # in the order of the join, so without another shuffle or sort
    return different.select(*CRIME_COLUMNS).withColumns({c: F.col(c) + 0.0 for c in ("LAT", "LON")})  # -0.0 equals 0.0 and is stored as that


def _new_rows_writer(spark: SparkSession, table_path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, epoch_id: int) -> None:
        years = [row[0] for row in batch.select(_report_year()).distinct().collect()]
        known = _ingested(spark, table_path).filter(F.col("batch") != epoch_id).filter(
            F.col("report_year").isin(years) | F.col("report_year").isNull()
        )
        _not_known(batch, known).withColumn("report_year", _report_year()).write.mode("overwrite").partitionBy("report_year").parquet(
            f"{table_path}/batch={epoch_id}"
        )

    return write


def start_distinct_ingest(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    table_path: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    wait: bool = True,
    interval: str = "30 seconds",
) -> StreamingQuery:
    """Append each distinct input row exactly once to the Parquet table at ``table_path``.

    Rows are the same when every column is equal (nulls and NaN equal themselves). Each batch is compared with the
    stored rows of the report years that it holds, so no state is kept beside the table. It goes to a folder
    named by its number: a batch replayed after a failure replaces what it wrote before.
    """
    # An empty table first, so that the first batch finds one to compare with.
    spark.createDataFrame([], INGESTED_SCHEMA).write.mode("append").partitionBy("batch", "report_year").parquet(table_path)
    crimes = crime_file_stream(spark, source, max_files_per_trigger)
    writer = crimes.writeStream.foreachBatch(_new_rows_writer(spark, table_path)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return _run(writer.start(), wait and available_now)


def _ingested(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(INGESTED_SCHEMA).parquet(table_path)


def ingested_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored rows."""
    return _ingested(spark, table_path).select(*CRIME_COLUMNS)
