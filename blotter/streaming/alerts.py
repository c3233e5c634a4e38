"""Bursts of crimes and busy addresses, found while reports stream in order of their report date.

Bursts keep a little state per reporting district, which expires when no later report can change it. There are far more addresses than districts, so
their recent reports are a table, which each batch reads and replaces.
What both find is stored per batch, in a folder that a replayed batch overwrites: final rows once, and rows that may still change with each batch that
touches their key. Reading takes the latest of those, so stops and restarts change nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from blotter.functions.dates import report_date, valid_hhmm
from blotter.functions.text import normalize_address
from blotter.streaming.runs import _run, _start, crime_file_stream

DAY = 86_400

BURST_GAP = 2 * 3600  # seconds between crimes of one burst, at most
BURST_REPORTS = 2
LATEST_DAYS = 30  # a crime reported later than this belongs to no burst

ALERT_REPORTS = 3
ALERT_DAYS = 30

_BURST = "RPT_DIST_NO int, first_second bigint, last_second bigint, reports bigint, final boolean"
_ALERT = "location string, alert_day int, reports bigint"


def _in_time() -> Column:
    """Crimes with a readable date and time, reported at most 30 days later."""
    delay = F.datediff(report_date("DATE_RPTD"), report_date("DATE_OCC"))
    return F.coalesce(delay.between(0, LATEST_DAYS) & valid_hhmm("TIME_OCC"), F.lit(False))


def _bursts(key: tuple, pages: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Runs of crimes in one district; the state holds the crimes of runs that can still grow."""
    crimes = set(zip(*state.get)) if state.exists else set()
    for page in pages:
        crimes.update(zip(page["second"].tolist(), page["DR_NO"].tolist()))
    runs: list[list[tuple[int, int]]] = []
    for crime in sorted(crimes):
        if runs and crime[0] - runs[-1][-1][0] <= BURST_GAP:
            runs[-1].append(crime)
        else:
            runs.append([crime])
    passed = state.getCurrentWatermarkMs() // 1000
    growing = [run for run in runs if run[-1][0] + BURST_GAP >= passed]
    rows = [(key[0], 0, 0, 0, False)]  # replaces what the district had before, also without a burst
    for run in runs:
        if (reports := len({number for _, number in run})) >= BURST_REPORTS:
            rows.append((key[0], run[0][0], run[-1][0], reports, run not in growing))
    if growing:
        state.update(tuple(list(column) for column in zip(*(crime for run in growing for crime in run))))
        state.setTimeoutTimestamp((max(min(run[-1][0] for run in growing) + BURST_GAP, passed) + 1) * 1000)
    elif state.exists:
        state.remove()
    yield pd.DataFrame(rows, columns=["RPT_DIST_NO", "first_second", "last_second", "reports", "final"])


def _alerts(reports: DataFrame) -> DataFrame:
    """Days on which an address becomes busy, from its reports (location, DR_NO, day).

    A report counts for 30 days, or until its number is reported again. Counts change only where one comes or goes, so their
    running sum tells every day's. The first shuffle is by address and number: a busy address is spread over tasks.
    """
    one = Window.partitionBy("location", "DR_NO").orderBy("day")
    until = F.least(F.col("day") + ALERT_DAYS, F.lead("day").over(one))
    changes = F.array(*(F.struct(day.alias("day"), F.lit(change).alias("change")) for day, change in ((F.col("day"), 1), (F.col("until"), -1))))
    held = F.sum("change").over(Window.partitionBy("location").orderBy("day"))
    return (
        reports.repartition("location", "DR_NO").distinct()
        .withColumn("until", until).select("location", F.inline(changes))
        .groupBy("location", "day").agg(F.sum("change").alias("change"))
        .select("location", F.col("day").alias("alert_day"), held.alias("reports"), "change")
        .filter((F.col("reports") >= ALERT_REPORTS) & (F.col("reports") - F.col("change") < ALERT_REPORTS))
        .drop("change")
    )


def _batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """Store each batch in a folder of its own, which a replay of the batch overwrites."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={epoch_id}")

    return write


def _alert_writer(path: str) -> Callable[[DataFrame, int], None]:
    """Store each batch's alerts, and the reports of the last 30 days for the next batch.

    Recent reports go to two folders in turn, so a replayed batch finds those that it began with.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        recent = lambda epoch: f"{path}/recent/turn={epoch % 2}"
        reports, judged = batch.persist(), None  # read three times
        if epoch_id:
            known = batch.sparkSession.read.schema(batch.schema).parquet(recent(epoch_id - 1))
            judged = known.agg(F.max("day")).first()[0]
            if judged is not None:
                reports = known.union(batch.filter(F.col("day") >= judged))  # more reports of the newest day may still come
        newest = reports.agg(F.max("day")).first()[0]
        reports.filter(F.col("day") >= F.lit(newest) - ALERT_DAYS).distinct().write.mode("overwrite").parquet(recent(epoch_id))
        found = _alerts(reports)
        if judged is not None:
            found = found.filter(F.col("alert_day") >= judged)
        _batch_writer(f"{path}/alerts")(found, epoch_id)
        batch.unpersist()

    return write


def _latest(spark: SparkSession, path: str, schema: str, key: str) -> DataFrame:
    """Final rows, and of each key the others that its latest batch gave."""
    found = spark.read.schema(f"{schema}, batch bigint").parquet(path)
    latest = found.groupBy(key).agg(F.max("batch").alias("latest"))
    return found.join(latest, found[key].eqNullSafe(latest[key])).drop(latest[key]).filter("reports > 0 and (final or batch = latest)")


def start_crime_bursts(
    spark: SparkSession, source: str, checkpoint: str, result_path: str, available_now: bool = True,
    max_files_per_trigger: int | None = None, wait: bool = True, interval: str = "30 seconds", state_partitions: int | None = 8,
) -> list[StreamingQuery]:
    """Find runs of crimes in one reporting district with at most two hours from one to the next.

    Files must arrive in order of report date; rows of one batch may come in any order. Crimes reported more than 30 days late,
    or with an unreadable date or time, belong to no burst and are stored unchanged under ``result_path``/late by a second query.
    A burst is final once every crime that could extend it would be late.
    """
    crimes = crime_file_stream(spark, source, max_files_per_trigger)
    time = F.col("TIME_OCC")
    second = F.unix_date(report_date("DATE_OCC")).cast("bigint") * DAY + F.floor(time / 100) * 3600 + time % 100 * 60
    found = (
        crimes.filter(_in_time()).select("RPT_DIST_NO", "DR_NO", second.alias("second"))
        .withColumn("at", F.timestamp_seconds("second"))
        # A crime in time is at most this much older than the newest one seen before it.
        .withWatermark("at", f"{LATEST_DAYS + 1} days")
        .groupBy("RPT_DIST_NO")
        .applyInPandasWithState(_bursts, _BURST, "seconds array<bigint>, numbers array<bigint>", "update", GroupStateTimeout.EventTimeTimeout)
    )
    bursts = found.writeStream.outputMode("update").foreachBatch(_batch_writer(f"{result_path}/bursts")).option("checkpointLocation", f"{checkpoint}/bursts")
    late = crimes.filter(~_in_time()).writeStream.format("parquet").option("path", f"{result_path}/late").option("checkpointLocation", f"{checkpoint}/late")
    trigger = {"availableNow": True} if available_now else {"processingTime": interval}
    return [_run(_start(spark, w.trigger(**trigger), state_partitions), wait and available_now) for w in (bursts, late)]


def crime_bursts_result(spark: SparkSession, result_path: str) -> DataFrame:
    """Every burst with at least two different reports: its district, first and last time, and number of reports."""
    found = _latest(spark, f"{result_path}/bursts", _BURST, "RPT_DIST_NO")
    times = [F.timestamp_seconds(f"{c}_second").alias(f"{c}_time") for c in ("first", "last")]
    return found.select("RPT_DIST_NO", *times, "reports")


def late_reports(spark: SparkSession, result_path: str) -> DataFrame:
    """The rows that belong to no burst because they came late or have no readable time."""
    return spark.read.parquet(f"{result_path}/late")


def start_address_alerts(
    spark: SparkSession, source: str, checkpoint: str, result_path: str, available_now: bool = True,
    max_files_per_trigger: int | None = None, wait: bool = True, interval: str = "30 seconds", state_partitions: int | None = None,
) -> StreamingQuery:
    """Find the days on which an address gets its third report within 30 days.

    Files must arrive in order of report date; reports of one day may spread over batches. Rows without a readable report date are left out.
    ``state_partitions`` replaces the session's number of shuffle partitions.
    """
    crimes = crime_file_stream(spark, source, max_files_per_trigger)
    reports = crimes.select(
        normalize_address("LOCATION").alias("location"), "DR_NO", F.unix_date(report_date("DATE_RPTD")).alias("day")
    ).filter("day is not null")
    writer = reports.writeStream.foreachBatch(_alert_writer(result_path)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return _run(_start(spark, writer, state_partitions), wait and available_now)


def address_alerts_result(spark: SparkSession, result_path: str) -> DataFrame:
    """One row per unbroken run of busy days of an address: its first day, and the reports counted on it."""
    found = spark.read.schema(_ALERT).parquet(f"{result_path}/alerts/*")
    # Batches that share a day both find its alerts; the later one knows all reports.
    latest = found.groupBy("location", "alert_day").agg(F.max("reports").alias("reports"))
    return latest.select("location", F.date_from_unix_date("alert_day").alias("alert_day"), "reports")
