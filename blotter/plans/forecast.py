"""Monthly crime counts of each patrol area for the next year, with a test on the last year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.dates import report_date
from blotter.session import shared_dir
from blotter.sources.tables import crime_reports

MAX_YEARS = 5


def monthly_forecast(crimes: DataFrame) -> DataFrame:
    """Per area and month, from 11 months before the latest month with a report to 12 months after it: the count
    (null when still ahead) and its forecast.

    The forecast is the mean of the same month in the years before. How many years, one to five, is what would have
    served all areas best in the year before: forecasts of the last known year know nothing of that year.
    """
    day = report_date("DATE_OCC")
    counts = (
        crimes.select("AREA", (F.year(day) * 12 + F.month(day) - 1).alias("month_no"))
        .filter("month_no is not null").groupBy("AREA", "month_no").agg(F.count("*").alias("reports"))
    ).checkpoint()  # a few thousand rows, read four times below
    span = counts.agg(F.min("month_no").alias("start"), F.max("month_no").alias("latest"))  # one row
    months = (
        counts.select("AREA").distinct().crossJoin(F.broadcast(span))
        .select("*", F.explode(F.sequence(F.lit(-23), F.lit(12))).alias("ahead"))
        .select("AREA", "start", "latest", (F.col("latest") + F.col("ahead")).alias("month_no"),
                F.floor((F.col("ahead") + 23) / 12).alias("block"))  # 0: to choose by, 1: test, 2: ahead
    )
    known = months.join(counts, ["AREA", "month_no"], "left").withColumn(
        "actual", F.when(F.col("month_no") <= F.col("latest"), F.coalesce("reports", F.lit(0)))
    )
    past = counts.select("AREA", F.col("month_no").alias("past_no"), F.col("reports").alias("past"))
    before = (
        known.select("AREA", "month_no", "start", "block", "actual", F.explode(F.sequence(F.lit(1), F.lit(MAX_YEARS))).alias("back"))
        .withColumn("past_no", F.col("month_no") - 12 * F.col("back"))
        .join(past, ["AREA", "past_no"], "left")
        .withColumn("past", F.when(F.col("past_no") >= F.col("start"), F.coalesce("past", F.lit(0))))
    )
    means = (
        before.select("*", F.explode(F.sequence("back", F.lit(MAX_YEARS))).alias("years"))
        .groupBy("AREA", "month_no", "block", "actual", "years").agg(F.coalesce(F.avg("past"), F.lit(0.0)).alias("forecast"))
    )
    best = (
        means.filter("block < 2").groupBy("block", "years").agg(F.sum(F.abs(F.col("forecast") - F.col("actual"))).alias("error"))
        .groupBy((F.col("block") + 1).alias("block")).agg(F.min(F.struct("error", "years"))["years"].alias("years"))
    )
    return means.join(F.broadcast(best), ["block", "years"]).select(
        "AREA", F.floor(F.col("month_no") / 12).cast("int").alias("year"), (F.col("month_no") % 12 + 1).cast("int").alias("month"),
        "actual", "forecast",
    )


def monthly_crime_forecast(spark: SparkSession, base: str) -> DataFrame:
    shared_dir(spark)  # names the folder for checkpoints
    return monthly_forecast(crime_reports(spark, base))
