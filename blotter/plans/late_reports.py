"""How many crimes each month will have once all late reports are in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.dates import report_timestamp
from blotter.plans.sqlparts import CRIMES, OCC_TS, RPTD_TS
from blotter.sources.tables import crime_reports


def _month_number(text: str):
    """Months since year 0 of the earliest readable date of a report."""
    earliest = F.min(report_timestamp(text))
    return (F.year(earliest) * 12 + F.month(earliest) - 1).alias(text)


def expected_reports(crimes: DataFrame) -> DataFrame:
    """Reports per month of occurrence, and how many to expect once every late report has come in.

    A report's delay is the number of months from its earliest DATE_OCC to its earliest DATE_RPTD; reports without either
    date or with a negative delay are left out. From one month of delay to the next, reports grow by the rate seen over
    all months that are old enough to show it (chain ladder). A month's reports are multiplied by the rates still ahead of it.

    The reports are reduced to one row per month and delay. The rates then come from running sums over one row per number of months.
    """
    reports = crimes.groupBy("DR_NO").agg(_month_number("DATE_OCC"), _month_number("DATE_RPTD"))
    cells = (
        reports.filter("DATE_RPTD >= DATE_OCC")
        .groupBy(F.col("DATE_OCC").alias("month"), (F.col("DATE_RPTD") - F.col("DATE_OCC")).alias("delay")).agg(F.count("*").alias("n"))
    )
    latest = cells.agg(F.max(F.col("month") + F.col("delay")).alias("latest"))  # one row
    age = F.col("latest") - F.col("month")
    none = F.lit(0).cast("bigint")
    step = lambda months, known=none, late=none, reported=none: F.struct(
        months.alias("months"), known.alias("known"), late.alias("late"), reported.alias("reported")
    )
    # A report counts as known before k months of delay for each k above its own delay, up to the age of its month.
    steps = cells.join(F.broadcast(latest)).select("latest", F.inline(F.array(
        step(F.col("delay") + 1, known=F.col("n")),
        step(age + 1, known=-F.col("n")),
        step(F.col("delay"), late=F.col("n")),
        step(age, reported=F.col("n")),
    )))
    by_months = steps.groupBy("latest", "months").agg(*(F.sum(c).alias(c) for c in ("known", "late", "reported")))
    so_far = Window.partitionBy("latest").orderBy("months").rowsBetween(Window.unboundedPreceding, 0)
    ahead = Window.partitionBy("latest").orderBy("months").rowsBetween(1, Window.unboundedFollowing)
    month = F.col("latest") - F.col("months")
    return (
        by_months.withColumn("known", F.sum("known").over(so_far))
        .withColumn("growth", F.when((F.col("months") > 0) & (F.col("known") > 0), 1 + F.col("late") / F.col("known")).otherwise(1.0))
        .withColumn("expected", F.col("reported") * F.coalesce(F.product("growth").over(ahead), F.lit(1.0)))
        .filter("reported > 0")
        .select(F.floor(month / 12).cast("int").alias("year"), (month % 12 + 1).cast("int").alias("month"), "reported", "expected")
    )


def late_report_correction(spark: SparkSession, base: str) -> DataFrame:
    """Reports of each month so far, and the number expected once the late ones are in."""
    return expected_reports(crime_reports(spark, base))


LATE_REPORT_CORRECTION_SQL = f"""
WITH reports AS (SELECT DR_NO, min({OCC_TS}) AS occ, min({RPTD_TS}) AS rptd FROM ({CRIMES}) GROUP BY DR_NO),
delays AS (
  SELECT year(occ) * 12 + month(occ) - 1 AS m, year(rptd) * 12 + month(rptd) - year(occ) * 12 - month(occ) AS d
  FROM reports WHERE date_trunc('month', rptd) >= date_trunc('month', occ)
),
latest AS (SELECT max(m + d) AS l FROM delays),
rates AS (
  SELECT k, coalesce(count(*) FILTER (d <= k)::DOUBLE / nullif(count(*) FILTER (d <= k - 1), 0), 1) AS g
  FROM (SELECT unnest(range(1, (SELECT max(d) FROM delays) + 1)) AS k), delays WHERE m <= (SELECT l FROM latest) - k GROUP BY k
)
SELECT CAST(m // 12 AS INTEGER) AS year, CAST(m % 12 + 1 AS INTEGER) AS month, count(*) AS reported,
  count(*) * coalesce((SELECT product(g) FROM rates WHERE k > (SELECT l FROM latest) - m), 1) AS expected
FROM delays GROUP BY m
"""
