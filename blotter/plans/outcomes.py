"""How soon after a crime an arrest is made."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.dates import report_date
from blotter.operators.asof import as_of_join
from blotter.operators.shares import percentage
from blotter.plans.sqlparts import CRIMES, OCC_TS, RPTD_TS, pct
from blotter.sources.tables import crime_reports

ARREST_STATUS = ("AA", "JA")
DAYS_AFTER = (30, 90, 365)
PERIOD_DAYS = 366


def arrest_rate_by_age(crimes: DataFrame, days_after: tuple[int, ...] = DAYS_AFTER) -> DataFrame:
    """Per year of occurrence and number of days: the reports old enough to be judged, and the share in arrest by then.

    A report's status on a day is that of its version reported last up to that day. Reports without a readable
    date of occurrence are left out, as are reports whose day lies behind the last report date of all rows.
    """
    dated = crimes.select(
        "DR_NO", "STATUS", F.unix_date(report_date("DATE_OCC")).alias("occurred"), F.unix_date(report_date("DATE_RPTD")).alias("reported")
    )
    last = dated.agg(F.max("reported").alias("last_day"))  # one row
    asked = (
        dated.groupBy("DR_NO").agg(F.min("occurred").alias("occurred"))
        .select("DR_NO", "occurred", F.explode(F.array(*map(F.lit, days_after))).alias("days"))
        .withColumn("day", F.col("occurred") + F.col("days"))
        .join(F.broadcast(last), F.col("day") <= F.col("last_day"))
        .select("DR_NO", "occurred", "days", "day")
    )
    known = as_of_join(asked, dated, ["DR_NO"], "day", "reported", ["STATUS"], PERIOD_DAYS)
    return (
        known.groupBy(F.year(F.date_from_unix_date("occurred")).alias("year"), "days")
        .agg(F.count("*").alias("reports"), F.count_if(F.col("known.STATUS").isin(*ARREST_STATUS)).alias("arrests"))
        .withColumn("Percentage", percentage(F.col("arrests"), F.col("reports")))
    )


def arrest_rate_after_days(spark: SparkSession, base: str) -> DataFrame:
    """Shares of reports in arrest 30, 90 and 365 days after the crime, per year of occurrence."""
    return arrest_rate_by_age(crime_reports(spark, base))


ARREST_RATE_AFTER_DAYS_SQL = f"""
WITH crimes AS (SELECT DR_NO, STATUS, CAST({OCC_TS} AS DATE) AS occ, CAST({RPTD_TS} AS DATE) AS rptd FROM ({CRIMES})),
asked AS (
  SELECT DR_NO, occ, days, occ + CAST(days AS INTEGER) AS day
  FROM (SELECT DR_NO, min(occ) AS occ FROM crimes GROUP BY DR_NO HAVING min(occ) IS NOT NULL), (VALUES (30), (90), (365)) AS d(days)
),
known AS (
  SELECT a.occ, a.days, (
    SELECT c.STATUS FROM crimes c WHERE c.DR_NO = a.DR_NO AND (c.rptd IS NULL OR c.rptd <= a.day)
    ORDER BY c.rptd DESC NULLS LAST, c.STATUS DESC NULLS LAST LIMIT 1
  ) AS status
  FROM asked a WHERE a.day <= (SELECT max(rptd) FROM crimes)
)
SELECT CAST(year(occ) AS INTEGER) AS year, CAST(days AS INTEGER) AS days, count(*) AS reports,
  count(*) FILTER (status IN ('AA', 'JA')) AS arrests,
  {pct("count(*) FILTER (status IN ('AA', 'JA'))", "count(*)")} AS Percentage
FROM known GROUP BY ALL
"""
