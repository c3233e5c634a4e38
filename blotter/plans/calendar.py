"""Crimes over the calendar: counts per month and year of occurrence, the busiest months,
rankings within months, reporting delays and arrest rates.

Dates are read from the text form ``yyyy MMM dd hh:mm:ss a``; null, empty, placeholder and
impossible dates give a null year and month, which form a group of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.dates import report_date, report_timestamp
from blotter.operators.ranking import rank_within, top_n_per_group
from blotter.operators.shares import count_with_share, percentage
from blotter.plans.sqlparts import CRIMES, OCC_TS, RPTD_TS, pct
from blotter.sources.tables import crime_reports

# Quantile accuracy for percentile_approx: rank error at most 1 / QUANTILE_ACCURACY of the rows.
QUANTILE_ACCURACY = 10000
# Relative standard deviation asked of approximate distinct counts.
DISTINCT_RSD = 0.01
# Status codes that mean an arrest (adult, juvenile).
ARREST_STATUSES = ("AA", "JA")
# A report is late when it comes more than this many days after the occurrence.
LATE_AFTER_DAYS = 30


def with_occurrence_month(crimes: DataFrame) -> DataFrame:
    ts = report_timestamp("DATE_OCC")
    return crimes.withColumns({"year": F.year(ts), "month": F.month(ts)})


def monthly_counts(crimes: DataFrame) -> DataFrame:
    """Rows per year and month of occurrence."""
    return (
        with_occurrence_month(crimes)
        .groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("crime_total"))
    )


def top_months(crimes: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` busiest months of each year, ties kept, ordered by year, count desc, month."""
    ranked = top_n_per_group(monthly_counts(crimes), ["year"], [F.desc("crime_total")], n)
    return ranked.orderBy("year", F.desc("crime_total"), "month")


# The same job in Spark SQL, three chained CTEs over a view of the incident log.
TOP_MONTHS_SPARK_SQL = """
WITH dated AS (
  SELECT try_to_timestamp(DATE_OCC, 'yyyy MMM dd hh:mm:ss a') AS ts FROM {crimes}
),
counted AS (
  SELECT year(ts) AS year, month(ts) AS month, count(*) AS crime_total FROM dated GROUP BY 1, 2
),
ranked AS (
  SELECT year, month, crime_total,
         rank() OVER (PARTITION BY year ORDER BY crime_total DESC) AS ranking
  FROM counted
)
SELECT year, month, crime_total, ranking FROM ranked
WHERE ranking <= {n}
ORDER BY year, crime_total DESC, month
"""


def top_months_sql(spark: SparkSession, crimes: DataFrame, n: int = 3) -> DataFrame:
    """:func:`top_months` written as SQL text; the optimizer gives the same plan."""
    return spark.sql(TOP_MONTHS_SPARK_SQL.replace("{n}", str(int(n))), crimes=crimes)


def top_months_by_area(crimes: DataFrame, n: int = 3) -> DataFrame:
    counted = (
        with_occurrence_month(crimes)
        .groupBy("AREA", "year", "month")
        .agg(F.count(F.lit(1)).alias("crime_total"))
    )
    return top_n_per_group(counted, ["AREA", "year"], [F.desc("crime_total")], n).select(
        "AREA", "year", "month", "crime_total", "ranking"
    )


def top_crime_types_by_year(crimes: DataFrame, n: int = 3) -> DataFrame:
    counted = (
        with_occurrence_month(crimes)
        .groupBy("year", "CRM_CD")
        .agg(F.count(F.lit(1)).alias("crime_total"))
    )
    return top_n_per_group(counted, ["year"], [F.desc("crime_total")], n)


def area_ranks_by_month(crimes: DataFrame) -> DataFrame:
    counted = (
        with_occurrence_month(crimes)
        .groupBy("year", "month", "AREA")
        .agg(F.count(F.lit(1)).alias("crime_total"))
    )
    return rank_within(counted, ["year", "month"], [F.desc("crime_total")])


def counts_by_month_and_type(crimes: DataFrame) -> DataFrame:
    return (
        with_occurrence_month(crimes)
        .groupBy("year", "month", "CRM_CD")
        .agg(F.count(F.lit(1)).alias("crime_total"))
    )


def area_share_by_year(crimes: DataFrame) -> DataFrame:
    dated = crimes.select(F.year(report_timestamp("DATE_OCC")).alias("year"), "AREA")
    return count_with_share(dated, ["year", "AREA"], within=["year"], count_name="crime_total")


def arrest_rates(crimes: DataFrame) -> DataFrame:
    """Share of reports ending in an arrest per patrol area and year of occurrence."""
    arrested = F.coalesce(F.col("STATUS").isin(*ARREST_STATUSES), F.lit(False))
    counted = crimes.groupBy("AREA", F.year(report_timestamp("DATE_OCC")).alias("year")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(arrested).alias("arrests"),
    )
    return counted.withColumn("Percentage", percentage(F.col("arrests"), F.col("reports")))


def _delays(crimes: DataFrame) -> DataFrame:
    occ = report_date("DATE_OCC")
    rptd = report_date("DATE_RPTD")
    return (
        crimes.select("CRM_CD", occ.alias("occ"), rptd.alias("rptd"))
        .filter(F.col("occ").isNotNull() & F.col("rptd").isNotNull())
        .select("CRM_CD", F.year("occ").alias("year"), F.datediff("rptd", "occ").alias("delay"))
    )


def delay_by_year(crimes: DataFrame) -> DataFrame:
    """Reporting delay in days per year of occurrence."""
    return _delays(crimes).groupBy("year").agg(
        F.count(F.lit(1)).alias("reports"),
        F.avg("delay").alias("mean_delay_days"),
        F.max("delay").alias("max_delay_days"),
        F.count_if(F.col("delay") > LATE_AFTER_DAYS).alias("late_reports"),
    )


def delay_quantiles(crimes: DataFrame) -> DataFrame:
    """Approximate median and 95th percentile of the delay per crime code."""
    q = F.percentile_approx("delay", [0.5, 0.95], QUANTILE_ACCURACY)
    return (
        _delays(crimes)
        .groupBy("CRM_CD")
        .agg(F.count(F.lit(1)).alias("reports"), q.alias("q"))
        .select("CRM_CD", "reports", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))
    )


def distinct_reports_by_year(crimes: DataFrame) -> DataFrame:
    """Rows and an approximate count of distinct report numbers per year of report."""
    return crimes.groupBy(F.year(report_timestamp("DATE_RPTD")).alias("year")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("DR_NO", DISTINCT_RSD).alias("reports"),
    )


# Runners over a folder of tables.

def monthly_crime_counts(spark: SparkSession, base: str) -> DataFrame:
    return monthly_counts(crime_reports(spark, base))


def top_months_per_year(spark: SparkSession, base: str) -> DataFrame:
    return top_months(crime_reports(spark, base))


def top_months_per_year_sql(spark: SparkSession, base: str) -> DataFrame:
    return top_months_sql(spark, crime_reports(spark, base))


def top_months_per_area_year(spark: SparkSession, base: str) -> DataFrame:
    return top_months_by_area(crime_reports(spark, base))


def top_crime_types_per_year(spark: SparkSession, base: str) -> DataFrame:
    return top_crime_types_by_year(crime_reports(spark, base))


def area_rank_per_month(spark: SparkSession, base: str) -> DataFrame:
    return area_ranks_by_month(crime_reports(spark, base))


def monthly_counts_by_crime_type(spark: SparkSession, base: str) -> DataFrame:
    return counts_by_month_and_type(crime_reports(spark, base))


def yearly_counts_by_area(spark: SparkSession, base: str) -> DataFrame:
    return area_share_by_year(crime_reports(spark, base))


def arrest_rate_by_area_year(spark: SparkSession, base: str) -> DataFrame:
    return arrest_rates(crime_reports(spark, base))


def report_delay_by_year(spark: SparkSession, base: str) -> DataFrame:
    return delay_by_year(crime_reports(spark, base))


def report_delay_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return delay_quantiles(crime_reports(spark, base))


def approx_distinct_reports_per_year(spark: SparkSession, base: str) -> DataFrame:
    return distinct_reports_by_year(crime_reports(spark, base))


# The same results in DuckDB SQL.

_MONTHS = f"""
WITH c AS ({CRIMES}),
d AS (SELECT *, CAST(year({OCC_TS}) AS INTEGER) AS year, CAST(month({OCC_TS}) AS INTEGER) AS month FROM c)
"""

MONTHLY_CRIME_COUNTS_SQL = _MONTHS + """
SELECT year, month, CAST(count(*) AS BIGINT) AS crime_total FROM d GROUP BY 1, 2
"""

TOP_MONTHS_PER_YEAR_SQL = _MONTHS + """
, g AS (SELECT year, month, count(*) AS n FROM d GROUP BY 1, 2),
r AS (SELECT *, rank() OVER (PARTITION BY year ORDER BY n DESC) AS ranking FROM g)
SELECT year, month, CAST(n AS BIGINT) AS crime_total, CAST(ranking AS INTEGER) AS ranking
FROM r WHERE ranking <= 3 ORDER BY year NULLS FIRST, crime_total DESC, month
"""

TOP_MONTHS_PER_AREA_YEAR_SQL = _MONTHS + """
, g AS (SELECT AREA, year, month, count(*) AS n FROM d GROUP BY 1, 2, 3),
r AS (SELECT *, rank() OVER (PARTITION BY AREA, year ORDER BY n DESC) AS ranking FROM g)
SELECT AREA, year, month, CAST(n AS BIGINT) AS crime_total, CAST(ranking AS INTEGER) AS ranking
FROM r WHERE ranking <= 3
"""

TOP_CRIME_TYPES_PER_YEAR_SQL = _MONTHS + """
, g AS (SELECT year, CRM_CD, count(*) AS n FROM d GROUP BY 1, 2),
r AS (SELECT *, rank() OVER (PARTITION BY year ORDER BY n DESC) AS ranking FROM g)
SELECT year, CRM_CD, CAST(n AS BIGINT) AS crime_total, CAST(ranking AS INTEGER) AS ranking
FROM r WHERE ranking <= 3
"""

AREA_RANK_PER_MONTH_SQL = _MONTHS + """
, g AS (SELECT year, month, AREA, count(*) AS n FROM d GROUP BY 1, 2, 3)
SELECT year, month, AREA, CAST(n AS BIGINT) AS crime_total,
       CAST(rank() OVER (PARTITION BY year, month ORDER BY n DESC) AS INTEGER) AS ranking
FROM g
"""

MONTHLY_COUNTS_BY_CRIME_TYPE_SQL = _MONTHS + """
SELECT year, month, CRM_CD, CAST(count(*) AS BIGINT) AS crime_total FROM d GROUP BY 1, 2, 3
"""

YEARLY_COUNTS_BY_AREA_SQL = _MONTHS + f"""
, g AS (SELECT year, AREA, count(*) AS n FROM d GROUP BY 1, 2)
SELECT year, AREA, CAST(n AS BIGINT) AS crime_total,
       {pct('n', 'sum(n) OVER (PARTITION BY year)')} AS Percentage
FROM g
"""

ARREST_RATE_BY_AREA_YEAR_SQL = _MONTHS + f"""
, g AS (SELECT AREA, year, count(*) AS reports,
               count(*) FILTER (WHERE STATUS IN ('AA', 'JA')) AS arrests FROM d GROUP BY 1, 2)
SELECT AREA, year, CAST(reports AS BIGINT) AS reports, CAST(arrests AS BIGINT) AS arrests,
       {pct('arrests', 'reports')} AS Percentage
FROM g
"""

REPORT_DELAY_BY_YEAR_SQL = f"""
WITH c AS ({CRIMES}),
d AS (SELECT CAST({OCC_TS} AS DATE) AS occ, CAST({RPTD_TS} AS DATE) AS rptd FROM c),
k AS (SELECT CAST(year(occ) AS INTEGER) AS year, CAST(rptd - occ AS INTEGER) AS delay
      FROM d WHERE occ IS NOT NULL AND rptd IS NOT NULL)
SELECT year, CAST(count(*) AS BIGINT) AS reports, avg(delay) AS mean_delay_days,
       CAST(max(delay) AS INTEGER) AS max_delay_days,
       CAST(count(*) FILTER (WHERE delay > 30) AS BIGINT) AS late_reports
FROM k GROUP BY 1
"""

