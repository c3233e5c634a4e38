"""Crime totals as a report shows them: with all subtotals, and with the days that stand out."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.dates import report_date, report_timestamp
from blotter.plans.sqlparts import CRIMES, OCC_TS
from blotter.sources.tables import crime_reports

USUAL_DAYS = 28
LEAST_REPORTS = 3

_GROUPS = ("AREA", "year", "CRM_CD")
_FLAGS = ("all_areas", "all_years", "all_codes")


def totals_with_subtotals(crimes: DataFrame) -> DataFrame:
    """Rows and different reports for every combination of area, year and crime code, and for all subtotals.

    In a subtotal, the columns added over are null and their flags true. A null year with a false flag stands for unreadable dates.

    Nearly all reports belong to one combination; they are counted there, and subtotals add those counts up. Only a report with
    several combinations is listed under each subtotal that it counts in.
    """
    rows = crimes.groupBy("DR_NO", "AREA", F.year(report_timestamp("DATE_OCC")).alias("year"), "CRM_CD").agg(F.count("*").alias("rows"))
    cells = rows.groupBy("DR_NO").agg(F.collect_list(F.struct(*_GROUPS, "rows")).alias("cells"))
    counted = cells.select(F.size("cells").alias("n"), F.explode("cells").alias("cell")).select("cell.*", (F.col("n") == 1).cast("bigint").alias("single"))
    flags = [F.grouping(c).cast("boolean").alias(flag) for c, flag in zip(_GROUPS, _FLAGS)]
    totals = (
        counted.groupBy(*_GROUPS).agg(F.sum("rows").alias("rows"), F.sum("single").alias("single"))
        .cube(*_GROUPS).agg(*flags, F.sum("rows").alias("crime_total"), F.sum("single").alias("reports"))
    )
    subtotals = lambda cell: F.array(*(
        F.struct(
            *(F.when(~F.lit(summed), cell[c]).alias(c) for c, summed in zip(_GROUPS, level)),
            *(F.lit(summed).alias(flag) for flag, summed in zip(_FLAGS, level)),
        )
        for level in product((False, True), repeat=3)
    ))
    several = cells.filter("size(cells) > 1").select(F.explode(F.array_distinct(F.flatten(F.transform("cells", subtotals)))).alias("s"))
    more = several.select("s.*").groupBy(*_GROUPS, *_FLAGS).agg(F.lit(0).cast("bigint").alias("crime_total"), F.count("*").alias("reports"))
    return totals.unionByName(more).groupBy(*_GROUPS, *_FLAGS).agg(
        F.sum("crime_total").alias("crime_total"), F.sum("reports").alias("reports")
    )


def crime_totals_with_subtotals(spark: SparkSession, base: str) -> DataFrame:
    """Crime totals by area, year and crime code, with every subtotal and the grand total."""
    return totals_with_subtotals(crime_reports(spark, base))


def unusual_days(crimes: DataFrame) -> DataFrame:
    """Days with far more reports of a crime code in an area than the 28 days before had on average.

    A day stands out with at least three reports and more than usual + 3 * sqrt(usual). Days without crimes
    count as zero. The first 28 days of the whole table have no full past and are not judged. Rows without a readable date are left out.
    """
    dated = crimes.select("DR_NO", "AREA", "CRM_CD", report_date("DATE_OCC").alias("day")).filter("day is not null")
    daily = dated.distinct().groupBy("AREA", "CRM_CD", "day").agg(F.count("*").alias("reports"))
    # The frame goes by value, not by row, so days without crimes need no rows.
    before = Window.partitionBy("AREA", "CRM_CD").orderBy(F.unix_date("day")).rangeBetween(-USUAL_DAYS, -1)
    usual = F.coalesce(F.sum("reports").over(before), F.lit(0)) / USUAL_DAYS
    start = dated.agg(F.min("day").alias("start"))  # one row
    return (
        daily.withColumn("usual", usual)
        .filter((F.col("reports") >= LEAST_REPORTS) & (F.col("reports") > F.col("usual") + 3 * F.sqrt("usual")))
        .join(F.broadcast(start), F.col("day") >= F.date_add("start", USUAL_DAYS))
        .select("AREA", "CRM_CD", "day", "reports", "usual")
    )


def unusual_crime_days(spark: SparkSession, base: str) -> DataFrame:
    """Days on which an area had far more crimes of one code than in the four weeks before."""
    return unusual_days(crime_reports(spark, base))


CRIME_TOTALS_WITH_SUBTOTALS_SQL = f"""
SELECT AREA, year, CRM_CD, grouping(AREA) = 1 AS all_areas, grouping(year) = 1 AS all_years, grouping(CRM_CD) = 1 AS all_codes,
  count(*) AS crime_total, count(DISTINCT DR_NO) AS reports
FROM (SELECT AREA, CAST(year({OCC_TS}) AS INTEGER) AS year, CRM_CD, DR_NO FROM ({CRIMES}))
GROUP BY CUBE (AREA, year, CRM_CD)
"""

UNUSUAL_CRIME_DAYS_SQL = f"""
WITH dated AS (SELECT DR_NO, AREA, CRM_CD, CAST({OCC_TS} AS DATE) AS day FROM ({CRIMES}) WHERE {OCC_TS} IS NOT NULL),
daily AS (SELECT AREA, CRM_CD, day, count(DISTINCT DR_NO) AS reports FROM dated GROUP BY ALL),
judged AS (
  SELECT d.AREA, d.CRM_CD, d.day, d.reports, coalesce(sum(b.reports), 0) / 28e0 AS usual
  FROM daily d LEFT JOIN daily b ON b.AREA = d.AREA AND b.CRM_CD IS NOT DISTINCT FROM d.CRM_CD AND b.day BETWEEN d.day - 28 AND d.day - 1
  WHERE d.day >= (SELECT min(day) FROM dated) + 28
  GROUP BY ALL
)
SELECT * FROM judged WHERE reports >= 3 AND reports > usual + 3 * sqrt(usual)
"""
