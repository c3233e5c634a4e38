"""Crimes by part of the day.

The headline job keeps street crimes and gives the share of each part of the day. Variants
compute the same with a Python classifier (Arrow-batched UDF), as (label, 1) pairs added by
key, and straight from CSV text; further jobs break the shares down by premises, patrol
area and year, label every row, and count crimes per hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.dates import report_timestamp, valid_hhmm
from blotter.functions.daypart import day_part, day_part_udf
from blotter.operators.shares import count_with_share, share_of_total
from blotter.plans.sqlparts import CRIMES, DAY_PART, OCC_TS, pct
from blotter.sources.files import read_csv_inferred
from blotter.sources.tables import crime_reports

STREET = "STREET"


def _street(crimes: DataFrame, premise: str) -> DataFrame:
    # Exact, case-sensitive comparison: "Street" and "STREET " are other premises.
    return crimes.filter(F.col("PREMIS_DESC") == premise)


def _ordered(shares: DataFrame) -> DataFrame:
    return shares.orderBy(F.desc("Crime_Count"), "Day_Part")


def street_day_part_share(crimes: DataFrame, premise: str = STREET) -> DataFrame:
    """(Day_Part, Crime_Count, Percentage) of the crimes at ``premise``, largest first.

    The total is taken from the (at most four) aggregated rows, so the table is scanned once.
    """
    labelled = _street(crimes, premise).select(day_part("TIME_OCC").alias("Day_Part"))
    shares = count_with_share(labelled, ["Day_Part"], count_name="Crime_Count", fixed_groups=True)
    return _ordered(shares)


def street_day_part_share_udf(crimes: DataFrame, premise: str = STREET) -> DataFrame:
    """The same result with the labelling done by a Python function (Arrow-batched UDF)."""
    classify = day_part_udf()
    labelled = _street(crimes, premise).select(classify(F.col("TIME_OCC")).alias("Day_Part"))
    shares = count_with_share(labelled, ["Day_Part"], count_name="Crime_Count", fixed_groups=True)
    return _ordered(shares)


def street_day_part_share_pairs(crimes: DataFrame, premise: str = STREET) -> DataFrame:
    """The same result as (label, 1) pairs added per label, with partial sums on every task."""
    pairs = _street(crimes, premise).select(day_part("TIME_OCC").alias("Day_Part"), F.lit(1).alias("one"))
    counted = pairs.groupBy("Day_Part").agg(F.sum("one").cast("long").alias("Crime_Count"))
    return _ordered(share_of_total(counted, "Crime_Count", fixed_groups=True))


VARIANTS = {
    "native": street_day_part_share,
    "udf": street_day_part_share_udf,
    "pairs": street_day_part_share_pairs,
}


def day_part_share_from_csv(spark: SparkSession, path: str, variant: str = "native") -> DataFrame:
    """Street-crime day-part shares read straight from headed CSV with inferred types."""
    return VARIANTS[variant](read_csv_inferred(spark, path))


def label_rows(crimes: DataFrame) -> DataFrame:
    """Every row with its DR_NO, TIME_OCC and day part."""
    return crimes.select("DR_NO", "TIME_OCC", day_part("TIME_OCC").alias("Day_Part"))


def share_by_premise(crimes: DataFrame) -> DataFrame:
    """Day-part shares within every premises text (exact text, null its own group)."""
    labelled = crimes.select("PREMIS_DESC", day_part("TIME_OCC").alias("Day_Part"))
    return count_with_share(labelled, ["PREMIS_DESC", "Day_Part"], within=["PREMIS_DESC"], count_name="Crime_Count")


def street_share_by_area(crimes: DataFrame, premise: str = STREET) -> DataFrame:
    """Street-crime day-part shares within each patrol area."""
    labelled = _street(crimes, premise).select("AREA", day_part("TIME_OCC").alias("Day_Part"))
    return count_with_share(labelled, ["AREA", "Day_Part"], within=["AREA"], count_name="Crime_Count")


def street_share_by_year(crimes: DataFrame, premise: str = STREET) -> DataFrame:
    """Street-crime day-part shares for each year of occurrence (unreadable dates: null year)."""
    labelled = _street(crimes, premise).select(
        F.year(report_timestamp("DATE_OCC")).alias("year"), day_part("TIME_OCC").alias("Day_Part")
    )
    return count_with_share(labelled, ["year", "Day_Part"], within=["year"], count_name="Crime_Count")


def hourly_profile(crimes: DataFrame) -> DataFrame:
    """Crimes per hour of occurrence; impossible or missing times form the null hour."""
    hour = F.when(valid_hhmm("TIME_OCC"), F.floor(F.col("TIME_OCC") / 100).cast("int"))
    return crimes.groupBy(hour.alias("hour")).agg(F.count(F.lit(1)).alias("crime_count"))


# Runners over a folder of tables.

def day_part_share(spark: SparkSession, base: str) -> DataFrame:
    return street_day_part_share(crime_reports(spark, base))


def day_part_share_udf(spark: SparkSession, base: str) -> DataFrame:
    return street_day_part_share_udf(crime_reports(spark, base))


def day_part_share_pairs(spark: SparkSession, base: str) -> DataFrame:
    return street_day_part_share_pairs(crime_reports(spark, base))


def day_part_label_rows(spark: SparkSession, base: str) -> DataFrame:
    return label_rows(crime_reports(spark, base))


def day_part_share_by_premise(spark: SparkSession, base: str) -> DataFrame:
    return share_by_premise(crime_reports(spark, base))


def day_part_share_by_area(spark: SparkSession, base: str) -> DataFrame:
    return street_share_by_area(crime_reports(spark, base))


def day_part_share_by_year(spark: SparkSession, base: str) -> DataFrame:
    return street_share_by_year(crime_reports(spark, base))


def hourly_crime_profile(spark: SparkSession, base: str) -> DataFrame:
    return hourly_profile(crime_reports(spark, base))


# The same results in DuckDB SQL.

DAY_PART_SHARE_SQL = f"""
WITH c AS ({CRIMES}),
g AS (SELECT {DAY_PART} AS Day_Part, count(*) AS n FROM c WHERE PREMIS_DESC = 'STREET' GROUP BY 1)
SELECT Day_Part, CAST(n AS BIGINT) AS Crime_Count, {pct('n', '(SELECT sum(n) FROM g)')} AS Percentage
FROM g ORDER BY Crime_Count DESC, Day_Part
"""

DAY_PART_LABEL_ROWS_SQL = f"""
WITH c AS ({CRIMES})
SELECT DR_NO, TIME_OCC, {DAY_PART} AS Day_Part FROM c
"""

DAY_PART_SHARE_BY_PREMISE_SQL = f"""
WITH c AS ({CRIMES}),
g AS (SELECT PREMIS_DESC, {DAY_PART} AS Day_Part, count(*) AS n FROM c GROUP BY 1, 2)
SELECT PREMIS_DESC, Day_Part, CAST(n AS BIGINT) AS Crime_Count,
       {pct('n', 'sum(n) OVER (PARTITION BY PREMIS_DESC)')} AS Percentage
FROM g
"""

DAY_PART_SHARE_BY_AREA_SQL = f"""
WITH c AS ({CRIMES}),
g AS (SELECT AREA, {DAY_PART} AS Day_Part, count(*) AS n FROM c WHERE PREMIS_DESC = 'STREET' GROUP BY 1, 2)
SELECT AREA, Day_Part, CAST(n AS BIGINT) AS Crime_Count,
       {pct('n', 'sum(n) OVER (PARTITION BY AREA)')} AS Percentage
FROM g
"""

DAY_PART_SHARE_BY_YEAR_SQL = f"""
WITH c AS ({CRIMES}),
g AS (SELECT CAST(year({OCC_TS}) AS INTEGER) AS year, {DAY_PART} AS Day_Part, count(*) AS n
      FROM c WHERE PREMIS_DESC = 'STREET' GROUP BY 1, 2)
SELECT year, Day_Part, CAST(n AS BIGINT) AS Crime_Count,
       {pct('n', 'sum(n) OVER (PARTITION BY year)')} AS Percentage
FROM g
"""

HOURLY_CRIME_PROFILE_SQL = f"""
WITH c AS ({CRIMES})
SELECT CASE WHEN TIME_OCC BETWEEN 0 AND 2359 AND TIME_OCC % 100 < 60
            THEN CAST(TIME_OCC // 100 AS INTEGER) END AS hour,
       CAST(count(*) AS BIGINT) AS crime_count
FROM c GROUP BY 1
"""
