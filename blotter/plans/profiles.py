"""Profiles of the incident log: counts and shares by crime code, weapon, victim, premises,
address, reporting district and method-of-operation code."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.text import normalize_address
from blotter.operators.ranking import top_n_per_group
from blotter.operators.shares import count_with_share
from blotter.plans.sqlparts import CRIMES, pct, round_half_up
from blotter.sources.tables import crime_reports

QUANTILE_ACCURACY = 10000
DISTINCT_RSD = 0.01


def _known_age():
    return F.col("VICT_AGE").isNotNull() & (F.col("VICT_AGE") > 0)


def counts_by_type(crimes: DataFrame) -> DataFrame:
    """Rows and share per crime code, largest first."""
    return count_with_share(crimes.select("CRM_CD"), ["CRM_CD"]).orderBy(F.desc("crime_total"), "CRM_CD")


def weapon_shares(crimes: DataFrame) -> DataFrame:
    return count_with_share(
        crimes.select("CRM_CD", "WEAPON_USED_CD"), ["CRM_CD", "WEAPON_USED_CD"], within=["CRM_CD"], count_name="reports"
    )


def victim_sex_shares(crimes: DataFrame) -> DataFrame:
    return count_with_share(
        crimes.select("CRM_CD", "VICT_SEX"), ["CRM_CD", "VICT_SEX"], within=["CRM_CD"], count_name="reports"
    )


def district_shares(crimes: DataFrame) -> DataFrame:
    return count_with_share(crimes.select("AREA", "RPT_DIST_NO"), ["AREA", "RPT_DIST_NO"], within=["AREA"])


def victim_ages_by_area(crimes: DataFrame) -> DataFrame:
    age = F.when(_known_age(), F.col("VICT_AGE"))
    return crimes.groupBy("AREA").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count(age).alias("known_ages"),
        F.round(F.avg(age), 2).alias("mean_age"),
    )


def distinct_types_by_area(crimes: DataFrame) -> DataFrame:
    return crimes.groupBy("AREA").agg(
        F.count_distinct("CRM_CD").alias("crime_codes"),
        F.count_distinct("PREMIS_DESC").alias("premises"),
    )


def approx_locations_by_area(crimes: DataFrame) -> DataFrame:
    """Rows and an approximate count of distinct normalised addresses per patrol area
    (HyperLogLog++ sketches merged across tasks; no address list is ever gathered)."""
    return crimes.groupBy("AREA").agg(
        F.count(F.lit(1)).alias("reports"),
        F.approx_count_distinct(normalize_address("LOCATION"), DISTINCT_RSD).alias("locations"),
    )


def approx_median_age_by_type(crimes: DataFrame) -> DataFrame:
    known = crimes.filter(_known_age())
    return known.groupBy("CRM_CD").agg(
        F.count(F.lit(1)).alias("known_ages"),
        F.percentile_approx("VICT_AGE", 0.5, QUANTILE_ACCURACY).alias("median_age"),
    )


def mocode_counts(crimes: DataFrame) -> DataFrame:
    """Reports mentioning each method-of-operation code, and all its mentions.

    Each row's code list is exploded with positions; an occurrence counts towards ``reports``
    only at the first position where its code appears in that row, so one aggregate gives both
    counts, and everything stays in built-in (generated) expressions.
    """
    codes = F.split(F.trim(F.col("MOCODES")), r"\s+")
    exploded = crimes.select(codes.alias("codes")).select("codes", F.posexplode("codes").alias("pos", "mocode"))
    first_in_row = F.array_position(F.col("codes"), F.col("mocode")) == F.col("pos") + 1
    return (
        exploded.filter(F.col("mocode") != "")
        .groupBy("mocode")
        .agg(F.count_if(first_in_row).alias("reports"), F.count(F.lit(1)).alias("mentions"))
    )


def top_locations(crimes: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` addresses with most reports, ties kept. The rank filter lets every task keep
    only its own leading addresses before the single ranking step."""
    counted = crimes.groupBy(normalize_address("LOCATION").alias("location")).agg(
        F.count(F.lit(1)).alias("crime_total")
    )
    return top_n_per_group(counted, [], [F.desc("crime_total")], n)


def top_premises_by_area(crimes: DataFrame, n: int = 3) -> DataFrame:
    counted = (
        crimes.filter(F.col("PREMIS_DESC").isNotNull())
        .groupBy("AREA", "PREMIS_DESC")
        .agg(F.count(F.lit(1)).alias("crime_total"))
    )
    return top_n_per_group(counted, ["AREA"], [F.desc("crime_total")], n)


# Runners over a folder of tables.

def crime_counts_by_type(spark: SparkSession, base: str) -> DataFrame:
    return counts_by_type(crime_reports(spark, base))


def weapon_share_by_crime_type(spark: SparkSession, base: str) -> DataFrame:
    return weapon_shares(crime_reports(spark, base))


def victim_sex_share_by_crime_type(spark: SparkSession, base: str) -> DataFrame:
    return victim_sex_shares(crime_reports(spark, base))


def crime_counts_by_reporting_district(spark: SparkSession, base: str) -> DataFrame:
    return district_shares(crime_reports(spark, base))


def victim_age_summary_by_area(spark: SparkSession, base: str) -> DataFrame:
    return victim_ages_by_area(crime_reports(spark, base))


def distinct_crime_types_per_area(spark: SparkSession, base: str) -> DataFrame:
    return distinct_types_by_area(crime_reports(spark, base))


def approx_distinct_locations_per_area(spark: SparkSession, base: str) -> DataFrame:
    return approx_locations_by_area(crime_reports(spark, base))


def approx_median_victim_age_by_crime_type(spark: SparkSession, base: str) -> DataFrame:
    return approx_median_age_by_type(crime_reports(spark, base))


def mocode_frequency(spark: SparkSession, base: str) -> DataFrame:
    return mocode_counts(crime_reports(spark, base))


def top_crime_locations(spark: SparkSession, base: str) -> DataFrame:
    return top_locations(crime_reports(spark, base))


def top_premises_per_area(spark: SparkSession, base: str) -> DataFrame:
    return top_premises_by_area(crime_reports(spark, base))


# The same results in DuckDB SQL.

CRIME_COUNTS_BY_TYPE_SQL = f"""
WITH c AS ({CRIMES}), g AS (SELECT CRM_CD, count(*) AS n FROM c GROUP BY 1)
SELECT CRM_CD, CAST(n AS BIGINT) AS crime_total, {pct('n', '(SELECT sum(n) FROM g)')} AS Percentage
FROM g ORDER BY crime_total DESC, CRM_CD
"""

WEAPON_SHARE_BY_CRIME_TYPE_SQL = f"""
WITH c AS ({CRIMES}), g AS (SELECT CRM_CD, WEAPON_USED_CD, count(*) AS n FROM c GROUP BY 1, 2)
SELECT CRM_CD, WEAPON_USED_CD, CAST(n AS BIGINT) AS reports,
       {pct('n', 'sum(n) OVER (PARTITION BY CRM_CD)')} AS Percentage
FROM g
"""

VICTIM_SEX_SHARE_BY_CRIME_TYPE_SQL = f"""
WITH c AS ({CRIMES}), g AS (SELECT CRM_CD, VICT_SEX, count(*) AS n FROM c GROUP BY 1, 2)
SELECT CRM_CD, VICT_SEX, CAST(n AS BIGINT) AS reports,
       {pct('n', 'sum(n) OVER (PARTITION BY CRM_CD)')} AS Percentage
FROM g
"""

CRIME_COUNTS_BY_REPORTING_DISTRICT_SQL = f"""
WITH c AS ({CRIMES}), g AS (SELECT AREA, RPT_DIST_NO, count(*) AS n FROM c GROUP BY 1, 2)
SELECT AREA, RPT_DIST_NO, CAST(n AS BIGINT) AS crime_total,
       {pct('n', 'sum(n) OVER (PARTITION BY AREA)')} AS Percentage
FROM g
"""

VICTIM_AGE_SUMMARY_BY_AREA_SQL = f"""
WITH c AS ({CRIMES})
SELECT AREA, CAST(count(*) AS BIGINT) AS reports,
       CAST(count(*) FILTER (WHERE VICT_AGE > 0) AS BIGINT) AS known_ages,
       {round_half_up('avg(VICT_AGE) FILTER (WHERE VICT_AGE > 0)', 2)} AS mean_age
FROM c GROUP BY 1
"""

DISTINCT_CRIME_TYPES_PER_AREA_SQL = f"""
WITH c AS ({CRIMES})
SELECT AREA, CAST(count(DISTINCT CRM_CD) AS BIGINT) AS crime_codes,
       CAST(count(DISTINCT PREMIS_DESC) AS BIGINT) AS premises
FROM c GROUP BY 1
"""

MOCODE_FREQUENCY_SQL = f"""
WITH c AS ({CRIMES}),
r AS (SELECT row_number() OVER () AS rid, MOCODES FROM c WHERE MOCODES IS NOT NULL),
m AS (SELECT rid, unnest(string_split_regex(MOCODES, '\\s+')) AS mocode FROM r)
SELECT mocode, CAST(count(DISTINCT rid) AS BIGINT) AS reports, CAST(count(*) AS BIGINT) AS mentions
FROM m WHERE mocode <> '' GROUP BY 1
"""

TOP_CRIME_LOCATIONS_SQL = f"""
WITH c AS ({CRIMES}),
g AS (SELECT regexp_replace(trim(LOCATION, ' '), ' +', ' ', 'g') AS location, count(*) AS n FROM c GROUP BY 1),
r AS (SELECT *, rank() OVER (ORDER BY n DESC) AS ranking FROM g)
SELECT location, CAST(n AS BIGINT) AS crime_total, CAST(ranking AS INTEGER) AS ranking FROM r WHERE ranking <= 100
"""

TOP_PREMISES_PER_AREA_SQL = f"""
WITH c AS ({CRIMES}),
g AS (SELECT AREA, PREMIS_DESC, count(*) AS n FROM c WHERE PREMIS_DESC IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, rank() OVER (PARTITION BY AREA ORDER BY n DESC) AS ranking FROM g)
SELECT AREA, PREMIS_DESC, CAST(n AS BIGINT) AS crime_total, CAST(ranking AS INTEGER) AS ranking
FROM r WHERE ranking <= 3
"""
