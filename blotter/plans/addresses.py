"""Crime addresses: how many different ones, and which are spellings of one another."""

from __future__ import annotations

from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from blotter.functions.dates import report_date
from blotter.functions.text import normalize_address
from blotter.operators.spellings import similar_pairs
from blotter.plans.sqlparts import CRIMES
from blotter.session import new_work_dir
from blotter.sources.tables import crime_reports

SKETCH_BITS = 14  # 2 ** 14 registers: a standard error of 0.8 %
LEVELS = range(15)  # blocks of 1, 2, 4 ... 16384 days

_BLOCKS = "array<struct<level:int, block:bigint>>"


def write_daily_summaries(crimes: DataFrame, path: str) -> None:
    """Store one row per day of occurrence at ``path``: ``day``, its number of rows, and a sketch of its addresses (16 KB at most).

    Rows without a readable date are left out; addresses differ when they do with runs of blanks folded.
    """
    dated = crimes.select(report_date("DATE_OCC").alias("day"), normalize_address("LOCATION").alias("address")).filter("day is not null")
    dated.groupBy("day").agg(
        F.count("*").alias("crime_total"), F.hll_sketch_agg("address", SKETCH_BITS).alias("addresses")
    ).write.parquet(path)


def blocks_between(first: int, last: int) -> list[tuple[int, int]]:
    """The fewest blocks (level, number) of 2 ** level days that make up the days from ``first`` to ``last``."""
    found, end = [], last + 1
    while first < end:
        level = min((first & -first).bit_length() - 1 if first else LEVELS[-1], (end - first).bit_length() - 1, LEVELS[-1])
        found.append((level, first >> level))
        first += 1 << level
    return found


def addresses_between(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """``ranges`` with the number of rows and an estimate of the different addresses from ``first_day`` to ``last_day``.

    Reads the stored daily summaries alone. Days are merged into blocks first, so that a range of years merges a few blocks instead of
    thousands of days. A range without a row, or with its days in the wrong order, has 0 of both.
    """
    kind = pa.list_(pa.struct([("level", pa.int32()), ("block", pa.int64())]))
    cut = arrow_udf(
        lambda first, last: pa.array(
            [[{"level": k, "block": b} for k, b in blocks_between(x, y)] if x is not None and y is not None else [] for x, y in zip(first.to_pylist(), last.to_pylist())], kind
        ), _BLOCKS,
    )
    asked = ranges.withColumn("_blocks", cut(F.unix_date("first_day"), F.unix_date("last_day")))
    needed = asked.select(F.explode("_blocks").alias("part")).distinct()
    number = F.unix_date("day").cast("bigint")
    of_day = F.array(*(F.struct(F.lit(k).alias("level"), F.shiftright(number, k).alias("block")) for k in LEVELS))
    merged = (
        summaries.select("crime_total", "addresses", F.explode(of_day).alias("part"))
        .join(needed, "part", "left_semi")
        .groupBy("part").agg(F.sum("crime_total").alias("crime_total"), F.hll_union_agg("addresses").alias("addresses"))
    )
    return (
        asked.select(*ranges.columns, F.explode_outer("_blocks").alias("part")).join(merged, "part", "left")
        .groupBy(*ranges.columns)
        .agg(
            F.coalesce(F.sum("crime_total"), F.lit(0)).alias("crime_total"),
            F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("addresses")), F.lit(0)).cast("double").alias("addresses"),
        )
    )


def addresses_by_years(crimes: DataFrame, folder: str) -> DataFrame:
    """Rows and different addresses of every range of years, from summaries stored under ``folder`` (new, on shared storage)."""
    spark = crimes.sparkSession
    write_daily_summaries(crimes, f"{folder}/daily")
    summaries = spark.read.parquet(f"{folder}/daily")
    years = [r[0] for r in summaries.select(F.year("day").alias("year")).distinct().orderBy("year").collect()]  # calendar years
    ranges = [(a, b, date(a, 1, 1), date(b, 12, 31)) for a in years for b in years if a <= b]
    found = addresses_between(summaries, spark.createDataFrame(ranges, "from_year int, to_year int, first_day date, last_day date"))
    return found.select("from_year", "to_year", "crime_total", "addresses")


def distinct_addresses_between(spark: SparkSession, base: str) -> DataFrame:
    """Crimes and different crime addresses of every range of years, answered from stored daily summaries."""
    return addresses_by_years(crime_reports(spark, base), new_work_dir(spark, "addresses"))


def variants_of_addresses(crimes: DataFrame) -> DataFrame:
    """Pairs of spellings in one reporting district with the same digits and at most two edits between them, with the rows of each.

    Runs of blanks count as one, and edge blanks not at all; upper and lower case differ.
    """
    spelled = crimes.groupBy("RPT_DIST_NO", normalize_address("LOCATION").alias("location")).agg(F.count("*").alias("rows"))
    spelled = spelled.withColumn("digits", F.regexp_replace("location", "[^0-9]", ""))
    pairs = similar_pairs(spelled, ["RPT_DIST_NO", "digits"], "location", ["rows"])
    return pairs.select("RPT_DIST_NO", F.col("a").alias("location_a"), F.col("b").alias("location_b"), "edits", "rows_a", "rows_b")


def address_variants(spark: SparkSession, base: str) -> DataFrame:
    """Different spellings of what is probably one address."""
    return variants_of_addresses(crime_reports(spark, base))


ADDRESS_VARIANTS_SQL = f"""
WITH spelled AS (
  SELECT RPT_DIST_NO, regexp_replace(trim(LOCATION, ' '), ' +', ' ', 'g') AS location, count(*) AS rows FROM ({CRIMES}) GROUP BY ALL
),
keyed AS (SELECT *, regexp_replace(location, '[^0-9]', '', 'g') AS digits FROM spelled)
SELECT a.RPT_DIST_NO, a.location AS location_a, b.location AS location_b, CAST(levenshtein(a.location, b.location) AS INTEGER) AS edits,
  a.rows AS rows_a, b.rows AS rows_b
FROM keyed a JOIN keyed b ON a.RPT_DIST_NO = b.RPT_DIST_NO AND a.digits = b.digits AND a.location < b.location
  AND abs(length(a.location) - length(b.location)) <= 2 AND levenshtein(a.location, b.location) <= 2
"""
