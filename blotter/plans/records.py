"""Keeping the incident log clean: combining extracts, removing repeated rows, keeping the
latest version of each report, merging a newer extract into a stored table, typing rows
with a quarantine for unreadable dates, and reporting defects.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.dates import report_date, report_timestamp, valid_hhmm
from blotter.functions.geo import usable_point
from blotter.session import new_work_dir
from blotter.sources.files import export_single_csv, read_csv_inferred, write_parquet
from blotter.sources.tables import CRIME_EXTRACTS, crime_reports, read_table, union_by_header

# The stored report table is partitioned by the leading digits of report numbers (report year and
# area), so that a newer extract mostly adds partitions; an upsert rewrites only those it touches.
# Choose about one bucket per gigabyte of stored reports (for example 100,000 for 100 TB).
SERIALS_PER_BUCKET = 10_000_000


def distinct_rows(crimes: DataFrame) -> DataFrame:
    """Each distinct row once (nulls equal nulls, NaN equals NaN). Partial aggregation on
    every task drops most repeats before the shuffle."""
    return crimes.distinct()


def latest_versions(crimes: DataFrame, key: str = "DR_NO") -> DataFrame:
    """One row per report number: the one with the latest DATE_RPTD (unreadable or null dates
    count as earliest). Rows of equal date are ordered by their other columns, so the choice does
    not depend on how the rows are partitioned.

    The maximum has a map-side partial step: a report number repeated on very many rows is reduced
    on every task before the shuffle.
    """
    others = [c for c in crimes.columns if c != key]
    rptd = report_timestamp("DATE_RPTD")
    newest = F.max(F.struct(rptd.isNotNull(), rptd, F.struct(*others).alias("_row")))["_row"]
    return crimes.groupBy(key).agg(newest.alias("_row")).select(key, *[F.col(f"_row.{c}").alias(c) for c in others])


def status_history(crimes: DataFrame) -> DataFrame:
    """Periods of equal case status per report number, over its re-issued versions.

    The distinct (report day, status) states of a number are ordered by day, then by status, nulls first.
    Neighbours of equal status form one period, valid from its first state's day to the next period's.
    """
    day = report_date("DATE_RPTD")
    states = crimes.select("DR_NO", day.alias("day"), "STATUS").distinct()
    ordered = Window.partitionBy("DR_NO").orderBy(F.col("day").asc_nulls_first(), F.col("STATUS").asc_nulls_first())
    changes = (
        states.withColumn("first", F.row_number().over(ordered) == 1)
        .withColumn("same", F.lag("STATUS").over(ordered).eqNullSafe(F.col("STATUS")))
        .filter("first or not same")
    )
    # A later period's state never ties with an earlier one, so the order holds among the changes.
    return changes.select(
        "DR_NO", F.row_number().over(ordered).alias("period"), "STATUS", F.col("day").alias("valid_from"),
        F.lead("day").over(ordered).alias("valid_to"), F.lead(F.lit(1)).over(ordered).isNull().alias("is_current"),
    )


def report_status_history(spark: SparkSession, base: str) -> DataFrame:
    return status_history(crime_reports(spark, base))


def _bucket(key: str) -> Column:
    return F.floor(F.col(key) / SERIALS_PER_BUCKET).cast("int").alias("bucket")


def _write_buckets(df: DataFrame, path: str, dynamic: bool) -> None:
    # Rows are grouped by bucket before writing, and adaptive execution splits oversized
    # groups and merges small ones, so each bucket gets few files of sensible size.
    writer = df.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket")
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def create_report_table(df: DataFrame, path: str, key: str = "DR_NO") -> None:
    """Store one row per report number, partitioned by the leading digits of the number."""
    _write_buckets(latest_versions(df, key).withColumn("bucket", _bucket(key)), path, dynamic=False)


def read_report_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("bucket")


def upsert_reports(
    spark: SparkSession, path: str, changes: DataFrame, key: str = "DR_NO"
) -> None:
    """Merge ``changes`` into the stored table at ``path`` in place.

    The change set is reduced to its latest version per report number. Stored rows whose
    number is in the change set are replaced, new numbers are added, and only the buckets the
    change set touches are read (their folders are pruned when the table is listed) and
    rewritten (dynamic partition overwrite). The merged buckets are checkpointed to the
    shared folder before the overwrite, so the write never reads the files it replaces.
    Running the same merge again leaves the table unchanged.
    """
    change = latest_versions(changes, key).withColumn("bucket", _bucket(key))
    # One small integer per report year and area; listing them prunes the stored table's folders.
    touched = [r["bucket"] for r in change.select("bucket").distinct().collect()]
    if not touched:
        return
    stored = spark.read.parquet(path).filter(F.col("bucket").isin(touched))
    kept = stored.join(change.select(key), key, "left_anti")
    merged = kept.unionByName(change).checkpoint(eager=True)
    _write_buckets(merged, path, dynamic=True)


def typed_reports(crimes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed rows, quarantined raw rows). Rows whose DATE_OCC does not parse go to the
    quarantine unchanged; the others get real dates, a checked time and usable coordinates."""
    occ = report_date("DATE_OCC")
    usable = usable_point("LAT", "LON")
    typed = crimes.filter(occ.isNotNull()).select(
        "DR_NO",
        occ.alias("date_occ"),
        report_date("DATE_RPTD").alias("date_rptd"),
        F.when(valid_hhmm("TIME_OCC"), F.col("TIME_OCC")).alias("time_occ"),
        F.col("AREA").alias("area"),
        F.col("CRM_CD").alias("crime_code"),
        F.col("PREMIS_DESC").alias("premise"),
        F.when(usable, F.col("LAT")).alias("lat"),
        F.when(usable, F.col("LON")).alias("lon"),
    )
    quarantine = crimes.filter(occ.isNull())
    return typed, quarantine


def write_typed_reports(spark: SparkSession, crimes: DataFrame, typed_path: str, quarantine_path: str) -> DataFrame:
    """Write the quarantine and the typed table (new folders: existing ones are refused) and
    return the typed table as stored."""
    typed, quarantine = typed_reports(crimes)
    write_parquet(quarantine, quarantine_path, mode="errorifexists")
    write_parquet(typed, typed_path, mode="errorifexists")
    return spark.read.parquet(typed_path)


def repeated_numbers(crimes: DataFrame) -> DataFrame:
    """Report numbers on two or more rows: all rows, distinct rows and distinct statuses."""
    copies = crimes.groupBy(*crimes.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        copies.groupBy("DR_NO")
        .agg(
            F.sum("_copies").alias("rows"),
            F.count(F.lit(1)).alias("versions"),
            # The statuses of one report form a tiny set, so a set union per report is
            # cheaper than a distinct count (no expand, no extra shuffle).
            F.size(F.collect_set("STATUS")).cast("long").alias("statuses"),
        )
        .filter(F.col("rows") >= 2)
    )


QUALITY_CHECKS = ("rows", "repeated_rows", "repeated_dr_no", "bad_date_occ", "bad_time_occ", "bad_point", "unknown_age")


def quality_report(spark: SparkSession, extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Defect counts per extract and check; every check of every extract is present."""
    tagged = union_by_header([df.withColumn("extract", F.lit(name)) for name, df in extracts.items()])
    row_checks = tagged.groupBy("extract").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(report_timestamp("DATE_OCC").isNull()).alias("bad_date_occ"),
        F.count_if(~valid_hhmm("TIME_OCC")).alias("bad_time_occ"),
        F.count_if(~usable_point("LAT", "LON")).alias("bad_point"),
        F.count_if(F.col("VICT_AGE").isNull() | (F.col("VICT_AGE") <= 0)).alias("unknown_age"),
    )
    versions = tagged.groupBy(*tagged.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_number = versions.groupBy("extract", "DR_NO").agg(F.count(F.lit(1)).alias("_versions"))
    version_checks = per_number.groupBy("extract").agg(
        F.sum("_versions").alias("_distinct_rows"), F.count_if(F.col("_versions") >= 2).alias("repeated_dr_no")
    )
    names = spark.createDataFrame([(n,) for n in extracts], "extract string")
    joined = names.join(row_checks, "extract", "left").join(version_checks, "extract", "left")
    filled = joined.select(
        "extract",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("rows", "bad_date_occ", "bad_time_occ", "bad_point", "unknown_age", "repeated_dr_no")],
        (F.coalesce(F.col("rows"), F.lit(0)) - F.coalesce(F.col("_distinct_rows"), F.lit(0))).cast("long").alias("repeated_rows"),
    )
    return filled.unpivot(["extract"], list(QUALITY_CHECKS), "check", "rows")


def combine_extracts(spark: SparkSession, extracts: Sequence[DataFrame], parquet_path: str, csv_path: str) -> DataFrame:
    """Stack the extracts (headers must match), store them as Parquet, then export that table
    as one headed CSV file. Returns the stored table."""
    write_parquet(union_by_header(extracts), parquet_path)
    stored = spark.read.parquet(parquet_path)
    export_single_csv(stored, csv_path)
    return stored


def convert_csv_tables(
    spark: SparkSession, source_root: str, files: Mapping[str, tuple[str, str]], out_root: str
) -> DataFrame:
    """Convert headed CSV files to Parquet tables, one per file.

    ``files`` maps a table name to (path relative to ``source_root``, separator). Each table
    is written under ``out_root`` at the same relative path with a ``.parquet`` suffix,
    replacing earlier output. Returns (source, rows) with the rows written per table.
    """
    counts = []
    for name, (rel, sep) in files.items():
        target = f"{out_root.rstrip('/')}/{rel.rsplit('.', 1)[0]}.parquet"
        write_parquet(read_csv_inferred(spark, f"{source_root.rstrip('/')}/{rel}", sep=sep), target)
        counts.append((name, spark.read.parquet(target).count()))
    return spark.createDataFrame(counts, "source string, rows long")


# Runners over a folder of tables.

def crime_reports_distinct(spark: SparkSession, base: str) -> DataFrame:
    return distinct_rows(crime_reports(spark, base))


def crime_reports_latest_version(spark: SparkSession, base: str) -> DataFrame:
    return latest_versions(crime_reports(spark, base))


def crime_reports_upsert(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Build the stored table from the older extract, merge the newer one into it, and
    return the table after the merge."""
    table = table or new_work_dir(spark, "reports")
    older, newer = (read_table(spark, base, n) for n in CRIME_EXTRACTS)
    create_report_table(older, table)
    upsert_reports(spark, table, newer)
    return read_report_table(spark, table)


def crime_reports_typed(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    out = out or new_work_dir(spark, "typed")
    return write_typed_reports(spark, crime_reports(spark, base), f"{out}/typed", f"{out}/quarantine")


def repeated_report_numbers(spark: SparkSession, base: str) -> DataFrame:
    return repeated_numbers(crime_reports(spark, base))


def crime_quality_report(spark: SparkSession, base: str) -> DataFrame:
    return quality_report(spark, {n: read_table(spark, base, n) for n in CRIME_EXTRACTS})


def combine_crime_extracts(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    out = out or new_work_dir(spark, "combined")
    extracts = [read_table(spark, base, n) for n in CRIME_EXTRACTS]
    return combine_extracts(spark, extracts, f"{out}/crimes_combined.parquet", f"{out}/crimes_combined_csv")


# The same results in DuckDB SQL.

_ALL = "SELECT * FROM crimes_2010_2019 UNION ALL SELECT * FROM crimes_2020_2025"

CRIME_REPORTS_DISTINCT_SQL = f"SELECT DISTINCT * FROM ({_ALL})\n"

COMBINE_CRIME_EXTRACTS_SQL = f"{_ALL}\n"

REPEATED_REPORT_NUMBERS_SQL = f"""
WITH v AS (SELECT c.*, count(*) AS copies FROM ({_ALL}) c GROUP BY ALL)
SELECT DR_NO, CAST(sum(copies) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS versions,
       CAST(count(DISTINCT STATUS) AS BIGINT) AS statuses
FROM v GROUP BY DR_NO HAVING sum(copies) >= 2
"""

CRIME_REPORTS_TYPED_SQL = f"""
WITH c AS ({_ALL}),
d AS (SELECT *, CAST(try_strptime(DATE_OCC, '%Y %b %d %I:%M:%S %p') AS DATE) AS occ,
             LAT IS NOT NULL AND LON IS NOT NULL AND NOT isnan(LAT) AND NOT isnan(LON) AND LAT <> 0 AND LON <> 0 AS ok
      FROM c)
SELECT DR_NO, occ AS date_occ, CAST(try_strptime(DATE_RPTD, '%Y %b %d %I:%M:%S %p') AS DATE) AS date_rptd,
       CASE WHEN TIME_OCC BETWEEN 0 AND 2359 AND TIME_OCC % 100 < 60 THEN TIME_OCC END AS time_occ,
       AREA AS area, CRM_CD AS crime_code, PREMIS_DESC AS premise,
       CASE WHEN ok THEN LAT END AS lat, CASE WHEN ok THEN LON END AS lon
FROM d WHERE occ IS NOT NULL
"""

_EXTRACTS = (
    "SELECT 'crimes_2010_2019' AS extract, * FROM crimes_2010_2019 "
    "UNION ALL SELECT 'crimes_2020_2025' AS extract, * FROM crimes_2020_2025"
)

CRIME_QUALITY_REPORT_SQL = f"""
WITH e AS ({_EXTRACTS}),
r AS (SELECT extract, count(*) AS n_rows,
             count(*) FILTER (WHERE try_strptime(DATE_OCC, '%Y %b %d %I:%M:%S %p') IS NULL) AS n_date,
             count(*) FILTER (WHERE TIME_OCC IS NULL OR TIME_OCC < 0 OR TIME_OCC > 2359 OR TIME_OCC % 100 > 59) AS n_time,
             count(*) FILTER (WHERE LAT IS NULL OR LON IS NULL OR isnan(LAT) OR isnan(LON) OR LAT = 0 OR LON = 0) AS n_point,
             count(*) FILTER (WHERE VICT_AGE IS NULL OR VICT_AGE <= 0) AS n_age
      FROM e GROUP BY 1),
d AS (SELECT DISTINCT * FROM e),
v AS (SELECT extract, count(*) AS n_distinct FROM d GROUP BY 1),
k AS (SELECT extract, count(*) AS n_numbers FROM (SELECT extract, DR_NO FROM d GROUP BY 1, 2 HAVING count(*) >= 2) t GROUP BY 1),
x AS (SELECT r.*, v.n_distinct, coalesce(k.n_numbers, 0) AS n_numbers FROM r JOIN v USING (extract) LEFT JOIN k USING (extract))
SELECT extract, 'rows' AS "check", CAST(n_rows AS BIGINT) AS rows FROM x
UNION ALL SELECT extract, 'repeated_rows', n_rows - n_distinct FROM x
UNION ALL SELECT extract, 'repeated_dr_no', n_numbers FROM x
UNION ALL SELECT extract, 'bad_date_occ', n_date FROM x
UNION ALL SELECT extract, 'bad_time_occ', n_time FROM x
UNION ALL SELECT extract, 'bad_point', n_point FROM x
UNION ALL SELECT extract, 'unknown_age', n_age FROM x
"""
