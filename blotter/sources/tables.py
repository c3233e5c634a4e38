"""The table catalogue: where each table lives under a base folder and how the crime extracts
combine into one incident log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# The two extracts of the incident log, split by report date.
CRIME_EXTRACTS = ("crimes_2010_2019", "crimes_2020_2025")

# Columns of an incident-log extract, in file order.
CRIME_COLUMNS = (
    "DR_NO", "DATE_RPTD", "DATE_OCC", "TIME_OCC", "AREA", "AREA_NAME", "RPT_DIST_NO",
    "PART_1_2", "CRM_CD", "CRM_CD_DESC", "MOCODES", "VICT_AGE", "VICT_SEX", "VICT_DESCENT",
    "PREMIS_CD", "PREMIS_DESC", "WEAPON_USED_CD", "WEAPON_DESC", "STATUS", "STATUS_DESC",
    "CRM_CD_1", "LOCATION", "CROSS_STREET", "LAT", "LON",
)

# Declared schema of an extract, for readers that must not infer (file streams, CSV).
CRIME_SCHEMA = (
    "DR_NO BIGINT, DATE_RPTD STRING, DATE_OCC STRING, TIME_OCC INT, AREA INT, AREA_NAME STRING, "
    "RPT_DIST_NO INT, PART_1_2 INT, CRM_CD INT, CRM_CD_DESC STRING, MOCODES STRING, VICT_AGE INT, "
    "VICT_SEX STRING, VICT_DESCENT STRING, PREMIS_CD INT, PREMIS_DESC STRING, WEAPON_USED_CD INT, "
    "WEAPON_DESC STRING, STATUS STRING, STATUS_DESC STRING, CRM_CD_1 INT, LOCATION STRING, "
    "CROSS_STREET STRING, LAT DOUBLE, LON DOUBLE"
)
STATION_SCHEMA = "X DOUBLE, Y DOUBLE, FID INT, DIVISION STRING, LOCATION STRING, PREC INT"
INCOME_SCHEMA = "ZIP_CODE INT, COMMUNITY STRING, ESTIMATED_MEDIAN_INCOME STRING"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, schema: str | None = None) -> DataFrame:
    """Read one Parquet table of the catalogue, with its stored schema unless another is declared. Filters and
    projections applied later are pushed into the scan by the optimizer."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(table_path(base, name))


def union_by_header(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack tables that must share one header: same column names in the same order.

    Rows are kept as they are (a UNION ALL). A header that differs in names or order raises
    instead of silently aligning values by position.
    """
    if not frames:
        raise ValueError("no tables to combine")
    first = frames[0]
    for other in frames[1:]:
        if other.columns != first.columns:
            raise ValueError(f"headers differ: {first.columns} vs {other.columns}")
    out = first
    for other in frames[1:]:
        out = out.unionByName(other)
    return out


def crime_reports(spark: SparkSession, base: str, extracts: Sequence[str] = CRIME_EXTRACTS) -> DataFrame:
    """All rows of the incident-log extracts as one table (repeated rows kept)."""
    return union_by_header([read_table(spark, base, name) for name in extracts])
