"""Small tables built by the tests, written as Parquet under the names the jobs read.

All values here are made up for the tests (addresses, names, codes, coordinates)."""

from __future__ import annotations

import os

from blotter.sources.tables import CRIME_COLUMNS, CRIME_SCHEMA

DEFAULTS = {
    "DR_NO": 1, "DATE_RPTD": "2020 Jan 02 12:00:00 AM", "DATE_OCC": "2020 Jan 01 12:00:00 AM",
    "TIME_OCC": 800, "AREA": 1, "AREA_NAME": "Central", "RPT_DIST_NO": 101, "PART_1_2": 1,
    "CRM_CD": 510, "CRM_CD_DESC": "VEHICLE - STOLEN", "MOCODES": "0344", "VICT_AGE": 30,
    "VICT_SEX": "M", "VICT_DESCENT": "W", "PREMIS_CD": 101, "PREMIS_DESC": "STREET",
    "WEAPON_USED_CD": None, "WEAPON_DESC": None, "STATUS": "IC", "STATUS_DESC": "Invest Cont",
    "CRM_CD_1": 510, "LOCATION": "100 MAIN ST", "CROSS_STREET": None, "LAT": 34.05, "LON": -118.25,
}


def crime_rows(*rows: dict) -> list[tuple]:
    return [tuple({**DEFAULTS, **r}[c] for c in CRIME_COLUMNS) for r in rows]


def write_crimes(spark, folder: str, older: list[dict], newer: list[dict] = ()) -> str:
    for name, rows in (("crimes_2010_2019", older), ("crimes_2020_2025", newer)):
        spark.createDataFrame(crime_rows(*rows), CRIME_SCHEMA).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder


def write_table(spark, folder: str, name: str, rows, schema) -> str:
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


STATION_SCHEMA = "X double, Y double, FID int, DIVISION string, LOCATION string, PREC int"
INCOME_SCHEMA = "ZIP_CODE int, COMMUNITY string, ESTIMATED_MEDIAN_INCOME string"
BLOCK_SCHEMA = (
    "type string, properties struct<CB20:string, CT20:string, BG20:string, FEAT_TYPE:string, CITY:string, "
    "COMM:string, ZCTA20:string, POP20:bigint, HOUSING20:bigint>, "
    "geometry struct<type:string, coordinates:array<array<array<double>>>>"
)
EMPLOYEE_SCHEMA = "id bigint, name string, salary int, dep_id int"


def block(i: int, zip_code, pop, comm=None, housing=None, geometry=True):
    geom = ("Polygon", [[[-118.0, 34.0], [-118.0, 34.1], [-118.1, 34.1], [-118.0, 34.0]]]) if geometry else None
    return ("Feature", (f"B{i}", "T", "G", "land", "LA", comm, zip_code, pop, housing), geom)
