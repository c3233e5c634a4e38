"""Column expressions on single values, including malformed ones."""

import math

import pytest
from pyspark.sql import functions as F

from blotter.functions import (
    EARTH_RADIUS_M, PROJECTION_LATITUDE, day_part, normalize_address,
    planar_distance, project_x, project_y, report_date, usable_point, valid_hhmm,
)


def one(spark, expr, value, dtype):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("hhmm,label", [
    (None, "Nixta"), (0, "Nixta"), (459, "Nixta"), (500, "Prwi"), (1159, "Prwi"), (1160, "Nixta"),
    (1200, "Apogeuma"), (1659, "Apogeuma"), (1700, "Vradi"), (2059, "Vradi"), (2100, "Nixta"),
    (2400, "Nixta"), (9999, "Nixta"), (-5, "Nixta"),
])
def test_day_part(spark, hhmm, label):
    assert one(spark, day_part, hhmm, "int") == label


@pytest.mark.parametrize("hhmm,ok", [(0, True), (1, True), (1200, True), (2359, True), (2400, False),
                                     (1275, False), (1160, False), (-1, False), (None, False)])
def test_valid_hhmm(spark, hhmm, ok):
    assert one(spark, valid_hhmm, hhmm, "int") is ok


@pytest.mark.parametrize("text,expected", [
    ("2010 Feb 20 12:00:00 AM", "2010-02-20"), ("2012 jan 06 12:00:00 AM", "2012-01-06"),
    ("2013 Feb 30 12:00:00 AM", None), ("0000 Jan 00 12:00:00 AM", None), ("N/A", None), ("", None), (None, None),
    ("2016 Feb 29 12:00:00 AM", "2016-02-29"), ("2015 Feb 29 12:00:00 AM", None),
])
def test_report_date(spark, text, expected):
    got = one(spark, report_date, text, "string")
    assert (got.isoformat() if got else None) == expected


@pytest.mark.parametrize("text,expected", [
    ("  100 N  MAIN     ST  ", "100 N MAIN ST"), ("Main St", "Main St"), ("", ""), (None, None),
])
def test_normalize_address(spark, text, expected):
    assert one(spark, normalize_address, text, "string") == expected


def test_projection_and_usable_points(spark):
    df = spark.createDataFrame([(34.05, -118.25, 34.06, -118.25)], "a double, b double, c double, d double")
    row = df.select(
        project_x("b").alias("x"), project_y("a").alias("y"),
        planar_distance(project_x("b"), project_y("a"), project_x("d"), project_y("c")).alias("d"),
    ).first()
    assert row["x"] == pytest.approx(EARTH_RADIUS_M * math.radians(-118.25) * math.cos(math.radians(PROJECTION_LATITUDE)))
    assert row["y"] == pytest.approx(EARTH_RADIUS_M * math.radians(34.05))
    assert row["d"] == pytest.approx(EARTH_RADIUS_M * math.radians(0.01), rel=1e-9)
    pts = spark.createDataFrame(
        [(34.0, -118.0), (0.0, -118.0), (34.0, 0.0), (None, -118.0), (float("nan"), -118.0)], "la double, lo double"
    )
    assert [r[0] for r in pts.select(usable_point("la", "lo")).collect()] == [True, False, False, False, False]
