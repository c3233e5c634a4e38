"""The physical plans the jobs are meant to produce."""

import pytest

from blotter.plans import day_parts, profiles, stations
from tests.conftest import data


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_only_the_udf_variant_runs_python(spark):
    folder = data("sf0.001")
    native = day_parts.day_part_share(spark, folder)
    udf = day_parts.day_part_share_udf(spark, folder)
    assert "EvalPython" not in plan(native)
    assert "EvalPython" in plan(udf)


def test_street_filter_and_columns_reach_the_scan(spark):
    text = plan(day_parts.day_part_share(spark, data("sf0.001")))
    assert "EqualTo(PREMIS_DESC,STREET)" in text
    assert "ReadSchema: struct<TIME_OCC:int,PREMIS_DESC:string>" in text


def test_top_locations_limit_before_the_single_ranking(spark):
    df = profiles.top_crime_locations(spark, data("sf0.001"))
    df.collect()
    assert "WindowGroupLimit" in plan(df)


def test_nearest_station_pairs_no_rows(spark):
    df = stations.nearest_station_summary(spark, data("sf0.001"))
    df.collect()
    text = plan(df)
    assert "CartesianProduct" not in text and "NestedLoopJoin" not in text
