"""Approximate jobs against exact answers computed by brute force over the same rows."""

import math

import pytest

from blotter.plans import calendar, profiles, stations
from tests.conftest import data
from tests.oracle import duckdb_over

CRIMES = "(SELECT * FROM crimes_2010_2019 UNION ALL SELECT * FROM crimes_2020_2025)"


def _within_rank(values, got, q, tol_share=0.01):
    """True when ``got`` sits at a position within tol_share * n of ceil(q * n)."""
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    positions = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(positions) and min(abs(p - target) for p in positions) <= max(1.0, tol_share * n)


@pytest.fixture(scope="module")
def sf():
    return data("sf0.01")


def test_distinct_locations_within_5_percent(spark, sf):
    exact = dict(duckdb_over(sf).sql(
        f"SELECT AREA, count(DISTINCT regexp_replace(trim(LOCATION, ' '), ' +', ' ', 'g')) FROM {CRIMES} c GROUP BY 1"
    ).fetchall())
    got = {r["AREA"]: r for r in profiles.approx_distinct_locations_per_area(spark, sf).collect()}
    assert set(got) == set(exact)
    for area, n in exact.items():
        assert abs(got[area]["locations"] - n) <= 0.05 * n


def test_distinct_reports_within_5_percent(spark, sf):
    exact = {r[0]: (r[1], r[2]) for r in duckdb_over(sf).sql(
        f"SELECT year(try_strptime(DATE_RPTD, '%Y %b %d %I:%M:%S %p')), count(*), count(DISTINCT DR_NO) FROM {CRIMES} c GROUP BY 1"
    ).fetchall()}
    got = {r["year"]: (r["rows"], r["reports"]) for r in calendar.approx_distinct_reports_per_year(spark, sf).collect()}
    assert set(got) == set(exact)
    for year, (rows, n) in exact.items():
        assert got[year][0] == rows and abs(got[year][1] - n) <= 0.05 * n


def test_median_victim_age(spark, sf):
    ages = {}
    for code, age in duckdb_over(sf).sql(f"SELECT CRM_CD, VICT_AGE FROM {CRIMES} c WHERE VICT_AGE > 0").fetchall():
        ages.setdefault(code, []).append(age)
    got = {r["CRM_CD"]: r for r in profiles.approx_median_victim_age_by_crime_type(spark, sf).collect()}
    assert set(got) == set(ages)
    for code, values in ages.items():
        assert got[code]["known_ages"] == len(values)
        assert _within_rank(values, got[code]["median_age"], 0.5)


def test_report_delay_quantiles(spark, sf):
    delays = {}
    sql = (f"SELECT CRM_CD, CAST(CAST(try_strptime(DATE_RPTD, '%Y %b %d %I:%M:%S %p') AS DATE) - "
           f"CAST(try_strptime(DATE_OCC, '%Y %b %d %I:%M:%S %p') AS DATE) AS INTEGER) AS d FROM {CRIMES} c")
    for code, d in duckdb_over(sf).sql(f"SELECT * FROM ({sql}) WHERE d IS NOT NULL").fetchall():
        delays.setdefault(code, []).append(d)
    got = {r["CRM_CD"]: r for r in calendar.report_delay_quantiles(spark, sf).collect()}
    assert set(got) == set(delays)
    for code, values in delays.items():
        assert got[code]["reports"] == len(values)
        assert _within_rank(values, got[code]["p50"], 0.5)
        assert _within_rank(values, got[code]["p95"], 0.95)


def test_distance_quantiles(spark, sf):
    nearest = stations.nearest_station_per_crime(spark, sf).collect()
    by_division = {}
    for r in nearest:
        by_division.setdefault(r["division"], []).append(r["distance"])
    got = {r["division"]: r for r in stations.approx_distance_quantiles_per_station(spark, sf).collect()}
    assert set(got) == set(by_division)
    for division, values in by_division.items():
        assert got[division]["reports"] == len(values)
        assert _within_rank(values, got[division]["p50"], 0.5)
        assert _within_rank(values, got[division]["p90"], 0.9)
