"""Searches around crimes against plain loops over made-up rows."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations
from pathlib import Path

import pytest

from blotter.plans import forecast, series
from blotter.plans.stations import nearest_per_report
from blotter.sources.tables import CRIME_SCHEMA
from tests.builders import  STATION_SCHEMA, crime_rows

R = 6371000.0


def text_of(day: date) -> str:
    return day.strftime("%Y %b %d 12:00:00 AM")


def project(lat, lon):
    return R * math.radians(lon) * math.cos(math.radians(34.05)), R * math.radians(lat)


def crimes(spark, rows):
    return spark.createDataFrame(crime_rows(*rows), CRIME_SCHEMA)


def test_series_match_all_pairs(spark, folder):
    draw = random.Random(5)
    rows = [
        {
            "DR_NO": draw.randrange(1, 500), "CRM_CD": draw.choice([510, 330]),
            "DATE_OCC": text_of(date(2019, 1, 1) + timedelta(days=draw.randrange(400))),
            "MOCODES": draw.choice(["0344", "0344  0100", " 0200 0100", "0300", "", None]),
            "LAT": round(34 + draw.random() * 0.03, 4), "LON": round(-118 + draw.random() * 0.03, 4),
        }
        for _ in range(700)
    ]
    rows += rows[:20] + [{"DR_NO": 900, "LAT": None}, {"DR_NO": 901, "DATE_OCC": "2019 Feb 30 12:00:00 AM"}]

    known = [
        (r["DR_NO"], r["CRM_CD"], date.fromisoformat("2019-01-01"), r["DATE_OCC"], set((r["MOCODES"] or "").split()), project(r["LAT"], r["LON"]))
        for r in rows[:700]
    ]
    days = {text_of(date(2019, 1, 1) + timedelta(days=k)): k for k in range(400)}
    group = {}
    find = lambda k: k if group.setdefault(k, k) == k else find(group[k])
    linked = set()
    for (a, crime, _, at, how, p), (b, crime2, _, at2, how2, q) in combinations(known, 2):
        if a != b and crime == crime2 and how & how2 and abs(days[at] - days[at2]) <= 30 and math.dist(p, q) <= 500:
            linked |= {a, b}
            low, high = sorted((find(a), find(b)))
            group[high] = low
    sizes = Counter(find(k) for k in linked)
    assert max(sizes.values()) > 10 and len(sizes) > 10
    found = series.find_series(crimes(spark, rows), folder).collect()
    assert {tuple(r) for r in found} == {(k, find(k), sizes[find(k)]) for k in linked} and len(found) == len(linked)


def test_reports_without_links_are_not_stored_between_steps(spark, folder):
    """Most reports have no link, so working tables must not grow with all reports and their methods."""
    alone = [{"DR_NO": k, "LAT": 33 + k * 0.01, "MOCODES": "0100 0200 0300"} for k in range(100, 300)]
    chain = [{"DR_NO": k, "LAT": 40 + k * 0.004, "MOCODES": "0100 0200"} for k in range(1, 31)]  # 13 km, so over several tiles
    found = series.find_series(crimes(spark, alone + chain), folder)
    assert {tuple(r) for r in found.collect()} == {(k, 1, 30) for k in range(1, 31)}
    stored = [spark.read.parquet(str(done.parent)).count() for done in Path(folder).rglob("_SUCCESS")]
    assert 30 <= max(stored) < 60


def test_columns_keep_their_types_without_stations(spark):
    some = spark.createDataFrame([(-118.0, 34.0, 1, "A", "", 1)], STATION_SCHEMA)
    near = lambda found: nearest_per_report(crimes(spark, [{}]), found, ("AREA",), ("PREC",))
    assert near(some).dtypes == near(some.limit(0)).dtypes and near(some.limit(0)).count() == 0


def test_forecast_uses_earlier_years_alone(spark):
    """Area 1 repeats its year exactly; area 2 has one report in all."""
    rows = [{"AREA": 1, "DATE_OCC": text_of(date(y, m, 3))} for y in range(2015, 2020) for m in range(1, 13) for _ in range(m)]
    rows += [{"AREA": 2, "DATE_OCC": text_of(date(2016, 2, 1))}, {"AREA": 3, "DATE_OCC": None}]
    found = defaultdict(list)
    for r in sorted(forecast.monthly_forecast(crimes(spark, rows)).collect()):
        found[r["AREA"]].append((r["year"], r["month"], r["actual"], r["forecast"]))
    assert set(found) == {1, 2}
    assert found[1] == [(2019, m, m, m) for m in range(1, 13)] + [(2020, m, None, m) for m in range(1, 13)]
    assert all(a in (0, None) and 0 <= f <= 1 for *_, a, f in found[2]) and len(found[2]) == 24
    assert forecast.monthly_forecast(crimes(spark, rows[-1:])).count() == 0
