"""Near repeats, late reports and code tables against plain loops over made-up rows."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest

from blotter.operators import near
from blotter.operators.near import near_pairs
from blotter.plans import codes, late_reports, near_repeats
from tests.test_places_and_series import crimes, project, text_of


def test_near_pairs_match_all_pairs(spark):
    draw = random.Random(3)
    places = {(draw.choice("ab"), draw.randrange(-60, 60), draw.randrange(-30, 30)) for _ in range(600)}
    rows = [(*place, number) for number, place in enumerate(sorted(places))]
    expected = {
        frozenset((a[3], b[3])) for a, b in combinations(rows, 2) if a[0] == b[0] and abs(a[1] - b[1]) <= 10 and abs(a[2] - b[2]) <= 3
    }
    table = spark.createDataFrame(rows + [(None, 1, 1, 900), ("a", None, 1, 901)], "kind string, x int, day int, id int")
    found = [frozenset((r["a"]["id"], r["b"]["id"])) for r in near_pairs(table, ["kind"], {"x": 10, "day": 3}).collect()]
    assert len(found) == len(set(found)) == len(expected) > 1000 and set(found) == expected
    assert near_pairs(table.limit(0), ["kind"], {"x": 10, "day": 3}).count() == 0


def test_candidates_match_all_pairs(monkeypatch):
    monkeypatch.setattr(near, "PAIRS_AT_ONCE", 50)
    draw = np.random.default_rng(3)
    kind, x, y = draw.integers(0, 2, 200), draw.integers(-9, 9, 200), draw.integers(5, 20, 200)
    for own in (True, False):
        found = [frozenset(map(int, pair)) for part in near.candidates(kind, (x, y), (1, 2), own) for pair in zip(*part)]
        expected = {
            frozenset((a, b)) for a, b in combinations(range(200), 2)
            if kind[a] == kind[b] and abs(x[a] - x[b]) <= 1 and abs(y[a] - y[b]) <= 2 and (own or (x[a], y[a]) != (x[b], y[b]))
        }
        assert len(found) == len(set(found)) > 200 and set(found) == expected


def test_near_repeats_match_all_pairs(spark, folder):
    draw = random.Random(4)
    rows = [
        {
            "DR_NO": number, "CRM_CD": draw.choice([510, 330]), "DATE_OCC": text_of(date(2019, 1, 1) + timedelta(days=draw.randrange(90))),
            "LAT": round(34 + draw.random() * 0.01, 4), "LON": round(-118 + draw.random() * 0.01, 4),
        }
        for number in range(250)
    ]
    rows += [{**row, "DR_NO": row["DR_NO"] + 1000} for row in rows[:20]]  # other reports at the same place and time
    odd = [{"CRM_CD": 900, "LAT": 0.0}, {"CRM_CD": 900, "DATE_OCC": "N/A"}, {"CRM_CD": 900}, {"CRM_CD": 901, "LON": math.nan}]
    band = lambda value, bounds: next((b for b in bounds if value <= b), None)
    close, soon, both, total = Counter(), Counter(), Counter(), Counter()
    for a, b in combinations(rows, 2):
        if a["CRM_CD"] == b["CRM_CD"]:
            far = band(math.dist(project(a["LAT"], a["LON"]), project(b["LAT"], b["LON"])), (100, 200, 400))
            apart = [r["DATE_OCC"] for r in (a, b)]
            late = band(abs(DAY[apart[0]] - DAY[apart[1]]), (7, 14, 28))
            for counter, key in ((close, far), (soon, late), (both, (far, late)), (total, None)):
                counter[a["CRM_CD"], key] += 1
    found = near_repeats.repeat_ratios(crimes(spark, rows + odd + rows[:50]), folder + "/work").collect()
    assert len(found) == 18 and sum(r["pairs"] for r in found) > 500
    for r in found:
        code = r["CRM_CD"]
        expected = close[code, r["metres"]] * soon[code, r["days"]] / total[code, None]
        assert r["pairs"] == both[code, (r["metres"], r["days"])]
        assert r["expected"] == pytest.approx(expected) and r["ratio"] == pytest.approx(r["pairs"] / expected)


DAY = {text_of(date(2019, 1, 1) + timedelta(days=n)): n for n in range(90)}


def test_near_repeats_without_chance(spark, folder):
    """Two events far apart: no pair is near, so nothing is expected and there is no ratio."""
    rows = [{"DR_NO": 1, "LAT": 34.0}, {"DR_NO": 2, "LAT": 35.0}]
    found = near_repeats.repeat_ratios(crimes(spark, rows), folder + "/far").collect()
    assert len(found) == 9 and {tuple(r)[3:] for r in found} == {(0, 0.0, None)}
    assert near_repeats.repeat_ratios(crimes(spark, rows[:1]), folder + "/one").count() == 0


def test_late_reports_by_hand(spark):
    number = iter(range(100))

    def reports(n, occurred, reported):
        return [{"DR_NO": next(number), "DATE_OCC": text_of(occurred), "DATE_RPTD": text_of(reported)} for _ in range(n)]

    jan, feb, mar = (date(2019, m, 5) for m in (1, 2, 3))
    rows = reports(4, jan, jan) + reports(2, jan, feb) + reports(3, jan, mar) + reports(6, feb, feb) + reports(3, feb, mar) + reports(10, mar, mar)
    odd = reports(2, mar, jan)  # reported before they happened
    odd += [{"DR_NO": 200, "DATE_OCC": "N/A"}, {"DR_NO": 201, "DATE_RPTD": None}]
    odd += [{"DR_NO": 0, "DATE_OCC": text_of(mar), "DATE_RPTD": text_of(mar)}]  # a later version of the first report
    # After one month 10 reports have become 15; after two, January's 6 have become 9.
    expected = {(2019, 1): (9, 9.0), (2019, 2): (9, 9 * 1.5), (2019, 3): (10, 10 * 1.5 * 1.5)}
    found = late_reports.expected_reports(crimes(spark, rows + odd + rows[:7])).collect()
    assert {(r["year"], r["month"]): (r["reported"], pytest.approx(r["expected"])) for r in found} == expected
    assert late_reports.expected_reports(crimes(spark, odd[2:4])).count() == 0


def test_codes_are_split_off_and_joined_again(spark, folder):
    rows = [
        {"AREA_NAME": "Central"}, {"AREA_NAME": "central"}, {"AREA_NAME": "central"}, {"AREA_NAME": "Central"}, {"AREA_NAME": "Central "},
        {"PREMIS_CD": None, "PREMIS_DESC": "YARD"}, {"WEAPON_USED_CD": 7, "WEAPON_DESC": None}, {"STATUS": None, "STATUS_DESC": None},
    ]
    table = crimes(spark, rows + rows[-1:])
    stored = codes.split_off_codes(table, f"{folder}/codes", f"{folder}/crimes")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in stored.collect()}
    assert found == {
        ("area", "1"): ("Central", 3, 9), ("crime", "510"): ("VEHICLE - STOLEN", 1, 9), ("premise", "101"): ("STREET", 1, 8),
        ("weapon", "7"): (None, 0, 1), ("status", "IC"): ("Invest Cont", 1, 7),
    }
    slim = spark.read.parquet(f"{folder}/crimes")
    assert slim.schema.names == table.schema.names
    assert Counter(r["PREMIS_DESC"] for r in slim.collect()) == {None: 8, "YARD": 1}

    usual = defaultdict(lambda: None, {code: values[0] for code, values in found.items()})
    expected = Counter()
    for row in (r.asDict() for r in table.collect()):
        for name, (code, text) in codes.CODE_LISTS.items():
            row[text] = row[text] if row[code] is None else usual[name, str(row[code])]
        expected[tuple(row.values())] += 1
    assert Counter(map(tuple, codes.with_descriptions(slim, stored).collect())) == expected
