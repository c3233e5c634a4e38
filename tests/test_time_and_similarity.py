"""Joins by time and likeness, subtotals, hot spots and address summaries, against plain loops over made-up rows."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from blotter.operators import spellings
from blotter.operators.asof import as_of_join
from blotter.operators.intervals import overlapping_pairs
from blotter.plans import addresses, hotspots, methods, outcomes, series, totals
from blotter.sources.tables import CRIME_SCHEMA
from tests.builders import DEFAULTS, crime_rows
from tests.test_places_and_series import project, text_of
from tests.test_plans import plan


def crimes(spark, rows):
    return spark.createDataFrame(crime_rows(*rows), CRIME_SCHEMA)


@pytest.mark.parametrize("span", [1, 7, 1000])
def test_as_of_join_matches_plain_loops(spark, span):
    draw = random.Random(span)
    asked = [(k, draw.choice([1, 1, 1, 2, None]), draw.choice([None, *range(-5, 60)]), "x") for k in range(300)]
    states = [(draw.choice([1, 1, 1, 2, 3]), draw.choice([None, *range(50)]), draw.choice([None, "a", "b", "c"])) for _ in range(80)]
    order = lambda s: (s[1] is not None, s[1] or 0, s[2] is not None, s[2] or "")
    expected = {}
    for number, key, day, _ in asked:
        known = [s for s in states if s[0] == key and (s[1] is None or (day is not None and s[1] <= day))]
        expected[number] = max(known, key=order)[1:] if known else None
    found = as_of_join(
        spark.createDataFrame(asked, "number int, key int, day int, state string"), spark.createDataFrame(states, "key int, since int, state string"),
        ["key"], "day", "since", ["state"], span,
    ).collect()
    assert len(found) == len(asked)
    assert {r["number"]: r["known"] and tuple(r["known"]) for r in found} == expected


def test_arrest_rates_by_hand(spark):
    day = lambda n: text_of(date(2020, 1, 1) + timedelta(days=n))
    rows = [
        {"DR_NO": 1, "DATE_OCC": day(0), "DATE_RPTD": day(1), "STATUS": "IC"}, {"DR_NO": 1, "DATE_OCC": day(5), "DATE_RPTD": day(30), "STATUS": "AA"},
        {"DR_NO": 2, "DATE_OCC": day(0), "DATE_RPTD": day(31), "STATUS": "JA"},  # not reported yet after 30 days
        {"DR_NO": 3, "DATE_OCC": day(0), "DATE_RPTD": None, "STATUS": "AA"}, {"DR_NO": 3, "DATE_OCC": None, "DATE_RPTD": day(60), "STATUS": "AO"},
        {"DR_NO": 4, "DATE_OCC": day(0), "DATE_RPTD": day(2), "STATUS": None}, {"DR_NO": 4, "DATE_OCC": day(0), "DATE_RPTD": day(2), "STATUS": "AA"},
        {"DR_NO": 5, "DATE_OCC": "N/A", "DATE_RPTD": day(100), "STATUS": "AA"}, {"DR_NO": 6, "DATE_OCC": day(80), "DATE_RPTD": day(81), "STATUS": "AA"},
    ]
    found = outcomes.arrest_rate_by_age(crimes(spark, rows + rows[:2])).collect()
    assert sorted(map(tuple, found)) == [(2020, 30, 4, 3, 75.0), (2020, 90, 4, 3, 75.0)]
    assert outcomes.arrest_rate_by_age(crimes(spark, rows[7:8])).count() == 0


def test_overlapping_intervals_match_all_pairs(spark):
    draw = random.Random(8)
    rows = []
    for k in range(250):
        first = draw.randrange(-40, 400)
        rows.append((draw.choice(["n", "s"]), k, first, first + draw.choice([0, 0, 1, 3, 7, 8, 60, 500])))
    expected = {
        (a[0], a[1], b[1], max(a[2], b[2]), min(a[3], b[3])) for a, b in combinations(rows, 2) if a[0] == b[0] and max(a[2], b[2]) <= min(a[3], b[3])
    }
    odd = [("n", 900, 5, 4), (None, 901, 1, 2), ("n", None, 1, 2), ("n", 902, None, 2)]
    table = spark.createDataFrame(rows + odd, "area string, id int, first int, last int")
    found = [tuple(r) for r in overlapping_pairs(table, ["area"], "id", "first", "last").collect()]
    assert len(found) == len(expected) > 1000 and set(found) == expected
    assert overlapping_pairs(table.limit(0), ["area"], "id", "first", "last").count() == 0


def test_overlapping_series(spark, folder):
    """Three series at three places; the second one reaches into another area."""
    row = lambda number, n, place, area=1, crime=510: {
        "DR_NO": number, "DATE_OCC": text_of(date(2019, 1, 1) + timedelta(days=n)), "LAT": 34.0 + place, "AREA": area, "CRM_CD": crime,
    }
    rows = [row(1, 0, 0), row(2, 20, 0), row(3, 20, 0.5), row(4, 45, 0.5), row(5, 50, 0.5, area=2), row(6, 46, 0.9), row(7, 60, 0.9), row(8, 5, 0.7)]
    found = series.overlapping_in_area(crimes(spark, rows + rows[:3]), folder).collect()
    day = lambda n: date(2019, 1, 1) + timedelta(days=n)
    assert [tuple(r) for r in found] == [(1, 1, 3, day(20), day(20))]


def test_totals_match_plain_loops(spark):
    draw = random.Random(4)
    rows = [
        {"DR_NO": draw.randrange(60), "AREA": draw.choice([1, 2]), "CRM_CD": draw.choice([510, 330, 440]),
         "DATE_OCC": draw.choice(["2019 Feb 01 12:00:00 AM", "2020 Feb 01 12:00:00 AM", None, "2019 Feb 30 12:00:00 AM"])}
        for _ in range(150)
    ]
    expected, reports = Counter(), defaultdict(set)
    for r in rows:
        year = int(r["DATE_OCC"][:4]) if r["DATE_OCC"] and "30" not in r["DATE_OCC"] else None
        for k in range(8):
            flags = tuple(bool(k >> i & 1) for i in range(3))
            group = tuple(None if summed else v for v, summed in zip((r["AREA"], year, r["CRM_CD"]), flags)) + flags
            expected[group] += 1
            reports[group].add(r["DR_NO"])
    found = totals.totals_with_subtotals(crimes(spark, rows)).collect()
    assert len(found) == len(expected) and {tuple(r)[:6]: tuple(r)[6:] for r in found} == {g: (n, len(reports[g])) for g, n in expected.items()}


def test_unusual_days_match_plain_loops(spark):
    draw = random.Random(6)
    days = [draw.choice([k, 40, 41, 90]) for k in range(120) for _ in range(2)] + [0]
    rows = [{"DR_NO": draw.randrange(150), "AREA": draw.choice([1, 2]), "CRM_CD": 510, "DATE_OCC": text_of(date(2019, 1, 1) + timedelta(days=k))} for k in days]
    counts = Counter((a, k) for a, k, _ in {(r["AREA"], k, r["DR_NO"]) for r, k in zip(rows, days)})
    expected = set()
    for (area, k), n in counts.items():
        usual = sum(counts[area, j] for j in range(k - 28, k)) / 28
        if k >= 28 and n >= 3 and n > usual + 3 * math.sqrt(usual):
            expected.add((area, 510, date(2019, 1, 1) + timedelta(days=k), n, usual))
    found = totals.unusual_days(crimes(spark, rows + rows[:9] + [{"DR_NO": 1, "DATE_OCC": ""}])).collect()
    assert expected and {tuple(r) for r in found} == expected and len(found) == len(expected)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("few", [1, 240, 500])  # all texts by their pieces, one district of two, none
def test_similar_spellings_match_all_pairs(spark, monkeypatch, few):
    monkeypatch.setattr(spellings, "FEW_TEXTS", few)
    draw = random.Random(1)
    base = ["MAIN STREET", "É AVE", "", "AB", "ABCABCABC", "OAK"]

    def changed(text):
        for _ in range(draw.randrange(4)):
            k = draw.randrange(len(text) + 1)
            text = text[:k] + draw.choice(["", "A", "é", " "]) + text[k + draw.randrange(2) :]
        return text

    texts = sorted({(draw.randrange(2), changed(draw.choice(base))) for _ in range(500)})
    expected = {(g, a, b, edits(a, b)) for (g, a), (h, b) in combinations(texts, 2) if g == h and edits(a, b) <= 2}
    found = spellings.similar_pairs(spark.createDataFrame(texts + [(None, "A"), (1, None)], "district int, text string"), ["district"], "text").collect()
    assert len(found) == len(expected) > 1000 and {tuple(r) for r in found} == expected


@pytest.mark.parametrize("few", [1, 500])
def test_similar_spellings_keep_other_columns(spark, monkeypatch, few):
    monkeypatch.setattr(spellings, "FEW_TEXTS", few)
    texts = spark.createDataFrame([(1, "OAK ST", 7), (1, "OAK", None), (1, "OAK S", 9), (2, "OAK", 1), (None, "OAK S", 2)], "district int, text string, n int")
    found = {tuple(r) for r in spellings.similar_pairs(texts, ["district"], "text", ["n"]).collect()}
    assert found == {(1, "OAK", "OAK S", 2, None, 9), (1, "OAK S", "OAK ST", 1, 9, 7)}


def test_address_variants_by_hand(spark):
    # Made-up addresses: other digits, another district and a third edit keep spellings apart.
    rows = [{"LOCATION": t} for t in ("100  MAIN ST ", "100 MAIN ST", "100 MIAN ST", "100 MAIN ST.", "101 MAIN ST", "100 MAIN AX.")]
    rows += [{"LOCATION": "100 MAIN SX", "RPT_DIST_NO": 102}]
    found = sorted(tuple(r) for r in addresses.variants_of_addresses(crimes(spark, rows)).collect())
    assert found == [
        (101, "100 MAIN AX.", "100 MAIN ST.", 2, 1, 1), (101, "100 MAIN ST", "100 MAIN ST.", 1, 2, 1), (101, "100 MAIN ST", "100 MIAN ST", 2, 2, 1),
    ]


def test_few_addresses_are_compared_without_their_pieces(spark):
    rows = [{"LOCATION": f"{k % 9}00 {name}", "RPT_DIST_NO": 101 + k % 2} for k in range(90) for name in ("OAK ST", "OAK AV", "ELM ST", None)]
    found = addresses.variants_of_addresses(crimes(spark, rows + [{"RPT_DIST_NO": None}]))
    assert len(found.collect()) == 18
    ran = plan(found).split("Initial Plan")[0]
    assert "Generate" not in ran and ran.count("partial_count") == 1  # spellings are counted once and not cut


def test_addresses_of_any_range(spark, folder):
    draw = random.Random(2)
    rows = [(draw.randrange(800), f"{draw.randrange(3000)}  OAK ST") for _ in range(20_000)]
    table = spark.createDataFrame(rows, "n int, LOCATION string").select(
        F.date_format(F.date_add(F.lit("2019-06-01").cast("date"), F.col("n")), "yyyy MMM dd hh:mm:ss a").alias("DATE_OCC"), "LOCATION"
    )
    addresses.write_daily_summaries(table.unionByName(spark.createDataFrame([("N/A", "x")], table.schema)), f"{folder}/daily")
    start = date(2019, 6, 1)
    ranges = [(a, b) for a, b in ((0, 0), (0, 799), (5, 4), (3, 40), (100, 611), (900, 950), (-5, 2))]
    asked = spark.createDataFrame([(k, start + timedelta(days=a), start + timedelta(days=b)) for k, (a, b) in enumerate(ranges)], "id int, first_day date, last_day date")
    found = {r["id"]: r for r in addresses.addresses_between(spark.read.parquet(f"{folder}/daily"), asked).collect()}
    for k, (a, b) in enumerate(ranges):
        inside = [address for n, address in rows if a <= n <= b]
        assert found[k]["crime_total"] == len(inside) and found[k]["addresses"] == pytest.approx(len(set(inside)), rel=0.05)


@pytest.mark.parametrize("first, last", [(0, 0), (1, 6), (0, 16383), (-7, 9), (18000, 20000), (5, 4)])
def test_blocks_make_up_the_days(first, last):
    found = addresses.blocks_between(first, last)
    assert [day for level, k in found for day in range(k << level, k + 1 << level)] == list(range(first, last + 1)) and len(found) < 30


def test_hotspots_match_plain_loops(spark):
    draw = random.Random(3)
    place = lambda: {"LAT": 34 + draw.random() * 0.06, "LON": -118 + draw.random() * 0.05}
    rows = [{"DR_NO": k, "CRM_CD": draw.choice([510, 330]), **place()} for k in range(60)] + [{"DR_NO": k, "LAT": 34.001, "LON": -117.999} for k in range(70, 90)]
    cell = lambda r: tuple(math.floor(v / 500) for v in project(r["LAT"], r["LON"]))
    cells = {cell(r) for r in rows}
    xs, ys = [range(min(c[i] for c in cells), max(c[i] for c in cells) + 1) for i in (0, 1)]
    n, expected = len(xs) * len(ys), {}
    for code in (510, 330):
        c = Counter(at for at, _ in {(cell(r), r["DR_NO"]) for r in rows if {**DEFAULTS, **r}["CRM_CD"] == code})
        mean = sum(c.values()) / n
        variance = sum((c[x, y] - mean) ** 2 for x in xs for y in ys) / n
        for x in xs:
            for y in ys:
                near = [(i, j) for i in (x - 1, x, x + 1) for j in (y - 1, y, y + 1) if i in xs and j in ys]
                z = (sum(c[p] for p in near) - mean * len(near)) / math.sqrt(variance * (n * len(near) - len(near) ** 2) / (n - 1))
                if z >= 2.576:
                    expected[code, x, y] = (c[x, y], pytest.approx(z))
    odd = [rows[-1], {"DR_NO": 1, "LAT": 0.0}, {"DR_NO": 1, "LON": None}]
    found = {tuple(r)[:3]: tuple(r)[3:] for r in hotspots.dense_cells(crimes(spark, rows + odd)).collect()}
    assert found == expected and any(own == 0 for own, _ in expected.values())
    assert hotspots.dense_cells(crimes(spark, rows[:1])).count() == 0


def test_similar_codes_match_plain_loops(spark):
    draw = random.Random(5)
    rows = [
        {"DR_NO": draw.randrange(80), "CRM_CD": draw.choice([1, 2, 3, 4]),
         "MOCODES": draw.choice([None, "", " ", *(" ".join(["0100", *draw.sample(["a", "b", "c", "d", "e"], 2)]) for _ in range(9))])}
        for _ in range(100)
    ] + [{"DR_NO": 900, "CRM_CD": 5, "MOCODES": "only"}]
    used = {(r["DR_NO"], r["CRM_CD"], m) for r in rows for m in (r["MOCODES"] or "").split()}
    every, having = len({u[0] for u in used}), defaultdict(set)
    for number, _, m in used:
        having[m].add(number)
    weights = defaultdict(dict)
    for (code, m), k in Counter((c, m) for _, c, m in used).items():
        weights[code][m] = k * math.log(every / len(having[m]))
    expected = {}
    for a, b in combinations(sorted(weights), 2):
        both = weights[a].keys() & weights[b].keys()
        product = sum(weights[a][m] * weights[b][m] for m in both)
        if product > 0:
            expected[a, b] = (len(both), pytest.approx(product / math.sqrt(sum(w * w for w in weights[a].values()) * sum(w * w for w in weights[b].values()))))
    found = methods.similar_codes(crimes(spark, rows + rows[:5])).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found} == expected and len(expected) == 6
    assert [r["similarity"] for r in found] == sorted((r["similarity"] for r in found), reverse=True)
