"""Hand-built inputs with the awkward rows each job must handle."""

import os

import pytest
from pyspark.sql import functions as F

from blotter.plans import calendar, day_parts, employees, records, stations
from blotter.sources.files import read_csv_inferred
from blotter.sources.tables import union_by_header
from tests.builders import (
    BLOCK_SCHEMA, EMPLOYEE_SCHEMA, INCOME_SCHEMA, STATION_SCHEMA, block, write_crimes, write_table,
)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_day_parts_bounds_and_premises(spark, folder):
    times = [0, 459, 500, 1159, 1160, 1200, 1659, 1700, 2059, 2100, 2359, None]
    street = [{"TIME_OCC": t} for t in times]
    other = [{"TIME_OCC": 800, "PREMIS_DESC": p} for p in ("street", "SIDEWALK", None, "Street", "STREET ")]
    write_crimes(spark, folder, street[:6] + other, street[6:])
    got = rows(day_parts.day_part_share(spark, folder))
    assert got[0] == ("Nixta", 6, 50.0)
    assert sorted(got[1:]) == [("Apogeuma", 2, 16.67), ("Prwi", 2, 16.67), ("Vradi", 2, 16.67)]
    # All three forms of the job agree.
    assert sorted(rows(day_parts.day_part_share_udf(spark, folder))) == sorted(got)
    assert sorted(rows(day_parts.day_part_share_pairs(spark, folder))) == sorted(got)


def test_one_row_in_32_rounds_half_up(spark, folder):
    write_crimes(spark, folder, [{"TIME_OCC": 600}] + [{"TIME_OCC": 1300}] * 31)
    got = dict((r[0], r[2]) for r in rows(day_parts.day_part_share(spark, folder)))
    assert got["Prwi"] == 3.13


def test_no_street_rows_give_no_rows(spark, folder):
    write_crimes(spark, folder, [{"PREMIS_DESC": "HOUSE"}])
    out = day_parts.day_part_share(spark, folder)
    assert out.count() == 0 and out.columns == ["Day_Part", "Crime_Count", "Percentage"]


def test_tied_months_keep_every_tie(spark, folder):
    months = {"Jan": 3, "Feb": 2, "Mar": 2, "Apr": 2, "May": 1}
    older = [{"DATE_OCC": f"2020 {m} 05 12:00:00 AM"} for m, n in months.items() for _ in range(n)]
    newer = [{"DATE_OCC": f"2021 {m} 05 12:00:00 AM"} for m, n in {"Jan": 2, "Feb": 2, "Mar": 1}.items() for _ in range(n)]
    newer.append({"DATE_OCC": "2013 Feb 30 12:00:00 AM"})
    write_crimes(spark, folder, older, newer)
    expected = [
        (None, None, 1, 1), (2020, 1, 3, 1), (2020, 2, 2, 2), (2020, 3, 2, 2), (2020, 4, 2, 2),
        (2021, 1, 2, 1), (2021, 2, 2, 1), (2021, 3, 1, 3),
    ]
    assert rows(calendar.top_months_per_year(spark, folder)) == expected
    assert rows(calendar.top_months_per_year_sql(spark, folder)) == expected


def _income_tables(spark, folder, extra_income=()):
    incomes = [
        (90001, "A", "$50,000"), (90002, "B", "$1,234.50"), (90003, "C", "No Data"),
        (90004, "D", "$"), (90005, "E", "$10,000"), (90006, "F", "$70,000"), *extra_income,
    ]
    blocks = [
        block(1, "90001", 100), block(2, "90001", 300), block(3, "90001", 0), block(4, "90001", None),
        block(5, "90002", 10), block(6, "90003", 5), block(7, "90004", 7), block(8, "90005", 0),
        block(9, "90009", 4), block(10, None, 9),
    ]
    write_table(spark, folder, "income_by_zip", incomes, INCOME_SCHEMA)
    write_table(spark, folder, "census_blocks", blocks, BLOCK_SCHEMA)


def _stations(spark, folder, extra=()):
    st = [(-118.25, 34.0, 1, "A", "x", 1), (-118.25, 34.5, 2, "B", "y", 2), *extra]
    write_table(spark, folder, "police_stations", st, STATION_SCHEMA)


NEAREST_POINTS = [
    {"DR_NO": 1, "LAT": 34.0, "LON": -118.25}, {"DR_NO": 2, "LAT": 34.125, "LON": -118.25},
    {"DR_NO": 3, "LAT": 34.25, "LON": -118.25}, {"DR_NO": 4, "LAT": 34.5, "LON": -118.5},
    {"DR_NO": 5, "LAT": 0.0, "LON": 0.0}, {"DR_NO": 6, "LAT": None, "LON": -118.25},
    {"DR_NO": 7, "LAT": 34.0, "LON": 0.0}, {"DR_NO": 8, "LAT": 34.125, "LON": -118.25},
    {"DR_NO": 8, "LAT": 34.5, "LON": -118.25},
]
EXPECTED_SUMMARY = [("B", 16943.783, 3), ("A", 6949.683, 2)]


def test_nearest_station_summary(spark, folder):
    write_crimes(spark, folder, NEAREST_POINTS)
    _stations(spark, folder)
    assert rows(stations.nearest_station_summary(spark, folder)) == EXPECTED_SUMMARY


def test_nearest_ignores_twin_station_null_station_and_nan_point(spark, folder):
    write_crimes(spark, folder, NEAREST_POINTS + [{"DR_NO": 9, "LAT": float("nan"), "LON": -118.25}])
    _stations(spark, folder, extra=[(-118.25, 34.5, 3, "B2", "z", 3), (None, None, 4, "ACADEMY", "w", None)])
    assert rows(stations.nearest_station_summary(spark, folder)) == EXPECTED_SUMMARY


def test_no_stations_give_no_rows(spark, folder):
    write_crimes(spark, folder, NEAREST_POINTS)
    write_table(spark, folder, "police_stations", [], STATION_SCHEMA)
    assert stations.nearest_station_summary(spark, folder).count() == 0
    assert stations.crime_station_distances(spark, folder).count() == 0


def test_lowest_paid_with_null_and_tie(spark, folder):
    # Made-up staff rows; one name holds a comma and a quote to test the CSV file.
    staff = [(1, "Ann", 500, 1), (2, "Bo, \"B\"", None, 1), (3, "Cy", 300, 2), (4, "Di", 400, 2),
             (5, "Ed", 450, 3), (6, "Fa", 450, 3), (7, " Gu ", 900, None)]
    write_table(spark, folder, "employees", staff, EMPLOYEE_SCHEMA)
    out = os.path.join(folder, "lowest")
    got = rows(employees.lowest_paid_employees(spark, folder, out))
    assert [r[0] for r in got] == [2, 3, 4, 5, 6]
    back = rows(read_csv_typed_back(spark, out))
    assert back == got


def read_csv_typed_back(spark, path):
    return employees.load_employees_csv(spark, path)


def test_headers_must_match(spark, folder):
    a = spark.createDataFrame([(1, 2)], "a int, b int")
    b = spark.createDataFrame([(1, 2)], "b int, a int")
    with pytest.raises(ValueError):
        union_by_header([a, b])
    # Made-up files whose headers name the same columns in a different order.
    pa, pb = os.path.join(folder, "a.csv"), os.path.join(folder, "b.csv")
    with open(pa, "w") as f:
        f.write("a,b\n1,2\n")
    with open(pb, "w") as f:
        f.write("b,a\n3,4\n")
    with pytest.raises(Exception):
        read_csv_inferred(spark, [pa, pb]).collect()


def test_typed_rows_and_quarantine(spark, folder):
    write_crimes(spark, folder, [
        {"DR_NO": 1, "DATE_OCC": "2013 Feb 30 12:00:00 AM"},
        {"DR_NO": 2, "DATE_OCC": "", "TIME_OCC": 2400},
        {"DR_NO": 3, "DATE_RPTD": "N/A", "TIME_OCC": 1275, "LAT": 0.0},
        {"DR_NO": 4, "TIME_OCC": 2359, "LON": float("nan")},
    ])
    out = os.path.join(folder, "typed-out")
    typed = records.crime_reports_typed(spark, folder, out)
    got = {r["DR_NO"]: r for r in typed.collect()}
    assert set(got) == {3, 4}
    assert got[3]["date_rptd"] is None and got[3]["time_occ"] is None and got[3]["lat"] is None
    assert got[4]["time_occ"] == 2359 and got[4]["lat"] is None and got[4]["lon"] is None
    quarantined = spark.read.parquet(f"{out}/quarantine")
    assert sorted(r["DR_NO"] for r in quarantined.collect()) == [1, 2]
    assert quarantined.filter(F.col("DR_NO") == 1).first()["DATE_OCC"] == "2013 Feb 30 12:00:00 AM"


def test_salary_ranks_on_a_hot_department(spark):
    # Made-up staff: department 1 holds most rows, with many tied salaries and null salaries.
    import random

    from pyspark.sql import Window

    rnd = random.Random(3)
    staff = [(i, f"n{i}", rnd.choice([None, 100, 200, 200, 300]), 1 if i % 3 else rnd.choice([2, 3, None]))
             for i in range(1, 3001)]
    df = spark.createDataFrame(staff, EMPLOYEE_SCHEMA).repartition(7)
    got = sorted(map(tuple, employees.salary_ranks(df).collect()))
    by_salary = Window.partitionBy("dep_id").orderBy(F.desc_nulls_last("salary"))
    by_pos = Window.partitionBy("dep_id").orderBy(F.desc_nulls_last("salary"), "id")
    plain = df.select("id", "dep_id", "salary", F.rank().over(by_salary).alias("r"),
                      F.row_number().over(by_pos).alias("p"))
    assert got == sorted(map(tuple, plain.collect()))


def test_csv_conversion_round_trip(spark, folder):
    # Made-up rows: text with commas, doubled quotes and edge spaces, and empty fields.
    raw = os.path.join(folder, "raw")
    os.makedirs(os.path.join(raw, "sub"))
    with open(os.path.join(raw, "sub", "people.csv"), "w") as f:
        f.write('id,name,score\n1,"Doe, Jane",3.5\n2,"Say ""hi""",\n3, edge ,7\n')
    with open(os.path.join(raw, "money.csv"), "w") as f:
        f.write("ZIP_CODE;ESTIMATED_MEDIAN_INCOME\n90001;$1,234.50\n90002;\n")
    out = os.path.join(folder, "parquet")
    files = {"people": ("sub/people.csv", ","), "money": ("money.csv", ";")}
    counts = dict(map(tuple, records.convert_csv_tables(spark, raw, files, out).collect()))
    assert counts == {"people": 3, "money": 2}
    people = sorted(map(tuple, spark.read.parquet(os.path.join(out, "sub", "people.parquet")).collect()))
    assert people == [(1, "Doe, Jane", 3.5), (2, 'Say "hi"', None), (3, " edge ", 7.0)]
    money = sorted(map(tuple, spark.read.parquet(os.path.join(out, "money.parquet")).collect()))
    assert money == [(90001, "$1,234.50"), (90002, None)]
    # Re-running replaces the earlier output instead of adding to it.
    records.convert_csv_tables(spark, raw, files, out)
    assert spark.read.parquet(os.path.join(out, "money.parquet")).count() == 2
