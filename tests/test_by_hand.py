"""Jobs on a few made-up rows with results written out by hand."""

from datetime import date
from pathlib import Path

from blotter.operators.kmeans import kmeans_from
from blotter.operators.nearest import site_distances
from blotter.plans import calendar, profiles, records, stations
from blotter.sources.tables import CRIME_SCHEMA
from tests.builders import (
     STATION_SCHEMA, crime_rows, write_crimes, write_table,
)


def crimes(spark, *rows):
    return spark.createDataFrame(crime_rows(*rows), CRIME_SCHEMA)


def test_status_history(spark):
    day = "2020 Jan {:02d} 12:00:00 AM".format
    rows = [
        {"DR_NO": 1, "DATE_RPTD": day(3), "STATUS": "IC"}, {"DR_NO": 1, "DATE_RPTD": day(1), "STATUS": "IC"},
        {"DR_NO": 1, "DATE_RPTD": day(5), "STATUS": "AA"}, {"DR_NO": 1, "DATE_RPTD": day(5), "STATUS": "AA"},
        {"DR_NO": 1, "DATE_RPTD": day(7), "STATUS": "IC"},
        {"DR_NO": 2, "DATE_RPTD": None, "STATUS": None}, {"DR_NO": 2, "DATE_RPTD": day(2), "STATUS": None},
        {"DR_NO": 3, "DATE_RPTD": day(2), "STATUS": "b"}, {"DR_NO": 3, "DATE_RPTD": day(2), "STATUS": "B"},
    ]
    found = sorted(map(tuple, records.status_history(crimes(spark, *rows)).collect()), key=lambda r: r[:2])
    d = lambda k: date(2020, 1, k)
    assert found == [
        (1, 1, "IC", d(1), d(5), False), (1, 2, "AA", d(5), d(7), False), (1, 3, "IC", d(7), None, True),
        (2, 1, None, None, None, True), (3, 1, "B", d(2), d(2), False), (3, 2, "b", d(2), None, True),
    ]


def test_tied_versions_do_not_depend_on_partitioning(spark):
    rows = crimes(spark, *({"DR_NO": k % 5, "STATUS": f"S{k}", "AREA": k % 3} for k in range(60)))
    one, other = (records.latest_versions(rows.repartition(n, c)) for n, c in ((1, "AREA"), (7, "STATUS")))
    assert sorted(one.collect()) == sorted(other.collect())


def test_every_pair_of_many_sites(spark):
    points = spark.createDataFrame([(1, 0.0, 0.0), (2, 3.0, 4.0)], "id int, x double, y double")
    sites = spark.range(5000).selectExpr("double(id) x", "0.0D y", "string(id) label")
    pairs = site_distances(points, sites)
    assert pairs.count() == 10_000
    assert [r["distance"] for r in pairs.filter("label = '3'").orderBy("id").collect()] == [3.0, 4.0]


def test_kmeans_without_centres(spark):
    assert kmeans_from(spark, spark.createDataFrame([(1.0, 1.0)], "x double, y double"), []).count() == 0


def test_upsert_leaves_other_years_alone(spark, folder):
    """Files of report years and areas without changes stay as they are; repeating the merge changes no row."""
    path = f"{folder}/reports"
    old = crimes(spark, {"DR_NO": 190100001, "STATUS": "a"}, {"DR_NO": 200200001, "STATUS": "b"})
    change = crimes(spark, *({"DR_NO": 200200001, "STATUS": s} for s in "cde"), {"DR_NO": 200300001})
    records.create_report_table(old, path)
    files = lambda bucket: sorted(p.name for p in Path(path, f"bucket={bucket}").glob("*.parquet"))
    before = files(19)
    records.upsert_reports(spark, path, change)
    first = sorted(records.read_report_table(spark, path).collect())
    assert files(19) == before and [(r["DR_NO"], r["STATUS"]) for r in first] == [
        (190100001, "a"), (200200001, "e"), (200300001, "IC"),
    ]
    records.upsert_reports(spark, path, change.repartition(3, "STATUS"))
    assert sorted(records.read_report_table(spark, path).collect()) == first


def found(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def same(frame, *expected):
    assert found(frame) == sorted(expected, key=repr)


def test_quality_report_counts_each_defect(spark, folder):
    bad = [{"DR_NO": k, "TIME_OCC": t} for k, t in enumerate((None, -5, 2400, 1160, 0, 2359))]
    bad += [{"DR_NO": 9, "STATUS": s, "VICT_AGE": 0, "LAT": 0.0, "DATE_OCC": "2013 Feb 30 12:00:00 AM"} for s in "aab"]
    write_crimes(spark, folder, bad)
    counts = {"rows": 9, "repeated_rows": 1, "repeated_dr_no": 1, "bad_date_occ": 3, "bad_time_occ": 4, "bad_point": 3, "unknown_age": 3}
    same(
        records.crime_quality_report(spark, folder),
        *(("crimes_2010_2019", check, n) for check, n in counts.items()), *(("crimes_2020_2025", check, 0) for check in counts),
    )


def test_calendar_jobs(spark, folder):
    occurred = "{} Jan 01 12:00:00 AM".format
    write_crimes(spark, folder, [
        {"AREA": 1, "DATE_OCC": occurred(2020), "DATE_RPTD": "2020 Feb 02 12:00:00 AM", "STATUS": "AA"},
        {"AREA": 1, "DATE_OCC": occurred(2020), "DATE_RPTD": "2019 Dec 31 12:00:00 AM", "STATUS": "JA"},
        {"AREA": 1, "DATE_OCC": occurred(2020), "DATE_RPTD": None, "STATUS": None},
        {"AREA": 2, "DATE_OCC": occurred(2020), "DATE_RPTD": "2020 Jan 31 12:00:00 AM", "STATUS": "aa"},
    ], [{"AREA": a, "DATE_OCC": "N/A"} for a in (2, 3)])
    same(calendar.report_delay_by_year(spark, folder), (2020, 3, 61 / 3, 32, 1))
    same(
        calendar.arrest_rate_by_area_year(spark, folder),
        (1, 2020, 3, 2, 66.67), (2, 2020, 1, 0, 0.0), (2, None, 1, 0, 0.0), (3, None, 1, 0, 0.0),
    )
    same(calendar.area_rank_per_month(spark, folder), (2020, 1, 1, 3, 1), (2020, 1, 2, 1, 2), (None, None, 2, 1, 1), (None, None, 3, 1, 1))


def test_profile_jobs(spark, folder):
    write_crimes(spark, folder, [
        {"MOCODES": "0344  0344 1822", "LOCATION": " 1  MAIN   ST ", "WEAPON_USED_CD": 400},
        {"MOCODES": " 0344", "LOCATION": "1 MAIN ST"}, {"MOCODES": None, "LOCATION": "1 Main ST"}, {"MOCODES": "", "LOCATION": "1 Main ST"},
    ])
    same(profiles.mocode_frequency(spark, folder), ("0344", 2, 3), ("1822", 1, 1))
    same(profiles.top_crime_locations(spark, folder), ("1 MAIN ST", 2, 1), ("1 Main ST", 2, 1))
    same(profiles.weapon_share_by_crime_type(spark, folder), (510, 400, 1, 25.0), (510, None, 3, 75.0))


def test_station_jobs(spark, folder):
    """Report 3 has two rows and belongs to the station of the nearer one; stations A and C share a place."""
    sites = [(-118.25, 34.0, 3, "C", "x", 3), (-118.25, 34.0, 1, "A", "x", 1), (-118.25, 34.5, 2, "B", "y", None)]
    write_table(spark, folder, "police_stations", sites, STATION_SCHEMA)
    write_crimes(spark, folder, [
        {"DR_NO": 1, "LAT": 34.0, "AREA": 1}, {"DR_NO": 2, "LAT": 34.5, "AREA": 1}, {"DR_NO": 3, "LAT": 34.125, "AREA": 1, "CRM_CD": 1},
        {"DR_NO": 3, "LAT": 34.5, "AREA": 2, "CRM_CD": 2}, {"DR_NO": 4, "LAT": 34.2, "AREA": 1}, {"DR_NO": 5, "LAT": 0.0},
    ])
    same(stations.nearest_station_by_crime_type(spark, folder), ("A", 510, 2), ("B", 2, 1), ("B", 510, 1))
    same(stations.station_area_mismatch(spark, folder), (1, 3, 1, 33.33), (2, 1, 1, 100.0))
