"""Record keeping: latest versions, the in-place upsert, repeats and the combined table."""

import os

from blotter.functions.dates import report_timestamp
from blotter.plans import records
from blotter.sources.files import export_single_csv, write_single_csv
from blotter.sources.tables import CRIME_EXTRACTS, crime_reports, read_table
from tests.conftest import data
from tests.builders import write_crimes
from pyspark.sql import functions as F


def _latest_expected(df):
    keyed = df.select("DR_NO", report_timestamp("DATE_RPTD").alias("ts"))
    return {r["DR_NO"]: r["m"] for r in keyed.groupBy("DR_NO").agg(F.max("ts").alias("m")).collect()}


def test_latest_version_keeps_newest_report(spark, folder):
    write_crimes(spark, folder, [
        {"DR_NO": 1, "DATE_RPTD": "2020 Jan 02 12:00:00 AM", "STATUS": "IC"},
        {"DR_NO": 1, "DATE_RPTD": "2020 Mar 02 12:00:00 AM", "STATUS": "AA"},
        {"DR_NO": 1, "DATE_RPTD": None, "STATUS": "JA"},
        {"DR_NO": 2, "DATE_RPTD": "N/A", "STATUS": "IC"},
        {"DR_NO": 3, "DATE_RPTD": "2013 Feb 30 12:00:00 AM"},
        {"DR_NO": 3, "DATE_RPTD": "2012 Feb 03 12:00:00 AM", "STATUS": "CC"},
    ])
    got = {r["DR_NO"]: r for r in records.crime_reports_latest_version(spark, folder).collect()}
    assert set(got) == {1, 2, 3}
    assert got[1]["STATUS"] == "AA" and got[2]["DATE_RPTD"] == "N/A" and got[3]["STATUS"] == "CC"


def test_latest_version_on_real_tables(spark):
    folder = data("odd")
    got = records.crime_reports_latest_version(spark, folder)
    assert got.columns == read_table(spark, folder, CRIME_EXTRACTS[0]).columns
    expected = _latest_expected(crime_reports(spark, folder))
    rows = got.select("DR_NO", report_timestamp("DATE_RPTD").alias("ts")).collect()
    assert len(rows) == len({r["DR_NO"] for r in rows})
    assert {r["DR_NO"]: r["ts"] for r in rows} == expected


def test_upsert_replaces_adds_and_is_idempotent(spark, folder):
    older = [
        {"DR_NO": 1, "STATUS": "IC"}, {"DR_NO": 2, "STATUS": "IC"},
        {"DR_NO": 2, "STATUS": "AO", "DATE_RPTD": "2020 Feb 01 12:00:00 AM"},
    ]
    newer = [
        {"DR_NO": 2, "STATUS": "AA", "DATE_RPTD": "2021 Feb 01 12:00:00 AM"},
        {"DR_NO": 3, "STATUS": "IC"}, {"DR_NO": 3, "STATUS": "IC"},
    ]
    write_crimes(spark, folder, older, newer)
    table = os.path.join(folder, "reports")
    got = {r["DR_NO"]: r["STATUS"] for r in records.crime_reports_upsert(spark, folder, table).collect()}
    assert got == {1: "IC", 2: "AA", 3: "IC"}
    before = sorted(map(tuple, records.read_report_table(spark, table).collect()))
    records.upsert_reports(spark, table, read_table(spark, folder, CRIME_EXTRACTS[1]))
    after = sorted(map(tuple, records.read_report_table(spark, table).collect()))
    assert before == after


def test_upsert_on_real_tables(spark):
    folder = data("sf0.001")
    older, newer = (read_table(spark, folder, n) for n in CRIME_EXTRACTS)
    got = records.crime_reports_upsert(spark, folder)
    old_latest, new_latest = _latest_expected(older), _latest_expected(newer)
    expected = {**old_latest, **new_latest}
    rows = got.select("DR_NO", report_timestamp("DATE_RPTD").alias("ts")).collect()
    assert len(rows) == len(expected)
    assert {r["DR_NO"]: r["ts"] for r in rows} == expected


def test_repeated_numbers(spark, folder):
    write_crimes(spark, folder, [
        {"DR_NO": 1}, {"DR_NO": 1}, {"DR_NO": 2, "STATUS": "IC"}, {"DR_NO": 2, "STATUS": "AA"},
        {"DR_NO": 2, "STATUS": None, "LAT": float("nan")}, {"DR_NO": 2, "STATUS": None, "LAT": float("nan")},
        {"DR_NO": 3},
    ])
    got = sorted(map(tuple, records.repeated_report_numbers(spark, folder).collect()))
    assert got == [(1, 2, 1, 1), (2, 4, 3, 2)]


def test_combined_table_and_csv(spark, folder):
    write_crimes(spark, folder, [{"DR_NO": 1, "LOCATION": 'A "B", C  '}], [{"DR_NO": 2}, {"DR_NO": 2}])
    out = os.path.join(folder, "combined")
    got = records.combine_crime_extracts(spark, folder, out)
    assert got.count() == 3
    csv = spark.read.option("header", True).option("escape", '"').csv(f"{out}/crimes_combined_csv")
    assert len([f for f in os.listdir(f"{out}/crimes_combined_csv") if f.endswith(".csv")]) == 1
    assert sorted(r["LOCATION"] for r in csv.collect()) == sorted(r["LOCATION"] for r in got.collect())


def test_many_tasks_write_one_csv_file(spark, folder):
    texts = ['a,b "c"', " edge ", "", None, "two\nlines", "\u00fc\u20ac", "\\"]
    spark.createDataFrame([(i, texts[i % 7]) for i in range(70)], "id int, text string").repartition(5).write.parquet(f"{folder}/table")
    stored = spark.read.parquet(f"{folder}/table")
    content = []
    for name, write in (("one", lambda path: write_single_csv(stored, path, header=True)), ("many", lambda path: export_single_csv(stored, path))):
        spark.sparkContext.setJobGroup(f"{folder} {name}", name)
        write(f"{folder}/{name}")
        (file,) = [f for f in os.listdir(f"{folder}/{name}") if f.endswith(".csv")]
        with open(f"{folder}/{name}/{file}", "rb") as csv:
            content.append(sorted(csv.read().split(b"\n")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert content[0] == content[1]
    tracker = spark.sparkContext.statusTracker()
    last = tracker.getJobInfo(max(tracker.getJobIdsForGroup(f"{folder} many")))
    assert min(tracker.getStageInfo(stage).numTasks for stage in last.stageIds) > 1


def test_no_task_reads_the_combined_table_alone(spark, folder, monkeypatch):
    write_crimes(spark, folder, [{"DR_NO": 1}, {"DR_NO": 2}], [{"DR_NO": 3}])
    taken = []
    monkeypatch.setattr("blotter.sources.files.write_single_csv", lambda df, path, header: (taken.append(df.count()), write_single_csv(df, path, header)))
    assert records.combine_crime_extracts(spark, folder, f"{folder}/combined").count() == 3
    assert taken == [0]  # the header alone
