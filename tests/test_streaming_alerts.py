"""Bursts and alerts against plain loops; the jobs stop and restart while made-up reports arrive."""

import os
import random
from collections import defaultdict
from datetime import datetime, timedelta

from blotter.sources.tables import CRIME_SCHEMA
from blotter.streaming import alerts
from tests.builders import crime_rows
from tests.test_plans import plan

START = datetime(2020, 1, 1)


def text_of(day):
    return (START + timedelta(days=day)).strftime("%Y %b %d 12:00:00 AM")


def made_up_reports():
    """(report day, row), in order of report day; some late, unreadable or repeated."""
    draw = random.Random(11)
    found = []
    for k in range(900):
        reported = draw.randrange(200)
        occurred = reported - draw.choice([0, 0, 1, 3, 29, 30, 31, 90, -1])
        found.append((reported, {
            "DR_NO": k if draw.random() < 0.9 else k - 1, "DATE_RPTD": text_of(reported), "DATE_OCC": draw.choice([text_of(occurred)] * 20 + ["N/A"]),
            "TIME_OCC": draw.choice([0, 100, 130, 300, 1200, 2359, 2300, 1275, None]), "RPT_DIST_NO": draw.choice([101, 102]),
            "LOCATION": draw.choice(["1 OAK", " 1  OAK", "2 OAK", f"{k} ELM", f"{k % 15} FIR", f"{k % 15}   FIR"]),
        }))
    found += found[:40] + [(0, {"DR_NO": 5000, "DATE_RPTD": None}), (0, {"DR_NO": 5001, "DATE_RPTD": "2020 Feb 30 12:00:00 AM"})]
    return sorted(found, key=lambda r: r[0])


def deliver(spark, folder, start):
    """Cut at uneven places, also within a day; one run per two deliveries, and one more without new files."""
    reports, landing = made_up_reports(), os.path.join(folder, "landing")
    edges = [0, 90, 91, 300, 520, 700, len(reports)]
    for k, (low, high) in enumerate(zip(edges, edges[1:])):
        spark.createDataFrame(crime_rows(*(row for _, row in reports[low:high])), CRIME_SCHEMA).coalesce(1).write.parquet(f"{landing}/{k}")
        if k % 2:
            start(spark, f"{landing}/*", f"{folder}/checkpoint", f"{folder}/result", max_files_per_trigger=1, state_partitions=2)
    start(spark, f"{landing}/*", f"{folder}/checkpoint", f"{folder}/result", state_partitions=2)
    return [{**row, "day": day} for day, row in reports]


def second_of(row):
    """The time of a crime that was reported in time, else None."""
    try:
        delay = datetime.strptime(row["DATE_RPTD"] or "", "%Y %b %d %I:%M:%S %p") - (day := datetime.strptime(row.get("DATE_OCC") or "", "%Y %b %d %I:%M:%S %p"))
    except ValueError:
        return None
    hhmm = row["TIME_OCC"]
    if not 0 <= delay.days <= 30 or hhmm is None or hhmm % 100 > 59:
        return None
    return day + timedelta(hours=hhmm // 100, minutes=hhmm % 100)


def test_bursts_survive_restarts(spark, folder):
    rows = deliver(spark, folder, alerts.start_crime_bursts)
    crimes, late, expected = defaultdict(set), 0, set()
    for row in rows:
        if (at := second_of(row)) is None:
            late += 1
        else:
            crimes[row["RPT_DIST_NO"]].add((at, row["DR_NO"]))
    for district, found in crimes.items():
        run = []
        for crime in [*sorted(found), (datetime(2100, 1, 1), 0)]:
            if run and crime[0] - run[-1][0] > timedelta(hours=2):
                if (n := len({number for _, number in run})) > 1:
                    expected.add((district, run[0][0], run[-1][0], n))
                run = []
            run.append(crime)
    found = [tuple(r) for r in alerts.crime_bursts_result(spark, f"{folder}/result").collect()]
    assert len(found) == len(expected) > 50 and set(found) == expected
    assert alerts.late_reports(spark, f"{folder}/result").count() == late > 100


def test_alerts_survive_restarts(spark, folder):
    rows = deliver(spark, folder, alerts.start_address_alerts)
    reports, expected = defaultdict(set), set()
    for row in rows:
        if row["DR_NO"] < 5000:
            reports[" ".join(row["LOCATION"].split())].add((row["day"], row["DR_NO"]))
    for address, found in reports.items():
        busy = lambda day: len({number for d, number in found if day - 29 <= d <= day})
        for day in range(200):
            if busy(day) >= 3 > busy(day - 1):
                expected.add((address, (START + timedelta(days=day)).date(), busy(day)))
    found = [tuple(r) for r in alerts.address_alerts_result(spark, f"{folder}/result").collect()]
    assert len(found) == len(expected) > 20 and set(found) == expected


def test_alerts_keep_recent_reports_alone_and_need_no_python(spark, folder):
    def arrive(name, *reports):
        rows = crime_rows(*({"DR_NO": number, "DATE_RPTD": text_of(day), "LOCATION": "1 OAK"} for day, number in reports))
        spark.createDataFrame(rows, CRIME_SCHEMA).write.parquet(f"{folder}/landing/{name}")
        alerts.start_address_alerts(spark, f"{folder}/landing/*", f"{folder}/checkpoint", f"{folder}/result", state_partitions=2)
        return sorted(r["DR_NO"] for r in spark.read.parquet(f"{folder}/result/recent/turn={name % 2}").collect())

    assert arrive(0, (0, 1), (20, 2), (40, 3)) == [2, 3]
    assert arrive(1, (40, 4), (45, 2)) == [2, 2, 3, 4]  # number 2 is reported again and counts once
    assert arrive(2, (90, 5)) == [5]
    found = [tuple(r) for r in alerts.address_alerts_result(spark, f"{folder}/result").collect()]
    assert found == [("1 OAK", (START + timedelta(days=40)).date(), 3)]
    reports = spark.createDataFrame([("1 OAK", 1, 0)], "location string, DR_NO bigint, day int")
    assert "Python" not in plan(alerts._alerts(reports)) and "Pandas" not in plan(alerts._alerts(reports))
