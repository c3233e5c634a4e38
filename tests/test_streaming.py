"""Streaming jobs: files arrive in waves, the job stops and restarts between them, and the
final result equals the batch job over all rows."""

import os

from blotter.plans import calendar, day_parts, records
from blotter.sources.tables import CRIME_EXTRACTS, CRIME_SCHEMA, read_table
from blotter.streaming import runs
from tests.builders import crime_rows
from tests.conftest import data
from tests.test_plans import plan


def _waves(spark, folder, landing):
    src = data("sf0.001")
    for wave, name in enumerate(reversed(CRIME_EXTRACTS)):
        read_table(spark, src, name).repartition(3).write.parquet(os.path.join(landing, f"wave{wave}"))
        yield src


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_day_part_counts_survive_restarts(spark, folder):
    landing, ckpt, out = (os.path.join(folder, d) for d in ("landing", "ckpt", "out"))
    for src in _waves(spark, folder, landing):
        runs.start_day_part_counts(spark, f"{landing}/*", ckpt, out, max_files_per_trigger=1)
    # A restart with no new files changes nothing.
    runs.start_day_part_counts(spark, f"{landing}/*", ckpt, out)
    assert _sorted(runs.day_part_share_result(spark, out)) == _sorted(day_parts.day_part_share(spark, src))


def test_monthly_counts_take_late_rows(spark, folder):
    landing, ckpt, out = (os.path.join(folder, d) for d in ("landing", "ckpt", "out"))
    for src in _waves(spark, folder, landing):
        runs.start_monthly_counts(spark, f"{landing}/*", ckpt, out, max_files_per_trigger=2)
    assert _sorted(runs.monthly_counts_result(spark, out)) == _sorted(calendar.monthly_crime_counts(spark, src))


def test_ingest_writes_each_distinct_row_once(spark, folder):
    landing, ckpt, out = (os.path.join(folder, d) for d in ("landing", "ckpt", "out"))
    for src in _waves(spark, folder, landing):
        runs.start_distinct_ingest(spark, f"{landing}/*", ckpt, out, max_files_per_trigger=2)
    runs.start_distinct_ingest(spark, f"{landing}/*", ckpt, out)
    got = runs.ingested_table(spark, out)
    expected = records.crime_reports_distinct(spark, src)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_ingest_stopped_mid_run_resumes_exactly(spark, folder):
    import time

    landing, ckpt, out = (os.path.join(folder, d) for d in ("landing", "ckpt", "out"))
    src = data("sf0.001")
    for name in CRIME_EXTRACTS:
        read_table(spark, src, name).repartition(4).write.parquet(os.path.join(landing, name))
    query = runs.start_distinct_ingest(
        spark, f"{landing}/*", ckpt, out, available_now=False, max_files_per_trigger=1, wait=False, interval="1 second"
    )
    deadline = time.time() + 120
    while (query.lastProgress is None or query.lastProgress["batchId"] < 1) and time.time() < deadline:
        time.sleep(0.5)
    query.stop()  # stopped with files still waiting
    runs.start_distinct_ingest(spark, f"{landing}/*", ckpt, out)
    got = runs.ingested_table(spark, out)
    expected = records.crime_reports_distinct(spark, src)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_replayed_batch_replaces_itself(spark, folder):
    """A batch written before its progress was recorded is written again with the same rows."""
    rows = lambda *numbers: spark.createDataFrame(crime_rows(*({"DR_NO": n} for n in numbers)), CRIME_SCHEMA)
    landing, ckpt, out = (os.path.join(folder, d) for d in ("landing", "ckpt", "out"))
    rows(200100001, 200100001, 210100001).write.parquet(f"{landing}/a")
    runs.start_distinct_ingest(spark, f"{landing}/*", ckpt, out)
    rows(200100001, 220100001).write.parquet(f"{landing}/b")
    runs.start_distinct_ingest(spark, f"{landing}/*", ckpt, out)
    for name in ("1", ".1.crc"):  # as if the job had stopped just before
        os.remove(os.path.join(ckpt, "commits", name))
    runs.start_distinct_ingest(spark, f"{landing}/*", ckpt, out)
    found = runs.ingested_table(spark, out)
    assert sorted(r["DR_NO"] for r in found.collect()) == [200100001, 210100001, 220100001]


def test_only_number_and_hash_of_stored_rows_are_shuffled(spark):
    table = lambda *rows: spark.createDataFrame(crime_rows(*rows), CRIME_SCHEMA)
    as_text = lambda found: sorted(repr(tuple(r)) for r in found.collect())  # NaN only equals itself as text
    nan = float("nan")
    rows = [
        {"DR_NO": None}, {"DR_NO": 0}, {"MOCODES": None, "VICT_SEX": "M"}, {"MOCODES": "M", "VICT_SEX": None}, {"LAT": nan}, {"LAT": -0.0}, {"LAT": None},
        {"PREMIS_CD": None, "WEAPON_USED_CD": 101}, {"LOCATION": ""}, {"LOCATION": None},
    ]
    for stored in range(len(rows)):
        known = table(*rows[:stored], *({"LAT": 0.0} for r in rows[:stored] if r.get("LAT") == 0))
        batch = table(*rows, *rows[::2], {"LAT": 0.0})
        new = runs._not_known(batch, known)
        assert as_text(new) == as_text(batch.subtract(known))
    ran = plan(new).split("Initial Plan")[0]
    assert ran.count("Exchange hashpartitioning(_number") == ran.count("Exchange") == 2 and ran.count(" Sort [") == 2 and " HashAggregate" not in ran
