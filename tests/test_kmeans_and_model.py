"""k-means against a plain Lloyd's loop, and the arrest model on rows with a real signal."""

import math

import numpy as np

from blotter.functions.geo import EARTH_RADIUS_M, PROJECTION_LATITUDE
from blotter.plans import model, stations
from tests.builders import crime_rows
from tests.conftest import data
from tests.oracle import duckdb_over
from blotter.sources.tables import CRIME_SCHEMA


def _project(lon, lat):
    x = EARTH_RADIUS_M * np.radians(lon) * math.cos(math.radians(PROJECTION_LATITUDE))
    return x, EARTH_RADIUS_M * np.radians(lat)


def _lloyd(points, starts, max_rounds=50, tol=1.0):
    labels = sorted(starts)
    centres = np.array([starts[k] for k in labels])
    rounds = 0
    for _ in range(max_rounds):
        rounds += 1
        d = np.sqrt(((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2))
        assign = d.argmin(axis=1)
        moved, new = 0.0, centres.copy()
        counts = np.bincount(assign, minlength=len(labels))
        for i in range(len(labels)):
            if counts[i]:
                new[i] = points[assign == i].mean(axis=0)
                moved = max(moved, float(np.hypot(*(new[i] - centres[i]))))
        centres = new
        if moved <= tol:
            break
    return {k: (centres[i], int(counts[i])) for i, k in enumerate(labels)}, rounds


def test_kmeans_matches_plain_loop(spark):
    folder = data("sf0.001")
    con = duckdb_over(folder)
    pts = np.array(con.sql(
        "SELECT LON, LAT FROM (SELECT * FROM crimes_2010_2019 UNION ALL SELECT * FROM crimes_2020_2025) "
        "WHERE LAT IS NOT NULL AND LON IS NOT NULL AND NOT isnan(LAT) AND NOT isnan(LON) AND LAT <> 0 AND LON <> 0"
    ).fetchall())
    points = np.column_stack(_project(pts[:, 0], pts[:, 1]))
    starts = {}
    for div, x, y in con.sql(
        "SELECT DIVISION, X, Y FROM police_stations WHERE X IS NOT NULL AND NOT isnan(X) AND Y IS NOT NULL AND NOT isnan(Y)"
    ).fetchall():
        sx, sy = _project(x, y)
        starts[div] = min(starts.get(div, (sx, sy)), (sx, sy))
    expected, rounds = _lloyd(points, {k: np.array(v) for k, v in starts.items()})
    got = {r["division"]: r for r in stations.crime_hotspot_kmeans(spark, folder).collect()}
    assert set(got) == set(expected)
    for div, (centre, count) in expected.items():
        assert got[div]["points"] == count
        assert got[div]["rounds"] == rounds
        assert abs(got[div]["x"] - centre[0]) < 1e-3 and abs(got[div]["y"] - centre[1]) < 1e-3


def test_arrest_model_learns_a_real_signal(spark, folder):
    # Made-up rows: codes 100 and 200 always end in an arrest, every other code never does.
    rng = np.random.default_rng(7)
    rows = []
    for i in range(3000):
        code = int(rng.choice([100, 200, 300, 400, 500, 600]))
        rows.append({"DR_NO": i, "CRM_CD": code, "STATUS": "AA" if code in (100, 200) else "IC",
                     "AREA": int(rng.integers(1, 5)), "VICT_AGE": int(rng.integers(0, 80))})
    crimes = spark.createDataFrame(crime_rows(*rows), CRIME_SCHEMA)
    metrics = dict(model.evaluate_arrest_model(crimes, save_to=f"{folder}/model").collect())
    assert metrics["train_rows"] + metrics["test_rows"] == 3000
    assert metrics["auc"] > 0.95
    assert metrics["accuracy"] > metrics["majority_accuracy"]
    chances = model.predict_arrests(spark.createDataFrame(
        crime_rows({"DR_NO": 1, "CRM_CD": 100}, {"DR_NO": 2, "CRM_CD": 300}, {"DR_NO": 3, "CRM_CD": 999}), CRIME_SCHEMA
    ), f"{folder}/model").orderBy("DR_NO").collect()
    assert chances[0]["arrest_probability"] > 0.5 > chances[1]["arrest_probability"] and len(chances) == 3
