"""Lloyd's k-means over planar points, started from given centres.

Every round is one distributed pass: each point is assigned to its nearest centre (the
centres, k of them, are literals of the expression) and a hash aggregate with map-side partial sums
yields each centre's point count and coordinate sums. Only those k rows return to the
driver, which moves the centres and tests convergence. The projected points are persisted
(memory, spilling to disk) because every round reads them again; a lost executor only
recomputes its share from the scan.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.nearest import least_of, literal_candidates_sql

def _assign(points: DataFrame, centres: dict[str, tuple[float, float]]) -> DataFrame:
    """Label every point with its nearest centre; the centres are literals of the expression
    (least over struct(distance, label)), so the assignment stays in generated code."""
    sites = [(cx, cy, label) for label, (cx, cy) in sorted(centres.items())]
    nearest = least_of(literal_candidates_sql(sites, "x", "y", [("label", 2)]))
    return points.select(nearest["label"].alias("label"), "x", "y")


def kmeans_from(
    spark: SparkSession,
    points: DataFrame,
    centres: list[tuple[str, float, float]],
    max_rounds: int = 50,
    tolerance: float = 1.0,
) -> DataFrame:
    """Run k-means from ``centres`` (label, x, y) over ``points`` (columns x, y).

    A round assigns every point to its nearest centre (equal distances to the smaller label)
    and moves each centre to the mean of its points; a centre without points stays. The run
    stops after the first round in which no centre moves more than ``tolerance``, or after
    ``max_rounds``. Returns (label, x, y, points, rounds): final centres, the point counts of
    the final assignment, and the rounds performed. Without centres there are no rows.
    """
    if not centres:
        return spark.createDataFrame([], "label string, x double, y double, points long, rounds int")
    pts = points.select(F.col("x").cast("double"), F.col("y").cast("double"))
    parallelism = spark.sparkContext.defaultParallelism
    if pts.rdd.getNumPartitions() < parallelism:
        # Few input files: spread the points once so every round uses every core.
        pts = pts.repartition(parallelism)
    pts = pts.persist(StorageLevel.MEMORY_AND_DISK)
    current = {label: (x, y) for label, x, y in centres}
    counts: dict[str, int] = {}
    rounds = 0
    try:
        for _ in range(max_rounds):
            rounds += 1
            stats = (
                _assign(pts, current)
                .groupBy("label")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"))
                .collect()
            )
            counts = {r["label"]: r["n"] for r in stats}
            moved = 0.0
            nxt = dict(current)
            for r in stats:
                new = (r["sx"] / r["n"], r["sy"] / r["n"])
                old = current[r["label"]]
                moved = max(moved, math.hypot(new[0] - old[0], new[1] - old[1]))
                nxt[r["label"]] = new
            current = nxt
            if moved <= tolerance:
                break
    finally:
        pts.unpersist()
    rows = [(k, v[0], v[1], int(counts.get(k, 0)), rounds) for k, v in sorted(current.items())]
    return spark.createDataFrame(rows, "label string, x double, y double, points long, rounds int")
