"""Places where crimes are denser than chance explains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.plans.sqlparts import CRIMES
from blotter.plans.stations import projected_points
from blotter.sources.tables import crime_reports

CELL_METRES = 500
LEAST_SCORE = 2.576  # exceeded by chance in one of 200 places


def dense_cells(crimes: DataFrame) -> DataFrame:
    """Grid cells whose neighbourhood holds significantly many reports of a crime code (Getis-Ord Gi*).

    The map is the rectangle of 500-metre cells around all usable points, and empty cells count as cells with no
    report. A cell's neighbourhood is itself and the up to eight cells around it. ``crimes`` are the cell's own reports, possibly none.

    Only cells with reports are stored: each adds its count to its neighbourhood, and cells that nobody adds to can't be dense.
    """
    cell = lambda c: F.floor(F.col(c) / CELL_METRES)
    points = projected_points(crimes, "CRM_CD").select("DR_NO", "CRM_CD", cell("x").alias("cell_x"), cell("y").alias("cell_y"))
    area = points.agg(*(f(c).alias(f"{name}_{c[-1]}") for c in ("cell_x", "cell_y") for name, f in (("low", F.min), ("high", F.max))))  # one row
    counts = points.distinct().groupBy("CRM_CD", "cell_x", "cell_y").agg(F.count("*").alias("crimes"))
    # n * sum of squares - square of the sum is n * n times the variance, exact in whole numbers.
    by_code = counts.groupBy(F.col("CRM_CD").alias("code")).agg(F.sum("crimes").alias("total"), F.sum(F.col("crimes") * F.col("crimes")).alias("squares"))
    offsets = F.explode(F.sequence(F.lit(-1), F.lit(1)))
    around = (
        counts.select("*", offsets.alias("dx")).select("*", offsets.alias("dy"))
        .groupBy("CRM_CD", (F.col("cell_x") + F.col("dx")).alias("cell_x"), (F.col("cell_y") + F.col("dy")).alias("cell_y"))
        .agg(F.sum("crimes").alias("s"), F.sum(F.when((F.col("dx") == 0) & (F.col("dy") == 0), F.col("crimes")).otherwise(0)).alias("crimes"))
        .join(F.broadcast(area), F.col("cell_x").between(F.col("low_x"), F.col("high_x")) & F.col("cell_y").between(F.col("low_y"), F.col("high_y")))
    )
    inside = lambda axis: 1 + sum((F.col(f"cell_{axis}") != F.col(f"{edge}_{axis}")).cast("bigint") for edge in ("low", "high"))
    n = (F.col("high_x") - F.col("low_x") + 1) * (F.col("high_y") - F.col("low_y") + 1)
    scored = (
        around.withColumns({"w": inside("x") * inside("y"), "n": n})
        .join(by_code, F.col("CRM_CD").eqNullSafe(F.col("code")))
        .withColumn("variance", (F.col("n") * F.col("squares") - F.col("total") * F.col("total")) / (F.col("n") * F.col("n")))
        .withColumn("divisor", F.sqrt(F.expr("variance * (n * w - w * w) / nullif(n - 1, 0)")))
    )
    return (
        scored.filter("divisor > 0")
        .withColumn("z_score", (F.col("s") - F.col("total") / F.col("n") * F.col("w")) / F.col("divisor"))
        .filter(F.col("z_score") >= LEAST_SCORE)
        .select("CRM_CD", "cell_x", "cell_y", "crimes", "z_score")
    )


def significant_hotspots(spark: SparkSession, base: str) -> DataFrame:
    """Grid cells with significantly many crimes of one code around them."""
    return dense_cells(crime_reports(spark, base))


SIGNIFICANT_HOTSPOTS_SQL = f"""
WITH points AS (
  SELECT DR_NO, CRM_CD, CAST(floor(6371000e0 * radians(LON) * cos(radians(34.05e0)) / 500) AS BIGINT) AS cell_x,
    CAST(floor(6371000e0 * radians(LAT) / 500) AS BIGINT) AS cell_y
  FROM ({CRIMES}) WHERE LAT IS NOT NULL AND LON IS NOT NULL AND NOT isnan(LAT) AND NOT isnan(LON) AND LAT != 0 AND LON != 0
),
map AS (
  SELECT x.x AS cell_x, y.y AS cell_y
  FROM (SELECT unnest(range(min(cell_x), max(cell_x) + 1)) AS x FROM points) x, (SELECT unnest(range(min(cell_y), max(cell_y) + 1)) AS y FROM points) y
),
counts AS (SELECT CRM_CD, cell_x, cell_y, count(DISTINCT DR_NO) AS c FROM points GROUP BY ALL),
codes AS (
  SELECT CRM_CD, sum(c) / (SELECT count(*) FROM map)::DOUBLE AS a,
    sum(c * c) / (SELECT count(*) FROM map)::DOUBLE - pow(sum(c) / (SELECT count(*) FROM map)::DOUBLE, 2) AS v
  FROM counts GROUP BY ALL
),
w AS (
  SELECT m.cell_x, m.cell_y, count(*)::DOUBLE AS w FROM map m JOIN map o ON o.cell_x BETWEEN m.cell_x - 1 AND m.cell_x + 1 AND o.cell_y BETWEEN m.cell_y - 1 AND m.cell_y + 1
  GROUP BY ALL
),
s AS (
  SELECT c.CRM_CD, w.cell_x, w.cell_y, w.w, sum(c.c) AS s, coalesce(sum(c.c) FILTER (c.cell_x = w.cell_x AND c.cell_y = w.cell_y), 0) AS own
  FROM w JOIN counts c ON c.cell_x BETWEEN w.cell_x - 1 AND w.cell_x + 1 AND c.cell_y BETWEEN w.cell_y - 1 AND w.cell_y + 1 GROUP BY ALL
),
z AS (
  SELECT CRM_CD, cell_x, cell_y, CAST(own AS BIGINT) AS crimes,
    (s - a * w) / nullif(sqrt(greatest(v, 0) * ((SELECT count(*) FROM map) * w - w * w) / nullif((SELECT count(*) FROM map) - 1, 0)), 0) AS z_score
  FROM s JOIN codes USING (CRM_CD)
)
SELECT * FROM z WHERE z_score >= 2.576
"""
