"""Near repeats: how much likelier than chance another crime of one type is, soon after and close to a first one."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.dates import report_date
from blotter.operators.near import candidates, with_tiles
from blotter.plans.sqlparts import CRIMES, OCC_TS
from blotter.plans.stations import projected_points
from blotter.session import new_work_dir
from blotter.sources.tables import crime_reports

# Upper bounds of the bands; a band begins above the one before.
METRES = (100, 200, 400)
DAYS = (7, 14, 28)
CELL_METRES = METRES[-1] / 4 + 1
# Events are compared within tiles of the map, for some of the crime codes at a time.
TILE_METRES = 2000.0
CODE_GROUPS = 8


def _within(n: str = "n") -> Column:
    """The number of pairs among ``n`` events."""
    return (F.col(n) * (F.col(n) - 1) / 2).cast("bigint")


def _near_points(kind: np.ndarray, x: np.ndarray, y: np.ndarray, n: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Per kind and distance band the pairs of events at different points, of which the first is an own one.

    Points are in order of kind, y and x. Pairs are not formed: on each line of equal y, the points in reach of another
    point are a range, whose events running sums give.
    """
    new_line = (np.diff(kind, prepend=-1) != 0) | (np.diff(y, prepend=y[0]) != 0)
    line, starts = np.cumsum(new_line) - 1, np.flatnonzero(new_line)
    until, place = np.concatenate([[0], np.cumsum(n)]), line + 1j * x  # complex numbers sort by line, then by x
    within = np.zeros((kind[-1] + 1, len(METRES)), np.int64)
    rows, ahead = np.flatnonzero(own), 0
    while len(rows):
        up = y[starts[line[rows] + ahead]] - y[rows]
        for band, metres in enumerate(METRES):
            some = up <= metres
            row, reach = rows[some], np.sqrt(metres**2 - up[some] ** 2)
            low = np.searchsorted(place, line[row] + ahead + 1j * (x[row] - reach)) if ahead else row + 1
            high = np.searchsorted(place, line[row] + ahead + 1j * (x[row] + reach), "right")
            np.add.at(within[:, band], kind[row], n[row] * (until[high] - until[low]))
        ahead += 1
        rows = rows[(up <= METRES[-1]) & (line[rows] + ahead < len(starts))]
        rows = rows[kind[starts[line[rows] + ahead]] == kind[rows]]
    return np.diff(within, axis=1, prepend=0)


def _near_in_tile(places: pa.Table) -> pa.Table:
    """Pairs of events per crime code, distance band and time band (null: any time), of which the first lies in the tile itself."""
    codes, kind = np.unique(places["CRM_CD"].to_numpy(), return_inverse=True)
    x, y, day, n, *tile = (places[c].to_numpy() for c in ("x", "y", "day", "n", "tile_x", "tile_y"))
    own = (np.floor(x / TILE_METRES) == tile[0]) & (np.floor(y / TILE_METRES) == tile[1])
    order = np.lexsort((day, x, y, kind))
    kind, x, y, day, n, own = (v[order] for v in (kind, x, y, day, n, own))

    at = np.flatnonzero((np.diff(kind, prepend=-1) != 0) | (np.diff(x, prepend=x[0]) != 0) | (np.diff(y, prepend=y[0]) != 0))
    events = np.add.reduceat(n, at)
    near = _near_points(kind[at], x[at], y[at], events, own[at])
    np.add.at(near[:, 0], kind[at], np.where(own[at], events * (events - 1) // 2, 0))

    both = np.zeros((len(codes), len(METRES) + 1, len(DAYS) + 1), np.int64)  # the last band of each is beyond the others
    np.add.at(both[:, 0, 0], kind, np.where(own, n * (n - 1) // 2, 0))
    cells = [np.floor(v / size).astype(np.int64) for v, size in ((day, DAYS[-1] + 1), (x, CELL_METRES), (y, CELL_METRES))]
    for i, j in candidates(kind, cells, (1, 4, 4)):
        counted = own[np.minimum(i, j)]
        i, j = i[counted], j[counted]
        far = np.searchsorted(METRES, np.sqrt((x[i] - x[j]) ** 2 + (y[i] - y[j]) ** 2))
        np.add.at(both, (kind[i], far, np.searchsorted(DAYS, np.abs(day[i] - day[j]))), n[i] * n[j])
    bands = [(m, d) for m in METRES for d in (*DAYS, None)]
    pairs = np.concatenate([both[:, :-1, :-1], near[:, :, None]], axis=2)
    metres, days = ([band[k] for band in bands] * len(codes) for k in (0, 1))
    return pa.table({
        "CRM_CD": pa.array(np.repeat(codes, len(bands)), pa.int32()), "metres": pa.array(metres, pa.int32()), "days": pa.array(days, pa.int32()),
        "pairs": pairs.ravel(),
    }).filter(pa.array(pairs.ravel() > 0))


def _pairs_by_distance(places: DataFrame) -> DataFrame:
    """Pairs of events per distance band and time band (null: any time) from counted places and days."""
    reach = (TILE_METRES, METRES[-1] + 1)
    tiles = with_tiles(places, {"x": reach, "y": reach}, both_ways=["x"]).withColumn("codes", F.pmod("CRM_CD", F.lit(CODE_GROUPS)))
    found = tiles.groupBy("tile_x", "tile_y", "codes").applyInArrow(_near_in_tile, "CRM_CD int, metres int, days int, pairs bigint")
    return found.groupBy("CRM_CD", "metres", "days").agg(F.sum("pairs").alias("pairs"))


def _pairs_by_time(daily: DataFrame) -> DataFrame:
    """Pairs of events per time band, at any distance, from running sums over counted days."""
    days = Window.partitionBy("CRM_CD").orderBy("day")
    columns, start = [], 1
    for bound in DAYS:
        earlier = F.col("n") * F.coalesce(F.sum("n").over(days.rangeBetween(-bound, -start)), F.lit(0))
        columns.append(F.struct(F.lit(bound).alias("days"), (earlier + _within() if start == 1 else earlier).alias("pairs")))
        start = bound + 1
    return daily.select("CRM_CD", F.array(*columns).alias("bands")).select("CRM_CD", F.inline("bands")).groupBy("CRM_CD", "days").agg(F.sum("pairs").alias("pairs"))


def repeat_ratios(crimes: DataFrame, folder: str) -> DataFrame:
    """Per crime code with two events or more, and each distance and time band: the pairs of events in both bands, the
    number that chance would give, and their ratio (null where chance gives none).

    Chance means that place and time do not depend on each other: pairs at that distance at any time, times pairs in that
    time at any distance, over all pairs. An event is a report at a usable point on a readable day; repeated rows count once.

    Events at one point and on one day are counted first. Only pairs that are close in both place and time are compared; those
    at any time or at any distance follow from running sums. ``folder`` (new, on shared storage) holds counts.
    """
    day = F.unix_date(report_date("DATE_OCC")).alias("day")
    events = projected_points(crimes, "CRM_CD", "DATE_OCC").select("DR_NO", "CRM_CD", day, "LAT", "LON", "x", "y").dropna(subset=["day", "CRM_CD"]).distinct()
    events.groupBy("CRM_CD", "x", "y", "day").agg(F.count("*").alias("n")).write.parquet(f"{folder}/places")
    places = crimes.sparkSession.read.parquet(f"{folder}/places")

    total = lambda *by: places.groupBy("CRM_CD", *by).agg(F.sum("n").alias("n"))
    bands = F.array(*(F.struct(F.lit(m).alias("metres"), F.lit(d).alias("days")) for m in METRES for d in DAYS))
    every = total().filter("n > 1").select("CRM_CD", _within().alias("all_pairs"), F.inline(bands))
    _pairs_by_distance(places).write.parquet(f"{folder}/close")
    close, soon = crimes.sparkSession.read.parquet(f"{folder}/close"), _pairs_by_time(total("day"))
    near, both = close.filter("days is null").drop("days"), close.filter("days is not null")
    count = lambda c: F.coalesce(F.col(c), F.lit(0))
    return (
        every.join(near.withColumnRenamed("pairs", "near"), ["CRM_CD", "metres"], "left")
        .join(soon.withColumnRenamed("pairs", "soon"), ["CRM_CD", "days"], "left")
        .join(both, ["CRM_CD", "metres", "days"], "left")
        .select("CRM_CD", "metres", "days", count("pairs").alias("pairs"), (count("near").cast("double") * count("soon") / F.col("all_pairs")).alias("expected"))
        .withColumn("ratio", F.when(F.col("expected") > 0, F.col("pairs") / F.col("expected")))
    )


def near_repeat_risk(spark: SparkSession, base: str) -> DataFrame:
    """How much likelier than chance crimes of one code follow each other closely in place and time."""
    return repeat_ratios(crime_reports(spark, base), new_work_dir(spark, "near-repeats"))


NEAR_REPEAT_RISK_SQL = f"""
WITH events AS (
  SELECT DISTINCT DR_NO, CRM_CD, CAST({OCC_TS} AS DATE) AS day, LAT, LON FROM ({CRIMES})
  WHERE {OCC_TS} IS NOT NULL AND LAT IS NOT NULL AND LON IS NOT NULL AND NOT isnan(LAT) AND NOT isnan(LON) AND LAT != 0 AND LON != 0
),
numbered AS (
  SELECT CRM_CD, day, 6371000e0 * radians(LON) * cos(radians(34.05e0)) AS x, 6371000e0 * radians(LAT) AS y, row_number() OVER () AS i FROM events
),
pairs AS (
  SELECT a.CRM_CD, sqrt(pow(a.x - b.x, 2) + pow(a.y - b.y, 2)) AS far, abs(a.day - b.day) AS late
  FROM numbered a JOIN numbered b ON a.CRM_CD = b.CRM_CD AND a.i < b.i
),
banded AS (
  SELECT CRM_CD, CASE WHEN far <= 100 THEN 100 WHEN far <= 200 THEN 200 WHEN far <= 400 THEN 400 END AS m,
    CASE WHEN late <= 7 THEN 7 WHEN late <= 14 THEN 14 WHEN late <= 28 THEN 28 END AS d, count(*) AS n
  FROM pairs GROUP BY ALL
),
summed AS (
  SELECT CRM_CD, metres, days, coalesce(sum(n) FILTER (m = metres AND d = days), 0) AS pairs,
    coalesce(sum(n) FILTER (m = metres), 0)::DOUBLE * coalesce(sum(n) FILTER (d = days), 0) / sum(n) AS expected
  FROM banded, (VALUES (100), (200), (400)) AS p(metres), (VALUES (7), (14), (28)) AS t(days) GROUP BY ALL
)
SELECT CRM_CD, CAST(metres AS INTEGER) AS metres, CAST(days AS INTEGER) AS days, CAST(pairs AS BIGINT) AS pairs, expected,
  pairs / nullif(expected, 0) AS ratio
FROM summed
"""
