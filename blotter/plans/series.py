"""Crime series: reports of one crime code, close in place and time and done by a common method.

Two reports are linked when they share the crime code and a method code, lie at most 30 days and 500 metres
apart; a series is everything reached over links. Reports are dealt out once, by tiles of the map and the calendar that
overlap by the reach of a link. Each tile gives its reports the smallest number that they reach within it, and only the
parts that share a report with another tile are then joined.

Busy places would give very many pairs, so pairs are not listed: cells are small enough that all reports of a cell are
linked, which one link each to the cell's smallest number expresses, and of two near cells only one link has to be found.
For that, each position keeps its first and last day alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.dates import report_date
from blotter.operators.components import connected_components, smallest_reached
from blotter.operators.intervals import overlapping_pairs
from blotter.operators.near import candidates, with_tiles
from blotter.plans.stations import projected_points
from blotter.session import new_work_dir
from blotter.sources.tables import crime_reports

MAX_DAYS = 30
MAX_METRES = 500.0
CELL_METRES = 353.0  # the diagonal of a cell stays below MAX_METRES
TILE_METRES = 3000.0
TILE_DAYS = 12 * (MAX_DAYS + 1)
TILE = ("tile_x", "tile_y", "tile_day")


def _by_method(crimes: DataFrame) -> DataFrame:
    """One row per located and dated report row, method code and tile in which it can have links."""
    day = F.unix_date(report_date("DATE_OCC"))
    methods = F.array_distinct(F.filter(F.split("MOCODES", r"\s+"), lambda code: code != ""))
    rows = (
        projected_points(crimes, "CRM_CD", "DATE_OCC", "MOCODES")
        .select("DR_NO", "CRM_CD", "x", "y", day.alias("day"), "MOCODES")
        .dropna()
    )
    # Reports are dealt out before they are copied for each of their methods.
    near = with_tiles(rows, {"x": (TILE_METRES, MAX_METRES + 1), "y": (TILE_METRES, MAX_METRES + 1), "day": (TILE_DAYS, MAX_DAYS)})
    return near.repartition(*TILE).select("DR_NO", "CRM_CD", "x", "y", "day", *TILE, F.explode(methods).alias("method"))


def _linked_in_tile(rows: pa.Table) -> pa.Table:
    """Each report of a tile that has links there, with the smallest number that it reaches over them."""
    number, x, y, day, crime = (rows[c].to_numpy() for c in ("DR_NO", "x", "y", "day", "CRM_CD"))
    method = rows["method"].combine_chunks().dictionary_encode().indices.to_numpy()
    kind = np.unique(crime.astype(np.int64) << 32 | method, return_inverse=True)[1]
    numbers, report = np.unique(number, return_inverse=True)
    period, cx, cy = (np.floor(v / size).astype(np.int64) for v, size in ((day, MAX_DAYS + 1), (x, CELL_METRES), (y, CELL_METRES)))

    order = np.lexsort((y, x, cy, cx, period, kind))
    report, day, x, y, kind, period, cx, cy = (v[order] for v in (report, day, x, y, kind, period, cx, cy))
    new_cell = np.any([np.diff(v, prepend=v[0] - 1) != 0 for v in (kind, period, cx, cy)], axis=0)
    first = np.minimum.reduceat(report, np.flatnonzero(new_cell))[np.cumsum(new_cell) - 1]
    a, b = [report], [first]

    at = np.flatnonzero(new_cell | (np.diff(x, prepend=x[0]) != 0) | (np.diff(y, prepend=y[0]) != 0))  # one row per position
    first_day, last_day = np.minimum.reduceat(day, at), np.maximum.reduceat(day, at)
    first, x, y = first[at], x[at], y[at]
    for i, j in candidates(kind[at], (period[at], cx[at], cy[at]), (1, 2, 2), own=False):
        in_time = np.maximum(first_day[i], first_day[j]) - np.minimum(last_day[i], last_day[j]) <= MAX_DAYS
        linked = in_time & (np.sqrt((x[i] - x[j]) ** 2 + (y[i] - y[j]) ** 2) <= MAX_METRES)
        pairs = np.unique(first[i[linked]] * len(numbers) + first[j[linked]])
        a.append(pairs // len(numbers))
        b.append(pairs % len(numbers))
    smallest = smallest_reached(len(numbers), np.concatenate(a), np.concatenate(b))
    several = np.bincount(smallest, minlength=len(numbers))[smallest] > 1
    return pa.table({"DR_NO": numbers[several], "first_no": numbers[smallest[several]]})


def find_series(crimes: DataFrame, folder: str) -> DataFrame:
    """Every report number with a link, the smallest number of its series, and the size of the series.

    Rows without a usable point, a readable date or a method code are linked with nothing. ``folder`` (new, on
    shared storage) holds working tables.
    """
    spark = crimes.sparkSession
    _by_method(crimes).groupBy(*TILE).applyInArrow(_linked_in_tile, "DR_NO bigint, first_no bigint").write.parquet(f"{folder}/tiles")
    tiles = spark.read.parquet(f"{folder}/tiles")
    # Parts of a series in several tiles share reports.
    known = tiles.groupBy("DR_NO").agg(F.min("first_no").alias("first_no"), F.array_sort(F.collect_set("first_no")).alias("parts"))
    known.write.parquet(f"{folder}/reports")
    known = spark.read.parquet(f"{folder}/reports")
    links = known.filter("size(parts) > 1").select(F.explode("parts").alias("a"), F.col("first_no").alias("b")).filter("a != b").distinct()
    joined = connected_components(links, f"{folder}/series")
    found = known.join(joined, known["first_no"] == joined["node"], "left").select("DR_NO", F.coalesce("component", "first_no").alias("series"))
    sizes = found.groupBy("series").agg(F.count("*").alias("reports"))
    return found.join(sizes, "series").select("DR_NO", "series", "reports")


def crime_series(spark: SparkSession, base: str) -> DataFrame:
    return find_series(crime_reports(spark, base), new_work_dir(spark, "series"))


def overlapping_in_area(crimes: DataFrame, folder: str) -> DataFrame:
    """Pairs of series active in one patrol area on a common day, with their first and last common day.

    A series is active in an area from its first to its last crime there. ``folder`` (new, on shared storage) holds working tables.
    """
    day = F.unix_date(report_date("DATE_OCC"))
    rows = projected_points(crimes, "AREA", "DATE_OCC").select("DR_NO", "AREA", day.alias("day")).filter("day is not null")
    known = find_series(crimes, folder).select("DR_NO", "series")
    active = rows.join(known, "DR_NO").groupBy("AREA", "series").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    active.write.parquet(f"{folder}/active")
    pairs = overlapping_pairs(crimes.sparkSession.read.parquet(f"{folder}/active"), ["AREA"], "series", "first_day", "last_day")
    return pairs.select(
        "AREA", F.col("a").alias("series_a"), F.col("b").alias("series_b"),
        *(F.date_from_unix_date(F.col(c).cast("int")).alias(f"{c}_day") for c in ("first", "last")),
    )


def overlapping_series(spark: SparkSession, base: str) -> DataFrame:
    """Series of crimes that were active at the same time in one patrol area."""
    return overlapping_in_area(crime_reports(spark, base), new_work_dir(spark, "overlapping"))
