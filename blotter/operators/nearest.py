"""Nearest site for every point, on planar coordinates in metres.

Sites are usually few (police stations): they are then written into the expression itself,
``least(struct(distance_1, label_1, ...), ...)``, so the points are neither shuffled nor paired into rows.
Equal distances go to the smaller label because structs compare field by field.

More than ``MAX_LITERAL_SITES`` meet the points in a grid: sites are copied into the 3x3
block of grid cells around their own, points meet them by an equi-join on the cell, and a
candidate within one cell width is provably the nearest. Points left without such a candidate
move to a grid eight times coarser; the last grid is coarser than the whole extent, so every
point ends with its exact nearest site.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions.geo import planar_distance

MAX_LITERAL_SITES = 256
GRID_CELL_M = 2000.0
GRID_LEVELS = 6


def sql_literal(value) -> str:
    """A Python value as Spark SQL literal text (doubles exact via their shortest repr)."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, int):
        return f"{value}L"
    if isinstance(value, float):
        return f"CAST('{value!r}' AS DOUBLE)"
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def literal_candidates_sql(sites, px: str, py: str, fields: Sequence[tuple[str, int]]) -> list[str]:
    """``struct(distance, <fields>)`` SQL text per site; ``sites`` are (x, y, values...) rows
    and ``fields`` give (alias, position in the row) of the values to carry."""
    out = []
    for r in sites:
        dist = f"sqrt(pow(`{px}` - {sql_literal(r[0])}, 2) + pow(`{py}` - {sql_literal(r[1])}, 2))"
        parts = [f"{dist} AS distance"] + [f"{sql_literal(r[i])} AS `{name}`" for name, i in fields]
        out.append(f"struct({', '.join(parts)})")
    return out


def least_of(candidates: Sequence[str]) -> Column:
    """The smallest candidate struct (one SQL expression, evaluated in generated code)."""
    return F.expr(candidates[0] if len(candidates) == 1 else f"least({', '.join(candidates)})")


def _literal_candidates(rows, px: str, py: str, sx: str, sy: str, label: str, extra: Sequence[str]) -> list[str]:
    fields = [("label", 2)] + [(c, 3 + i) for i, c in enumerate(extra)]
    return literal_candidates_sql([(r[sx], r[sy], r[label], *[r[c] for c in extra]) for r in rows], px, py, fields)


def _cell(v: Column, size: float) -> Column:
    return F.floor(v / F.lit(size)).cast("long")


def _grid_candidates(points: DataFrame, sites: DataFrame, keys: Sequence[str], size: float,
                     site_extra: Sequence[str], point_extra: Sequence[str]) -> DataFrame:
    offsets = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    site_cells = (
        sites.select("*", F.explode(offsets).alias("dx"))
        .select("*", F.explode(offsets).alias("dy"))
        .select("sx", "sy", "label", *site_extra,
                (_cell(F.col("sx"), size) + F.col("dx")).alias("cx"),
                (_cell(F.col("sy"), size) + F.col("dy")).alias("cy"))
    )
    pts = points.select("*", _cell(F.col("px"), size).alias("cx"), _cell(F.col("py"), size).alias("cy"))
    pairs = pts.join(site_cells, ["cx", "cy"])
    dist = planar_distance(F.col("px"), F.col("py"), F.col("sx"), F.col("sy"))
    best = F.min(F.struct(dist.alias("distance"), F.col("label").alias("label"),
                          *[F.col(c) for c in site_extra], *[F.col(c) for c in point_extra]))
    return pairs.groupBy(*keys).agg(best.alias("nearest"))


def nearest_site_per_key(
    points: DataFrame,
    sites: DataFrame,
    keys: Sequence[str],
    px: str = "x",
    py: str = "y",
    sx: str = "x",
    sy: str = "y",
    label: str = "label",
    site_extra: Sequence[str] = (),
    point_extra: Sequence[str] = (),
) -> DataFrame:
    """One row per distinct ``keys`` value among the points: ``nearest`` = struct(distance,
    label, *site_extra, *point_extra) of the closest (point row, site) pair over all the
    key's rows, equal distances to the smaller label.

    ``point_extra`` columns are taken from the point row that gives the pair. The reduction
    per key is an aggregate with a map-side partial step, so a key repeated on many rows is
    combined before the shuffle.
    """
    rows = sites.select(sx, sy, label, *site_extra).limit(MAX_LITERAL_SITES + 1).collect()
    if len(rows) > MAX_LITERAL_SITES:
        return _nearest_by_grid(points, sites, keys, px, py, sx, sy, label, site_extra, point_extra)
    types = {"distance": T.DoubleType(), "label": sites.schema[label].dataType, **{c: sites.schema[c].dataType for c in site_extra}}
    site = least_of(_literal_candidates(rows, px, py, sx, sy, label, site_extra)) if rows else F.lit(None)
    site = site.cast(T.StructType([T.StructField(c, t) for c, t in types.items()]))
    best = F.struct("_n.distance", "_n.label", *[f"_n.{c}" for c in site_extra], *point_extra)
    return points.withColumn("_n", site).filter("_n is not null").groupBy(*keys).agg(F.min(best).alias("nearest"))


def _nearest_by_grid(points, sites, keys, px, py, sx, sy, label, site_extra, point_extra):
    pts = points.select(*keys, F.col(px).alias("px"), F.col(py).alias("py"), *point_extra)
    sts = sites.select(F.col(sx).alias("sx"), F.col(sy).alias("sy"), F.col(label).alias("label"), *site_extra)
    resolved = None
    pending_keys = pts.select(*keys).distinct()
    size = GRID_CELL_M
    for level in range(GRID_LEVELS + 1):
        last = level == GRID_LEVELS
        if last:
            # Coarser than any real extent: every site is a candidate of every cell.
            size = 1.0e12
        todo = pts.join(pending_keys, list(keys), "left_semi")
        cand = _grid_candidates(todo, sts, keys, size, site_extra, point_extra)
        ok = cand if last else cand.filter(F.col("nearest.distance") <= F.lit(size))
        # Materialise each level in the shared checkpoint folder: later levels and the
        # caller reuse it, and the loop's lineage stays short.
        ok = ok.checkpoint()
        resolved = ok if resolved is None else resolved.unionByName(ok)
        if last:
            break
        pending_keys = pending_keys.join(ok.select(*keys), list(keys), "left_anti")
        size *= 8.0
    return resolved


def site_distances(
    points: DataFrame, sites: DataFrame, px: str = "x", py: str = "y", sx: str = "x", sy: str = "y", label: str = "label"
) -> DataFrame:
    """Every (point row, site row) pair with its distance: points x sites output rows.

    All pairs are the result itself, so this is a plain cross join for any number of sites. Without a
    hint, Spark broadcasts the sites while they are small and otherwise pairs partition with partition.
    """
    others = sites.select(F.col(sx).alias("_sx"), F.col(sy).alias("_sy"), F.col(label).alias("_label"))
    distance = planar_distance(F.col(px), F.col(py), F.col("_sx"), F.col("_sy"))
    return points.crossJoin(others).select(*points.columns, distance.alias("distance"), F.col("_label").alias(label))
