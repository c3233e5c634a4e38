"""Pairs of rows that lie near each other on every axis."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIRS_AT_ONCE = 1 << 20


def with_tiles(rows: DataFrame, tiles: Mapping[str, tuple[float, float]], both_ways: Sequence[str] = ()) -> DataFrame:
    """The rows with a column ``tile_<axis>`` per axis, so that any two rows within reach on every axis share a tile.

    ``tiles`` gives the length of a tile and the reach for each axis. A row is copied only to the tiles before its own that
    it can reach; two rows meet in the lower tile of both on every axis. On the axes ``both_ways`` it is copied to those after
    its own as well, so that each row meets its partners in its own tile.
    """
    for axis, (length, reach) in tiles.items():
        first, last = (F.floor((F.col(axis) + by) / length) for by in (-reach, reach if axis in both_ways else 0))
        rows = rows.select("*", F.explode(F.sequence(first, last)).alias(f"tile_{axis}"))
    return rows


def candidates(kind: np.ndarray, cells: Sequence[np.ndarray], spans: Sequence[int], own: bool = True) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of all pairs of one kind whose cells are at most ``spans`` apart on each axis, each pair once, in parts
    of bounded size. Without ``own``, pairs within one cell are left out."""
    key, steps = kind.astype(np.int64), []
    for cell, span in zip(cells, spans):
        width = int(cell.max() - cell.min()) + 2 * span + 1
        key = key * width + (cell - cell.min() + span)
        steps = [step * width for step in steps] + [1]
    order = np.argsort(key, kind="stable")
    key, rows = key[order], np.arange(len(key))
    for shift in product(*(range(-span, span + 1) for span in spans[:-1])):
        if shift < (0,) * len(shift):
            continue
        to = key + sum(by * step for by, step in zip(shift, steps))
        if any(shift):
            low = np.searchsorted(key, to - spans[-1])
        else:
            low = rows + 1 if own else np.searchsorted(key, key, "right")
        count = np.searchsorted(key, to + spans[-1], "right") - low
        found = np.flatnonzero(count)
        ends = np.cumsum(count[found])
        for part in np.split(found, np.searchsorted(ends, np.arange(PAIRS_AT_ONCE, ends[-1], PAIRS_AT_ONCE))) if len(found) else []:
            n = count[part]
            partner = np.repeat(low[part] - np.cumsum(n) + n, n) + np.arange(n.sum())
            yield order[np.repeat(part, n)], order[partner]


def near_pairs(rows: DataFrame, keys: Sequence[str], reach: Mapping[str, float]) -> DataFrame:
    """Each pair of rows of equal ``keys`` that differ by at most ``reach`` on every axis, once, as structs ``a`` and ``b``.

    No two rows may share their keys and their values on all axes. Rows with a null key or value are in no pair.

    Rows are cut into cells slightly longer than the reach, so a row's partners lie in its own and neighbouring cells. Of two
    neighbouring cells one is searched from the other, never both ways. The join is on equal cells, so that adaptive
    execution can split a crowded one over several tasks.
    """
    axes = list(reach)
    cells = [f"_cell_{axis}" for axis in axes]
    # The order of a row's values decides between two rows of one cell.
    row = F.struct(*axes, *(c for c in rows.columns if c not in axes and c not in keys))
    placed = rows.select(*keys, *(F.floor(F.col(axis) / (length + 1)).alias(cell) for cell, (axis, length) in zip(cells, reach.items())), row.alias("a"))
    own = (0,) * len(axes)
    searched = F.array(*(
        F.struct(*((F.col(cell) + offset).alias(cell) for cell, offset in zip(cells, offsets)), F.lit(offsets == own).alias("_own"))
        for offsets in product((-1, 0, 1), repeat=len(axes)) if offsets >= own
    ))
    others = placed.select(*keys, F.col("a").alias("b"), F.inline(searched))
    near = [F.abs(F.col(f"a.{axis}") - F.col(f"b.{axis}")) <= length for axis, length in reach.items()]
    pairs = placed.join(others, [*keys, *cells]).filter(~F.col("_own") | (F.col("a") < F.col("b")))
    for close in near:
        pairs = pairs.filter(close)
    return pairs.select(*keys, "a", "b")
