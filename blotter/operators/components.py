"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Nodes with so many links, and more than a fixed part of all, are treated apart; the part bounds their number.
BUSY_LINKS = 1000
MOST_BUSY_NODES = 100_000


def smallest_reached(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to ``count`` - 1 the smallest node that each reaches over the links (a, b), all in memory."""
    found = np.arange(count)
    while len(a):
        np.minimum.at(found, np.maximum(a, b), np.minimum(a, b))
        while (further := found[found]).tobytes() != found.tobytes():
            found = further
        a, b = found[a], found[b]
        a, b = a[a != b], b[a != b]
    return found


def _to_smallest(edges: DataFrame, upward: bool, count: int) -> DataFrame:
    """Tie the neighbours of every node to the smallest of them (and the node itself).

    ``upward`` sees all neighbours and moves the larger ones; otherwise only the smaller ones are seen,
    and the node moves with them. The smallest neighbour is found by an aggregate that combines before the shuffle. It is
    sent to the links of busy nodes, wherever they lie, so that those never meet in one task.
    """
    if upward:
        seen = edges.union(edges.select("b", "a"))
    else:
        seen = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = seen.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"), F.count("*").alias("links"))
    busy = F.col("links") > max(BUSY_LINKS, 2 * count // MOST_BUSY_NODES)
    known = seen.join(F.broadcast(smallest.filter(busy).select("a", "m")), "a", "left")  # MOST_BUSY_NODES rows at most
    others = known.filter("m is null").select("a", "b").join(smallest.filter(~busy).select("a", "m"), "a")
    joined = known.filter("m is not null").unionByName(others)
    if upward:
        moved = joined.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
    return moved.filter("a != b").distinct()


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """(node, component) for every node of the links (a, b), the component named by its smallest node.

    Alternates the two steps above until no link changes; the number of passes grows with the logarithm
    of the longest chain. Each pass is stored under ``folder`` (new, on shared storage). Links with a null
    end and links of a node to itself are ignored; nodes without other links do not appear.
    """
    spark = edges.sparkSession

    def stored(links: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        links.write.parquet(f"{folder}/{name}")
        links = spark.read.parquet(f"{folder}/{name}")
        return links, tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    current, before = stored(edges.select("a", "b").filter("a != b"), "links")
    turn = 0
    while True:
        # The first step makes at most as many links as it is given.
        moved = _to_smallest(_to_smallest(current, True, before[0]), False, before[0])
        current, now = stored(moved, f"pass-{turn}")
        if now == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                current.select("b", "b").distinct()
            )
        before, turn = now, turn + 1
