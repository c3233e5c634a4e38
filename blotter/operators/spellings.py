"""Similarity join of short texts by edit distance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_EDITS = 2
PIECES = MAX_EDITS + 1
# Up to so many texts with the same keys are all compared with each other: that costs less than to send out the pieces of each.
FEW_TEXTS = 500


# Where a longer text looks for piece ``k`` of one that has ``shorter`` characters less: ``shift`` places from its own. Edits
# before the piece move it by ``shift``; edits behind it make up the rest of the difference in length.
LOOKUPS = [
    (shorter, k, shift)
    for shorter in range(MAX_EDITS + 1) for k in range(PIECES) for shift in range(-MAX_EDITS, MAX_EDITS + 1)
    if abs(shift) + abs(shorter - shift) <= MAX_EDITS
]


def _pieces(known: DataFrame, lookups: list[tuple[int, int, int]]) -> DataFrame:
    """The texts with the piece found at each of the places, its number and the length of the text that it belongs to."""
    wanted = F.explode(F.expr(f"array({', '.join(f'struct({a} as shorter, {k} as k, {b} as shift)' for a, k, b in lookups)})"))
    placed = known.select("*", wanted.alias("at")).select("*", "at.*", (F.length("text") - F.col("at.shorter")).alias("length"))
    begin = lambda k: F.floor(F.col("length") * k / PIECES).cast("int")
    start, size = begin(F.col("k")) + F.col("shift"), begin(F.col("k") + 1) - begin(F.col("k"))
    found = placed.withColumns({"start": start, "size": size}).filter("length >= 0 and start >= 0")
    return found.withColumn("piece", F.substring("text", F.col("start") + 1, F.col("size"))).drop("at", "shorter", "shift", "start", "size")


def similar_pairs(texts: DataFrame, keys: Sequence[str], text: str, others: Sequence[str] = ()) -> DataFrame:
    """Pairs of different texts with the same ``keys`` that at most two edits (characters inserted, deleted or replaced) tell apart.

    Returns the keys, ``a`` and ``b`` (the smaller and the larger text), ``edits``, and the columns ``others`` of both texts, with
    _a and _b behind their names; each pair once. Texts are unique within their keys. Rows with a null key or text are left out.

    Where few texts have the same keys, each is compared with each. Of many, only those that share a piece are compared: cut into
    three pieces, a text keeps one of them when two edits change it, at most two places from where it was. So a longer text looks
    up its own pieces at those places.
    """
    known = texts.select(*keys, F.col(text).alias("text"), *others).dropna(subset=[*keys, "text"])
    counted = known.withColumn("together", F.count("*").over(Window.partitionBy(*keys)))
    few, many = counted.filter(f"together between 2 and {FEW_TEXTS}"), counted.filter(f"together > {FEW_TEXTS}")
    in_order = F.col("a.text") < F.col("b.text")

    def compared(a: DataFrame, b: DataFrame, same: Sequence[str], once: Column) -> DataFrame:
        of = lambda c, first: F.when(in_order == first, F.col(f"a.{c}")).otherwise(F.col(f"b.{c}"))
        return (
            a.alias("a").join(b.alias("b"), [*(F.col(f"a.{c}") == F.col(f"b.{c}") for c in same), once])
            .withColumn("edits", F.levenshtein("a.text", "b.text", MAX_EDITS))
            .filter("edits >= 0")
            .select(
                *(F.col(f"a.{c}").alias(c) for c in keys), of("text", True).alias("a"), of("text", False).alias("b"), "edits",
                *(of(c, side == "a").alias(f"{c}_{side}") for c in others for side in ("a", "b")),
            )
        )

    own, looked_up = _pieces(many, [(0, k, 0) for k in range(PIECES)]), _pieces(many, LOOKUPS)
    by_piece = compared(own, looked_up, [*keys, "length", "k", "piece"], F.col("a.text") != F.col("b.text"))
    return compared(few, few, keys, in_order).union(by_piece).distinct()
