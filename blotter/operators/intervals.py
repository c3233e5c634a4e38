"""Interval-overlap join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _bin(point: Column, level: Column) -> Column:
    """The bin of ``2 ** level`` units that holds a point."""
    return F.call_function("shiftright", point, level)


def _bins(level: str) -> Column:
    """The bins that an interval touches."""
    return F.sequence(_bin(F.col("first"), F.col(level)), _bin(F.col("last"), F.col(level)))


def overlapping_pairs(intervals: DataFrame, keys: Sequence[str], name: str, first: str, last: str) -> DataFrame:
    """Pairs of intervals with the same ``keys`` that share at least one point, each pair once.

    ``first`` and ``last`` are whole numbers, both included; ``name`` is unique within the keys. Returns the keys,
    ``a`` and ``b`` (the smaller and the larger name), and the ``first`` and ``last`` common point. Rows with a null are left out.

    Intervals are kept in bins that are as wide as they are long, two at most. Another interval that is not longer looks for
    them in the bins of each width from its own upwards, so neither long nor short ones are copied often.
    """
    size = F.col("last") - F.col("first") + 1
    known = (
        intervals.select(*keys, F.col(name).alias("name"), F.col(first).cast("bigint").alias("first"), F.col(last).cast("bigint").alias("last"))
        .dropna().filter("first <= last")
        .withColumn("level", F.ceil(F.log2(size)).cast("int"))
    )
    widest = known.agg(F.max("level")).first()[0] or 0
    kept = known.select("*", F.explode(_bins("level")).alias("bin"))
    seeking = known.select("*", F.explode(F.sequence("level", F.lit(widest))).alias("at")).select(
        "*", F.explode(_bins("at")).alias("bin")
    )
    a, b = kept.alias("a"), seeking.alias("b")
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in (*keys, "bin")] + [F.col("a.level") == F.col("b.at")]
    # Two intervals of one level look for each other; one of the two finds counts.
    one_way = (F.col("a.level") > F.col("b.level")) | (F.col("a.name") < F.col("b.name"))
    begin, end = F.greatest("a.first", "b.first"), F.least("a.last", "b.last")
    return (
        a.join(b, same)
        .filter(one_way & (begin <= end) & (_bin(begin, F.col("a.level")) == F.col("a.bin")))  # the bin where they first meet
        .select(
            *(F.col(f"a.{c}").alias(c) for c in keys), F.least("a.name", "b.name").alias("a"), F.greatest("a.name", "b.name").alias("b"),
            begin.alias("first"), end.alias("last"),
        )
    )
