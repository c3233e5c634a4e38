"""Rankings and top-N per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bits of monotonically_increasing_id() that hold the row's index inside its partition.
_LOCAL_INDEX_BITS = 33


def top_n_per_group(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_name: str = "ranking",
) -> DataFrame:
    """Keep the rows ranked at most ``n`` in their group, ties included (1, 2, 2, 4).

    The filter against a literal lets the optimizer insert a group limit before the window's
    shuffle, so each task forwards only its own top rows per group.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_name, F.rank().over(w)).filter(F.col(rank_name) <= n)


def rank_within(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], rank_name: str = "ranking"
) -> DataFrame:
    """Rank every row within its group; ties share a rank and the next rank skips."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_name, F.rank().over(w))


def rank_from_counts(
    df: DataFrame, partition_by: Sequence[str], key: str, descending: bool = True, rank_name: str = "rank"
) -> DataFrame:
    """Rank (ties share, next skips; nulls last) of every row's ``key`` inside its group,
    computed from the row count per (group, key) instead of sorting the rows.

    The window runs over one row per distinct key of each group, so a group holding a third
    of all rows is never gathered on one task.
    """
    counts = df.groupBy(*partition_by, key).agg(F.count(F.lit(1)).alias("_n"))
    order = F.desc_nulls_last(key) if descending else F.asc_nulls_last(key)
    before = Window.partitionBy(*partition_by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    keys = (*partition_by, key)
    ranks = counts.select(
        *[F.col(c).alias(f"_k_{c}") for c in keys],
        (F.coalesce(F.sum("_n").over(before), F.lit(0)) + 1).cast("int").alias(rank_name),
    )
    cond = [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in keys]
    return df.join(ranks, cond).select(*df.columns, rank_name)


def positions_by_sort(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], position_name: str = "position"
) -> DataFrame:
    """Number rows 1..n inside each group in ``order_by`` order (which must be total).

    The rows are range-partitioned by (group, order) and checkpointed to the shared folder, so
    every partition keeps its rows and order across the two passes: one counts the rows of
    each partition (one small row per partition), the other adds the partition's offset to
    each row's index in it. A group's first global index is its offset. No step needs a whole
    group in one task.
    """
    sorted_rows = df.orderBy(*[F.asc_nulls_first(c) for c in partition_by], *order_by).checkpoint(eager=True)
    pid = F.spark_partition_id()
    local = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), _LOCAL_INDEX_BITS)
    indexed = sorted_rows.select("*", pid.alias("_pid"), local.alias("_local"))
    sizes = indexed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_pid",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    numbered = indexed.join(offsets, "_pid").withColumn("_global", F.col("_offset") + F.col("_local"))
    starts = numbered.groupBy(*[F.col(c).alias(f"_k_{c}") for c in partition_by]).agg(
        F.min("_global").alias("_start")
    )
    cond = [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in partition_by]
    return numbered.join(starts, cond).select(
        *df.columns, (F.col("_global") - F.col("_start") + 1).cast("int").alias(position_name)
    )
