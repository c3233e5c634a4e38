"""Counts and their share of a total."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def percentage(part: Column, whole: Column, scale: int = 2) -> Column:
    """round(100 * part / whole, scale), halves away from zero; null when whole is 0."""
    return F.round(F.try_divide(F.lit(100.0) * part, whole), scale)


def share_of_total(
    grouped: DataFrame,
    count_col: str,
    within: Sequence[str] = (),
    name: str = "Percentage",
    scale: int = 2,
    fixed_groups: bool = False,
) -> DataFrame:
    """Add each group's count as a percentage of the total count of its ``within`` group.

    With ``within`` the denominators come from a window partitioned by those keys, which runs
    on already aggregated rows. Without it the single total is a scalar subquery over the
    aggregated rows (it reuses their shuffle), so no step gathers all groups into one
    partition. When the caller knows the groups form a small fixed set (``fixed_groups``,
    e.g. the day-part labels), one window over those few rows is cheaper than the subquery.
    """
    if within:
        whole = F.sum(count_col).over(Window.partitionBy(*within))
    elif fixed_groups:
        whole = F.sum(count_col).over(Window.partitionBy())
    else:
        whole = grouped.select(F.sum(count_col)).scalar()
    return grouped.withColumn(name, percentage(F.col(count_col), whole, scale))


def count_with_share(
    df: DataFrame,
    keys: Sequence[str],
    within: Sequence[str] = (),
    count_name: str = "crime_total",
    share_name: str = "Percentage",
    fixed_groups: bool = False,
) -> DataFrame:
    """Count rows per ``keys`` and add each count's share of its ``within`` group.

    The count is a hash aggregate with a map-side partial step, so a hot key is combined on
    every task before the shuffle and never reaches one task as raw rows.
    """
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
    return share_of_total(grouped, count_name, within, share_name, fixed_groups=fixed_groups)
