"""As-of join: for each row, the last state known at its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BEFORE_ALL = -(1 << 62)  # period of states whose time is null


def _period(time: str, span: int) -> Column:
    return F.coalesce(F.floor(F.col(time) / span), F.lit(_BEFORE_ALL))


def as_of_join(
    rows: DataFrame, states: DataFrame, keys: Sequence[str], time: str, state_time: str, state: Sequence[str], span: int
) -> DataFrame:
    """``rows`` with ``known``: ``state_time`` and the ``state`` columns of the last state up to and including ``time``.

    Times are whole numbers (days, seconds). Of states at one time, the greatest counts, column by column, null being
    the smallest; a null state time is earlier than any. ``known`` is null for rows before their first state.

    Both sides are sorted together, once, and the last state is carried along. Keys are cut into periods of ``span``,
    so that one with very many rows is spread over many tasks; the last state of all earlier periods goes into each
    period as one more row.
    """
    value = F.struct(state_time, *state)
    part = [*keys, "_period"]
    events = states.select(*keys, _period(state_time, span).alias("_period"), F.col(state_time).alias("_at"), value.alias("_state"))
    asked = rows.withColumns({"_period": _period(time, span), "_at": F.col(time)})

    last = events.groupBy(*part).agg(F.max("_state").alias("_state"))
    periods = last.unionByName(asked.select(*part).distinct(), allowMissingColumns=True).groupBy(*part).agg(F.max("_state").alias("_state"))
    earlier = Window.partitionBy(*keys).orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    carried = periods.select(*part, F.max("_state").over(earlier).alias("_state")).filter("_state is not null")

    # States come before rows of the same time; a carried state comes first.
    merged = (
        asked.select(*part, "_at", F.lit(1).alias("_side"), F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("_row"))
        .unionByName(events.withColumn("_side", F.lit(0)).unionByName(
            carried.select("*", F.lit(None).cast(events.schema["_at"].dataType).alias("_at"), F.lit(-1).alias("_side"))
        ), allowMissingColumns=True)
    )
    so_far = Window.partitionBy(*part).orderBy("_at", "_side").rowsBetween(Window.unboundedPreceding, 0)
    return merged.withColumn("known", F.max("_state").over(so_far)).filter("_side = 1").select("_row.*", "known")
