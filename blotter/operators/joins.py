"""Equi-joins with a selectable physical strategy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FIXED = {"boolean", "tinyint", "smallint", "int", "bigint", "float", "double", "date", "timestamp"}  # 8 bytes at most

# Strategies and the Spark join hint each maps to; "auto" leaves the choice to the optimizer
# and to adaptive execution, which switches to a broadcast when a side proves small at run time.
JOIN_HINTS = {
    "auto": None,
    "broadcast": "broadcast",
    "merge": "merge",
    "shuffle_hash": "shuffle_hash",
    "nested_loop": "shuffle_replicate_nl",
}

# Largest size of a side that is broadcast on request.
MAX_BROADCAST_BYTES = 256 << 20
LEAST_ROW_BYTES = 16


def has_at_most(df: DataFrame, size: int) -> bool:
    """True when the values of ``df`` take no more than ``size`` bytes (reads at most as many rows as could fit)."""
    row = F.lit(LEAST_ROW_BYTES + 8 * len(df.columns)) + sum(
        (F.coalesce(F.octet_length(F.col(f"`{name}`").cast("string")), F.lit(0)) for name, kind in df.dtypes if kind not in _FIXED), F.lit(0)
    )
    found = df.limit(size // LEAST_ROW_BYTES + 1).agg(F.sum(row.cast("bigint"))).first()[0]
    return (found or 0) <= size


def join_with_strategy(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    strategy: str = "auto",
    how: str = "inner",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join ``left`` and ``right`` on equal keys with the requested physical strategy.

    ``broadcast`` is only honoured after checking that ``right`` is within
    ``max_broadcast_bytes``; a larger side falls back to the optimizer's own choice.
    """
    if strategy not in JOIN_HINTS:
        raise ValueError(f"unknown join strategy {strategy!r}; choose one of {sorted(JOIN_HINTS)}")
    hint = JOIN_HINTS[strategy]
    if hint == "broadcast" and not has_at_most(right, max_broadcast_bytes):
        hint = None
    if hint:
        right = right.hint(hint)
    return left.join(right, on, how)
