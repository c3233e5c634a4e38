"""Parts of the day for an occurrence time written as an HHMM integer (730 = 07:30)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels of the parts of the day (Greek: morning, afternoon, evening) with their inclusive
# HHMM bounds; every other value, null and impossible times included, is night.
DAY_PARTS: tuple[tuple[str, int, int], ...] = (
    ("Prwi", 500, 1159),
    ("Apogeuma", 1200, 1659),
    ("Vradi", 1700, 2059),
)
DEFAULT_DAY_PART = "Nixta"


def bucket_ranges(value: Column, ranges: Sequence[tuple[str, int, int]], default: str) -> Column:
    """Label ``value`` with the first inclusive ``(label, low, high)`` range that holds it."""
    label = None
    for name, low, high in ranges:
        cond = value.between(low, high)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return F.lit(default) if label is None else label.otherwise(F.lit(default))


def day_part(hhmm: Column | str) -> Column:
    """Day-part label of an HHMM time. The raw value is compared, never reduced to an hour,
    so 1160 and 9999 fall to the default label like null does."""
    col = F.col(hhmm) if isinstance(hhmm, str) else hhmm
    return bucket_ranges(col, DAY_PARTS, DEFAULT_DAY_PART)


def day_part_udf():
    """The same labelling as a Python function applied through an Arrow-batched UDF.

    Kept for comparing a Python classifier with the native expression; the function is a
    closure so executors receive it by value and need not import this package.
    """
    ranges = tuple(DAY_PARTS)
    default = DEFAULT_DAY_PART

    def label(hhmm):
        if hhmm is None:
            return default
        for name, low, high in ranges:
            if low <= hhmm <= high:
                return name
        return default

    return F.udf(label, "string", useArrow=True)
