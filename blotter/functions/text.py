"""Text clean-up for addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_address(text: Column | str) -> Column:
    """Trim edge spaces and fold every run of spaces into one; case is kept."""
    col = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.trim(col), " +", " ")
