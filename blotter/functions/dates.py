"""Report dates and occurrence times as the incident log writes them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text form of DATE_RPTD and DATE_OCC, e.g. "2010 Feb 20 12:00:00 AM".
REPORT_DATE_FORMAT = "yyyy MMM dd hh:mm:ss a"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def report_timestamp(text: Column | str, fmt: str = REPORT_DATE_FORMAT) -> Column:
    """Parse date text; null, empty, placeholder or impossible dates (``2013 Feb 30``) give null."""
    return F.try_to_timestamp(_col(text), F.lit(fmt))


def report_date(text: Column | str, fmt: str = REPORT_DATE_FORMAT) -> Column:
    """The calendar date of a report date text, or null when it does not parse."""
    return F.to_date(report_timestamp(text, fmt))


def valid_hhmm(hhmm: Column | str) -> Column:
    """True when an HHMM integer is a real time of day (0..2359, minutes below 60)."""
    col = _col(hhmm)
    return col.isNotNull() & col.between(0, 2359) & ((col % 100) < 60)
