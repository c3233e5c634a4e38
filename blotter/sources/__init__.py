"""Readers, writers and the table catalogue."""

from blotter.sources.tables import (
    CRIME_COLUMNS,
    CRIME_EXTRACTS,
    crime_reports,
    read_table,
    union_by_header,
)

__all__ = ["CRIME_COLUMNS", "CRIME_EXTRACTS", "crime_reports", "read_table", "union_by_header"]
