"""Shared fragments of the DuckDB statements that restate the jobs' results in SQL.

The statements run over views named like the tables. They are used by the tests to check
each Spark job against an independent engine.
"""

# Both incident-log extracts stacked, as a CTE body.
CRIMES = "SELECT * FROM crimes_2010_2019 UNION ALL SELECT * FROM crimes_2020_2025"

# A report date text read as a timestamp; null when it does not parse.
OCC_TS = "try_strptime(DATE_OCC, '%Y %b %d %I:%M:%S %p')"
RPTD_TS = "try_strptime(DATE_RPTD, '%Y %b %d %I:%M:%S %p')"

# Day part of TIME_OCC.
DAY_PART = (
    "CASE WHEN TIME_OCC BETWEEN 500 AND 1159 THEN 'Prwi' "
    "WHEN TIME_OCC BETWEEN 1200 AND 1659 THEN 'Apogeuma' "
    "WHEN TIME_OCC BETWEEN 1700 AND 2059 THEN 'Vradi' ELSE 'Nixta' END"
)


def round_half_up(expr: str, places: int) -> str:
    """Round a double half away from zero on its shortest decimal text, as Spark does."""
    return f"CAST(round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38,12)), {places}) AS DOUBLE)"


def pct(part: str, whole: str) -> str:
    """round(100 * part / whole, 2) with a null for a zero whole."""
    return round_half_up(f"100e0 * ({part}) / nullif({whole}, 0)", 2)
