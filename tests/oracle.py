"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = (
    "crimes_2010_2019", "crimes_2020_2025", "police_stations", "income_by_zip",
    "census_blocks", "census_block_fields", "employees",
)


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return ("0null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("1nan",)
        return ("2num", v)
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return ("2num", float(v))
    return ("3val", str(v))


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "2num":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_)
    return a == b


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str, ordered: bool = False) -> list[str]:
    """Differences between the Spark result and the statement's result (empty when equal)."""
    rel = con.sql(sql)
    exp_cols = list(rel.columns)
    expected = rel.fetchall()
    act_cols = list(spark_df.columns)
    actual = [tuple(r) for r in spark_df.collect()]
    if act_cols != exp_cols:
        return [f"columns {act_cols} != {exp_cols}"]
    problems = []
    if len(actual) != len(expected):
        problems.append(f"rows {len(actual)} != {len(expected)}")
    a = [tuple(_norm(x) for x in r) for r in actual]
    e = [tuple(_norm(x) for x in r) for r in expected]
    if not ordered:
        a, e = sorted(a), sorted(e)
    bad = 0
    for ra, re_ in zip(a, e):
        if len(ra) != len(re_) or not all(_close(x, y) for x, y in zip(ra, re_)):
            bad += 1
            if bad <= 3:
                problems.append(f"row differs: spark={ra} duckdb={re_}")
    if bad:
        problems.append(f"{bad} differing rows")
    return problems
