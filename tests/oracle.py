"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parents[1] / "workforce_analytics" / "plans" / "sql"

TABLES = ("fact_workforce_snapshot", "fact_compensation_snapshot", "dim_employee", "dim_job", "separations")


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, rel.fetchall()


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _norm(value):
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, dict):
        return tuple(sorted(value.items()))
    if isinstance(value, list):
        return tuple(value)
    return value


def _key(row):
    def part(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, f"{v:+.6e}")
        return (1, repr(v))

    return tuple(part(v) for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if a == "NaN" or b == "NaN":
            return a == b
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def assert_same_rows(spark_df, data_dir: str, sql: str, tol: float = 1e-9, columns: bool = True) -> None:
    """The Spark frame and the SQL return the same multiset of rows (floats within ``tol``)."""
    names, expected = duck_rows(data_dir, sql)
    if columns:
        assert spark_df.columns == names, (spark_df.columns, names)
    got = sorted((tuple(_norm(v) for v in row) for row in spark_df.collect()), key=_key)
    want = sorted((tuple(_norm(v) for v in row) for row in expected), key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert all(_close(a, b, tol) for a, b in zip(g, w)), (g, w)
