"""Compare Spark query results with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal

import duckdb

TABLES = (
    "companies",
    "establishments",
    "tax_regime",
    "companies_later",
    "establishments_later",
    "tax_regime_later",
    "activities",
    "contracts",
    "feed_pages",
    "extract_lines",
)


def run_sql(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    try:
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, cur.fetchall()
    finally:
        con.close()


def _norm(v):
    if v is None:
        return ("~null",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, Decimal):
        return ("n", float(v))
    if isinstance(v, float):
        return ("n", "nan" if math.isnan(v) else v)
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, (date, datetime)):
        return ("d", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("s", str(v))


def _close(a, b) -> bool:
    if a[0] == "n" and b[0] == "n" and not isinstance(a[1], str) and not isinstance(b[1], str):
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    return a == b


def _sort_key(row):
    return tuple((n[0], repr(round(n[1], 6)) if n[0] == "n" and not isinstance(n[1], str) else repr(n[1:]))
                 for n in row)


def compare(spark_df, sql: str, base_dir: str, ordered: bool = False) -> None:
    """Assert the Spark DataFrame holds the same rows and column names as the SQL result."""
    cols, expected = run_sql(sql, base_dir)
    assert spark_df.columns == cols, f"columns {spark_df.columns} != {cols}"
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), f"{len(got)} rows != {len(exp)} expected"
    if not ordered:
        got = sorted(got, key=_sort_key)
        exp = sorted(exp, key=_sort_key)
    for i, (g, e) in enumerate(zip(got, exp)):
        assert len(g) == len(e) and all(_close(x, y) for x, y in zip(g, e)), f"row {i}: {g} != {e}"
