"""Comparison helpers: DuckDB over the same Parquet tables, tolerant row matching."""

from __future__ import annotations

import math

import duckdb

TABLES = ("calls", "messages", "internet", "users", "plans", "users_behavior")


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def sql_rows(con, sql: str):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "as_tuple"):
        return float(v)
    return v


def _key(row):
    return [(0, "") if v is None else (1, f"{v:.4e}") if isinstance(v, float) else (2, str(v))
            for v in row]


def assert_same_rows(actual, expected, rel=1e-6, abs_tol=1e-6):
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)}"
    a = sorted(([_norm(v) for v in r] for r in actual), key=_key)
    b = sorted(([_norm(v) for v in r] for r in expected), key=_key)
    for ra, rb in zip(a, b):
        for va, vb in zip(ra, rb):
            if va is None or vb is None:
                assert va is None and vb is None, f"{ra} vs {rb}"
            elif isinstance(va, (int, float)) and not isinstance(va, bool):
                assert math.isclose(float(va), float(vb), rel_tol=rel, abs_tol=abs_tol), f"{ra} vs {rb}"
            else:
                assert va == vb, f"{ra} vs {rb}"


def assert_matches_sql(df, data_dir: str, sql: str):
    cols, expected = sql_rows(duck(data_dir), sql)
    assert df.columns == cols
    assert_same_rows([tuple(r) for r in df.collect()], expected)
