"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

PROJECT_TABLES = ("purchase_lines", "shoppers", "articles", "segment_centers", "basket_lines")
ORDER_TABLES = ("lineitem", "orders", "part", "customer")


def duck(data_dir: str, names=PROJECT_TABLES + ORDER_TABLES):
    con = duckdb.connect()
    for name in names:
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    return con


def duck_rows(data_dir: str, sql: str):
    con = duck(data_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        return v
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def values_close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return abs(fa - fb) <= abs_ + rel * max(abs(fa), abs(fb))
    return a == b


def round_floats(row, digits=6):
    return tuple(round(v, digits) if isinstance(v, float) and not math.isnan(v) else v for v in row)


def assert_same_rows(spark_rows, expected_rows, rel=1e-9, abs_=1e-9, label=""):
    """Multiset equality of two row lists, floats compared with a tolerance."""
    got = [tuple(r) for r in spark_rows]
    exp = [tuple(r) for r in expected_rows]
    assert len(got) == len(exp), f"{label}: {len(got)} rows, expected {len(exp)}"
    got.sort(key=lambda r: _key(round_floats(r)))
    exp.sort(key=lambda r: _key(round_floats(r)))
    for g, e in zip(got, exp):
        assert len(g) == len(e)
        ok = all(values_close(x, y, rel, abs_) for x, y in zip(g, e))
        assert ok, f"{label}: row {g} differs from expected {e}"


def assert_matches_sql(df, data_dir: str, sql: str, rel=1e-9, abs_=1e-9, label=""):
    cols, expected = duck_rows(data_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (
        f"{label}: columns {df.columns} != {cols}"
    )
    assert_same_rows(df.collect(), expected, rel, abs_, label)
