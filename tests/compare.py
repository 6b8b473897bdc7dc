"""Compare a Spark result with rows computed by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("bank_customers", "risk_drivers", "loan_txns", "movies", "ratings", "tags",
          "ad_events", "user_profiles", "stores", "documents")


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(round(x, 4)) if isinstance(x, float) else str(x))
                 for x in row)


def _same(g, e) -> bool:
    if isinstance(g, float) and isinstance(e, float):
        return math.isclose(g, e, rel_tol=1e-9, abs_tol=1e-9)
    return g == e


def assert_same_rows(spark_df, base_dir: str, sql: str, ordered: bool = False) -> int:
    exp_cols, expected = duckdb_rows(base_dir, sql)
    got_cols = spark_df.columns
    assert got_cols == exp_cols, f"columns {got_cols} != {exp_cols}"
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    if not ordered:
        got = sorted(got, key=_key)
        exp = sorted(exp, key=_key)
    assert len(got) == len(exp), f"{len(got)} rows != {len(exp)} expected"
    for g, e in zip(got, exp):
        assert len(g) == len(e) and all(_same(a, b) for a, b in zip(g, e)), f"row {g} != {e}"
    return len(got)
