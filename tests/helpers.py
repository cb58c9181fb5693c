"""Comparison helpers: run a plan in Spark and its SQL statement in DuckDB
over the same Parquet tables, then compare as multisets of rows."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

from affinity.plans import sql as plan_sql

TABLES = ["reviews", "products", "ratings", "holdout", "interactions", "posts", "id_feed"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v + 0.0
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def normalise(rows: list[tuple]) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, _key(x)) for x in r))


def _key(x):
    if isinstance(x, float):
        return f"{x:.6f}"
    return str(x)


def same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> list[tuple]:
    return normalise([tuple(r) for r in df.collect()])


def duckdb_rows(sql_text: str, data_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql_text).fetchall()
    con.close()
    return normalise([tuple(r) for r in rows])


def assert_matches_sql(df, name: str, data_dir: str) -> None:
    got = spark_rows(df)
    want = duckdb_rows(plan_sql.statement(name), data_dir)
    assert len(got) == len(want), f"{name}: {len(got)} rows, SQL gives {len(want)}"
    for g, w in zip(got, want):
        assert same(g, w), f"{name}: {g} != {w}"
