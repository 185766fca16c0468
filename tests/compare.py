"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import collections
import datetime as dt
import math

TABLES = [
    "articles",
    "article_properties",
    "daily_sales",
    "material_names",
    "material_aliases",
    "scope_categories",
    "scope_suppliers",
]


def duck_connection(root: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def spark_rows(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def diff(a, b, limit=5):
    """Rows in a but not b and in b but not a, as multisets."""
    ca, cb = collections.Counter(a), collections.Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return only_a, only_b
