"""Helpers to compare a Spark result with a DuckDB result as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = [
    "ig_profiles", "ig_media", "conn_profiles", "conn_media", "members", "seller_stats",
    "label_replies", "label_reviews", "spell_corrections", "model_scores",
    "account_categories", "categories", "service_requests",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        return None if math.isnan(f) else round(f, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def rows(seq) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in seq), key=repr)


def diff(spark_rows, duck_rows, limit: int = 3) -> str:
    a, b = rows(spark_rows), rows(duck_rows)
    if a == b:
        return ""
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"spark {len(a)} rows, sql {len(b)} rows; only spark: {only_a}; only sql: {only_b}"
