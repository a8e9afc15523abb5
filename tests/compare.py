"""Row-multiset comparison of a Spark result with the same result stated in DuckDB SQL."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb

TABLES = [
    "traffic_log", "order_log", "pair_lines", "corpus_lines", "stream_lines", "wide_cells",
    "cell_mutations", "cell_families", "name_writes", "name_probes", "file_blobs",
    "customer", "lineitem", "documents",
]


def duck(data_dir: str, tables=TABLES) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v):
    """A hashable, engine-neutral form of a value."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql: str) -> Counter:
    rows = con.execute(sql).fetchall()
    out = []
    for r in rows:
        vals = []
        for x in r:
            if isinstance(x, list) and x and isinstance(x[0], dict):
                x = [tuple(d.values()) for d in x]
            elif isinstance(x, dict):
                x = x
            vals.append(norm(x))
        out.append(tuple(vals))
    return Counter(out)


def diff(expected: Counter, actual: Counter, limit: int = 5) -> str:
    missing = list((expected - actual).elements())[:limit]
    extra = list((actual - expected).elements())[:limit]
    return f"missing={missing} extra={extra} (expected {sum(expected.values())}, got {sum(actual.values())})"
