"""Comparing a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("cdr_records", "cdr_feed", "result_messages", "grid_cells", "detector_models", "model_centres", "events")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return ("v", v) if v is not None else ("null",)


def rows_multiset(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _alike(x, y) -> bool:
    if x[:1] == y[:1] == ("f",):
        return math.isclose(x[1], y[1], rel_tol=1e-8)
    return x == y


def assert_same(spark_rows, duck_rows, columns=None):
    a = rows_multiset(spark_rows)
    b = rows_multiset(duck_rows)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y) and all(map(_alike, x, y)), f"rows differ:\n spark {x}\n sql   {y}"
