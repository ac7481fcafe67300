"""Row-bag comparison and small-table builders for tests."""

from __future__ import annotations

import datetime as dt
import math
import os
import uuid
from collections import Counter

import duckdb

from tidal.schemas import TABLES


def _norm(value, digits: int):
    if hasattr(value, "asDict"):
        value = value.asDict()
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.{digits}g}")
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, digits)) for k, v in value.items()))
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def bag(rows, digits: int = 12) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def assert_same_bag(got_rows, expected_rows, digits: int = 12) -> None:
    got, exp = bag(got_rows, digits), bag(expected_rows, digits)
    if got != exp:
        missing = list((exp - got).elements())[:5]
        extra = list((got - exp).elements())[:5]
        raise AssertionError(f"rows differ: {sum(got.values())} vs {sum(exp.values())}; "
                             f"missing {missing}; unexpected {extra}")


def write_tables(spark, root, tables: dict[str, list[tuple]]) -> str:
    """Write small tables with their declared schemas as ``<name>.parquet`` under a new folder."""
    folder = os.path.join(str(root), f"tables-{uuid.uuid4().hex[:8]}")
    for name, rows in tables.items():
        spark.createDataFrame(rows, TABLES[name]).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
