"""Compare a Spark result with the reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import json
import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TABLES = ("feed_messages", "feed_lines", "trade_records", "total_updates", "count_updates")


def duckdb_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table of ``data_dir`` as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value.asDict().values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return round(value.timestamp() * 1_000_000)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, (bytes, bytearray)):
        return bytes(value).decode("utf-8")
    if isinstance(value, str) and value.startswith("{") and value.endswith("}") and '":' in value:
        try:
            parsed = json.loads(value)
        except ValueError:
            return value
        if isinstance(parsed, dict) and not value.startswith('{"clientType": '):
            return ("json", tuple(sorted((k, round(float(v), 6)) for k, v in parsed.items())))
    return value


def spark_rows(df: DataFrame) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in df.collect()), key=repr)


def duckdb_rows(con: duckdb.DuckDBPyConnection, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()), key=repr)


def differences(left: list[tuple], right: list[tuple], limit: int = 5) -> list[str]:
    """Rows only in one side (as multisets), up to ``limit`` of each."""
    from collections import Counter

    lc, rc = Counter(left), Counter(right)
    only_left = list((lc - rc).elements())[:limit]
    only_right = list((rc - lc).elements())[:limit]
    return [f"spark only: {r}" for r in only_left] + [f"reference only: {r}" for r in only_right]


def isclose_rows(a: list[tuple], b: list[tuple]) -> bool:
    return len(a) == len(b) and all(
        len(x) == len(y)
        and all((isinstance(u, float) and isinstance(v, float) and math.isclose(u, v)) or u == v for u, v in zip(x, y))
        for x, y in zip(a, b)
    )
