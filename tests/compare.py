"""Comparing a Spark job's result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ["trip_lines", "query_progress", "query_events", "log_records", "metric_uploads",
          "stream_columns", "ingest_attempts", "delivery_status", "delivery_records",
          "checkpoint_commits"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = Path(base_dir) / f"{table}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if hasattr(value, "asDict"):
        return _norm(value.asDict(recursive=True))
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "asDict"):
        return _norm(value.asDict(recursive=True))
    return value


def _coarse(value):
    if isinstance(value, float):
        return ("f", round(value, 2))
    if isinstance(value, tuple):
        return tuple(_coarse(v) for v in value)
    return ("v", repr(value))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _plain(value):
    """Like _norm but floats kept whole, for tolerant comparison."""
    if hasattr(value, "asDict"):
        return _plain(value.asDict(recursive=True))
    if isinstance(value, float) and not math.isnan(value):
        return value
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, (list, tuple)):
        return tuple(_plain(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _plain(v)) for k, v in value.items()))
    return _norm(value)


def spark_rows(df) -> list[tuple]:
    return [tuple(_plain(v) for v in row) for row in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(_plain(v) for v in row) for row in rel.fetchall()]


def json_text(value):
    """Parsed JSON, for columns compared as JSON rather than text."""
    return None if value is None else json.dumps(json.loads(value), sort_keys=True)


def same_rows(got: list[tuple], expected: list[tuple]) -> tuple[bool, list, list]:
    """Multiset equality with floats equal up to a relative 1e-9."""
    if len(got) != len(expected):
        missing = Counter(map(_coarse, expected)) - Counter(map(_coarse, got))
        extra = Counter(map(_coarse, got)) - Counter(map(_coarse, expected))
        return False, list(missing.elements())[:5], list(extra.elements())[:5]
    a = sorted(got, key=_coarse)
    b = sorted(expected, key=_coarse)
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y)]
    if not bad:
        return True, [], []
    return False, [y for _, y in bad[:5]], [x for x, _ in bad[:5]]


def diff(spark_df, con, sql: str) -> str | None:
    """None when both agree as multisets of rows."""
    cols, expected = duck_rows(con, sql)
    if list(spark_df.columns) != list(cols):
        return f"columns differ: spark {spark_df.columns} vs sql {cols}"
    got = spark_rows(spark_df)
    ok, missing, extra = same_rows(got, expected)
    if ok:
        return None
    return (f"rows differ: spark {len(got)} vs sql {len(expected)}; "
            f"missing {missing}; extra {extra}")
