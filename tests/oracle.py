"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["event_category", "venue", "equipment", "organizer", "student", "campus_event",
          "registration", "feedback", "survey_response", "event_volunteer", "event_equipment",
          "coordinator", "event_coordinator"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return format(value.normalize(), "f") if value == value.to_integral() else str(value.normalize())
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    if isinstance(value, bool):
        return value
    if hasattr(value, "item"):
        return canon(value.item())
    return value


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def rows_of_spark(df):
    return sorted((tuple(canon(v) for v in r) for r in df.collect()), key=_key)


def rows_of_sql(con, sql: str, columns: list[str]):
    rel = con.sql(sql)
    names = [c.lower() for c in rel.columns]
    idx = [names.index(c.lower()) for c in columns]
    return sorted((tuple(canon(r[i]) for i in idx) for r in rel.fetchall()), key=_key)


def assert_same(df, root: str, sql: str) -> int:
    """Assert the Spark DataFrame and the SQL return the same multiset of rows."""
    got = rows_of_spark(df)
    want = rows_of_sql(duck(root), sql, df.columns)
    if got != want:
        missing = [r for r in want if r not in set(got)][:5]
        extra = [r for r in got if r not in set(want)][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; missing e.g. {missing}; extra e.g. {extra}")
    return len(got)
