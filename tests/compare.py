"""Comparing Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("feed_pages", "raw_approaches", "approach_versions")


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.12g}")
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return tuple((v is None, "" if v is None else str(type(v)), "" if v is None else v) for v in row)


def normalised(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(df, data_dir: str, sql: str, ordered_by: str | None = None):
    """The Spark frame and the SQL give the same columns and the same multiset of rows."""
    cols, expected = duck(data_dir, sql)
    assert list(df.columns) == list(cols), (df.columns, cols)
    got = spark_rows(df)
    assert len(got) == len(expected), (len(got), len(expected))
    a, b = normalised(got), normalised(expected)
    mismatches = [(x, y) for x, y in zip(a, b) if x != y]
    assert not mismatches, mismatches[:3]
    if ordered_by:
        idx = cols.index(ordered_by)
        values = [r[idx] for r in got]
        assert values == sorted(values), f"rows not ordered by {ordered_by}"


def same_multiset(a, b) -> bool:
    """Two frames hold the same rows with the same multiplicities."""
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
