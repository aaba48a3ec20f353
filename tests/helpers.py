"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc)
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalised(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=_key)


def duck(data_dir: str):
    """A DuckDB connection with the test tables as views."""
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in ("admission_records", "condition_catalog", "dashboard_requests"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con
