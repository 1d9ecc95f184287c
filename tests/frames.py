"""Helpers to compare result tables as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb
import pandas as pd

TABLES = ("station_lines", "reading_lines", "joined_lines")


def _norm(v, places: int):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), places)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(v)
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    return v


def rows_of(records, columns, places: int = 6) -> Counter:
    return Counter(tuple(_norm(r[c], places) for c in columns) for r in records)


def spark_rows(df, places: int = 6) -> Counter:
    cols = df.columns
    return rows_of([r.asDict() for r in df.collect()], cols, places)


def duckdb_rows(sql: str, folder: str, columns, places: int = 6) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    df = con.execute(sql).fetchdf()
    recs = df.to_dict("records")
    return rows_of(recs, columns, places)


def diff(a: Counter, b: Counter, n: int = 5) -> str:
    only_a = list((a - b).elements())[:n]
    only_b = list((b - a).elements())[:n]
    return f"only left: {only_a}\nonly right: {only_b}"
