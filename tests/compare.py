"""Comparing Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb

TABLES = ["user_type", "person", "fam", "process", "task", "task_assignee", "person_revision", "person_removal", "process_event"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        if glob.glob(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), 6)
    return v


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in rows]


def spark_rows(df) -> list[tuple]:
    # Timestamps are compared in UTC: collect them as text formatted by Spark in the session zone.
    from pyspark.sql import functions as F
    from pyspark.sql.types import TimestampType
    cols = [F.date_format(F.col(f.name), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias(f.name)
            if isinstance(f.dataType, TimestampType) else F.col(f.name) for f in df.schema.fields]
    rows = df.select(*cols).collect()
    out = []
    for row in rows:
        vals = []
        for f, v in zip(df.schema.fields, row):
            if isinstance(f.dataType, TimestampType) and v is not None:
                v = v.rstrip("0").rstrip(".") if v.endswith("000000") else v
            vals.append(v)
        out.append(tuple(_norm(v) for v in vals))
    return out


def duck_rows(con, sql: str) -> list[tuple]:
    rows = con.execute(sql).fetchall()
    out = []
    for row in rows:
        vals = []
        for v in row:
            if isinstance(v, dt.datetime):
                if v.tzinfo is not None:
                    v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
                text = v.strftime("%Y-%m-%dT%H:%M:%S.%f")
                v = text.rstrip("0").rstrip(".") if text.endswith("000000") else text
            vals.append(v)
        out.append(tuple(_norm(v) for v in vals))
    return out


def same_multiset(a: list[tuple], b: list[tuple]) -> tuple[bool, str]:
    ca, cb = Counter(a), Counter(b)
    if ca == cb:
        return True, ""
    only_a = list((ca - cb).elements())[:5]
    only_b = list((cb - ca).elements())[:5]
    return False, f"rows {len(a)} vs {len(b)}; only in spark {only_a}; only in sql {only_b}"
