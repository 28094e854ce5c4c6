"""Running a job's SQL statement on DuckDB and comparing its rows with the Spark job's."""

from __future__ import annotations

import datetime as dt
import json
import math
from decimal import Decimal

import duckdb

from scanyard.schemas import TABLES

DUCK_TABLES = list(TABLES)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in DUCK_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def norm_value(v, digits: int = 6):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, Decimal):
        return round(float(v), digits)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(norm_value(x, digits) for x in v.values())
    if isinstance(v, (tuple, list)):
        return tuple(norm_value(x, digits) for x in v)
    return v


def norm_rows(rows, json_cols=()):
    out = []
    for r in rows:
        vals = []
        for i, v in enumerate(r):
            if i in json_cols and v is not None:
                v = json.dumps(json.loads(v), sort_keys=True)
            vals.append(norm_value(v))
        out.append(tuple(vals))
    return sorted(out, key=repr)


def duck_rows(folder: str, sql: str):
    con = duck(folder)
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def diff(spark_rows, duck_rows_, limit: int = 5) -> str:
    a, b = norm_rows(spark_rows), norm_rows(duck_rows_)
    if a == b:
        return ""
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return f"spark {len(a)} rows, duckdb {len(b)} rows\nonly spark: {only_a}\nonly duckdb: {only_b}"
