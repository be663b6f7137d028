"""Comparison helpers: Spark results against DuckDB or hand-made rows."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ("turbine_readings", "sensor_files", "farms")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, places: int = 6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(values, places: int = 6) -> list:
    return sorted((tuple(norm(x, places) for x in r) for r in values), key=repr)


def spark_rows(df, places: int = 6) -> list:
    return rows_of([tuple(r) for r in df.collect()], places)


def duck_rows(con, sql: str, places: int = 6) -> list:
    return rows_of(con.execute(sql).fetchall(), places)
