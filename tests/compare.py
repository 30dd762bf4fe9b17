"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
from pyspark.sql import DataFrame

from order_mart.sources.tables import INPUT_TABLES



def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with the input tables of ``folder`` as views."""
    con = duckdb.connect()
    for table in [*INPUT_TABLES, "events"]:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def _key(row: tuple) -> tuple:
    return tuple((v is None, str(v)) for v in row)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_key)


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df: DataFrame, sql: str, folder: str, ignore: tuple[str, ...] = ()) -> int:
    """Assert equal column names and equal row multisets; returns the row count."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(sql, folder)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols]
    keep = [i for i, c in enumerate(s_cols) if c not in ignore]
    left = normalised(tuple(r[i] for i in keep) for r in s_rows)
    right = normalised(tuple(r[i] for i in keep) for r in d_rows)
    assert len(left) == len(right), f"{len(left)} rows from Spark, {len(right)} from SQL"
    for a, b in zip(left, right):
        assert a == b, f"first differing row:\n spark {a}\n sql   {b}"
    return len(left)
