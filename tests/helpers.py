"""Shared test helpers: typed tables from CSV text, DuckDB runs, row comparison."""

from __future__ import annotations

import math

import duckdb
from pyspark.sql import types as T

from tracelens import schemas

TRACE_TABLES = ["machine_events", "machine_attributes", "job_events", "task_events", "task_usage",
                "task_constraints", "shard_lines"]


def parse_value(text: str, dtype: T.DataType):
    if text == "":
        return None
    if isinstance(dtype, T.BooleanType):
        return text == "1"
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return int(text)
    if isinstance(dtype, T.DoubleType):
        return float(text)
    return text


def table_from_csv(spark, table: str, text: str):
    """A typed DataFrame from headerless CSV text in the table's column order."""
    cols = schemas.COLUMNS[table]
    rows = []
    for line in text.strip().splitlines():
        fields = line.split(",")
        assert len(fields) == len(cols), line
        rows.append(tuple(parse_value(f, t) for f, (_, t, _) in zip(fields, cols)))
    return spark.createDataFrame(rows, schemas.schema(table))


def duck_rows(folder: str, sql: str, views: dict | None = None):
    con = duckdb.connect()
    for t in TRACE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    for name, pdf in (views or {}).items():
        con.register(name, pdf)
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual, expected):
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(a) == len(b), f"{len(a)} rows != {len(b)} rows"
    for x, y in zip(a, b):
        assert len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y)), f"{x} != {y}"
