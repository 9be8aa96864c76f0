"""Storing result tables as Parquet and CSV folders and checking the stored copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.plans.workload import eviction_rate
from tracelens.session import fresh_work_dir
from tracelens.sources.sinks import write_result
from tracelens.tables import read_table


def export_result(df: DataFrame, parquet_path: str, csv_path: str, tolerance: float = 1e-9) -> DataFrame:
    """Overwrite a Parquet folder and a CSV folder (with header) with ``df``; return the Parquet copy.

    The result is worked out once. The CSV copy is written from the Parquet copy and compared with it
    by an anti join in each direction (doubles within ``tolerance``); a mismatch raises.
    """
    stored = write_result(df, parquet_path, "parquet")
    if stored.dtypes != df.dtypes:
        raise ValueError(f"stored columns {stored.dtypes} != {df.dtypes}")
    _same(stored, write_result(stored, csv_path, "csv"), tolerance)
    return stored


def _same(a: DataFrame, b: DataFrame, tol: float) -> None:
    if a.dtypes != b.dtypes:
        raise ValueError(f"stored columns {b.dtypes} != {a.dtypes}")
    doubles = {f.name for f in a.schema.fields if f.dataType.typeName() == "double"}
    ka = a.select(*[F.col(c).alias(f"a_{c}") for c in a.columns]).withColumn("_n", F.lit(1))
    kb = b.select(*[F.col(c).alias(f"b_{c}") for c in b.columns]).withColumn("_n", F.lit(1))

    def eq(c):
        x, y = F.col(f"a_{c}"), F.col(f"b_{c}")
        if c in doubles and tol > 0:
            return (x.isNull() & y.isNull()) | (F.abs(x - y) <= F.lit(tol) * F.greatest(F.lit(1.0), F.abs(x)))
        return x.eqNullSafe(y)

    cond = [eq(c) for c in a.columns]
    missing = ka.join(kb, cond, "left_anti").count() + kb.join(ka, cond, "left_anti").count()
    if missing or a.count() != b.count():
        raise ValueError("stored copy differs from the result")


def export_results_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Export the eviction-rate table to Parquet and CSV folders and return the Parquet copy."""
    out = out or fresh_work_dir(spark, "export")
    return export_result(eviction_rate(read_table(spark, folder, "task_events")), f"{out}/parquet", f"{out}/csv")
