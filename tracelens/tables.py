"""Loading trace tables stored as Parquet in one folder (``<folder>/<table>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracelens import schemas


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one trace table with its declared schema (no inference pass)."""
    path = f"{folder.rstrip('/')}/{table}.parquet"
    if table in schemas.COLUMNS:
        return spark.read.schema(schemas.schema(table)).parquet(path)
    return spark.read.parquet(path)


class TraceTables:
    """Lazy accessors for the trace tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, table: str) -> DataFrame:
        if table in schemas.COLUMNS or table == "shard_lines":
            return read_table(self.spark, self.folder, table)
        raise AttributeError(table)
