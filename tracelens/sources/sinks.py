"""Result sinks: store a result table and hand back what was stored."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_result(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Overwrite ``path`` with ``df`` (Parquet, or CSV with a header) and read it back.

    The returned DataFrame reads the stored files, so later actions do not
    recompute the analysis.
    """
    spark = df.sparkSession
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).csv(path)
        return spark.read.schema(df.schema).option("header", True).csv(path)
    writer.format(fmt).save(path)
    return spark.read.format(fmt).load(path)
