"""Readers for the trace's headerless, gzip-compressed CSV shards.

Shards are laid out as ``<root>/<table>/part-NNNNN-of-MMMMM.csv.gz`` (or
``<root>/<table>-part-...``). Reading with the declared schema needs no inference
pass; flags stored as 0/1 are read as integers and cast, since a boolean CSV
schema reads them as NULL. Selecting shards builds the file glob, so only the
chosen files are opened. Gzip files cannot be split: parallelism comes from the
number of shards.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracelens import schemas
from tracelens.sources.paths import is_missing_path


def _read_schema(table: str) -> T.StructType:
    return T.StructType([
        T.StructField(n, T.IntegerType() if isinstance(t, T.BooleanType) else t, True)
        for n, t, _ in schemas.COLUMNS[table]
    ])


def shard_paths(root: str, table: str, shards: Iterable[int] | None = None) -> list[str]:
    """Glob patterns for all shards of a table, or only the given shard numbers, in both layouts."""
    root = root.rstrip("/")
    if shards is None:
        return [f"{root}/{table}/part-*", f"{root}/{table}-part-*"]
    pats = []
    for s in sorted(set(shards)):
        pats += [f"{root}/{table}/part-{s:05d}-*", f"{root}/{table}-part-{s:05d}-*"]
    return pats


def scan_shards(spark: SparkSession, root: str, table: str, shards: Iterable[int] | None = None) -> DataFrame:
    """Typed rows of a table's CSV shards (all shards, or the chosen shard numbers).

    Each glob is resolved by the reader; a layout or chosen shard with no file adds nothing. A table
    without any shard is an error unless shards were chosen.
    """
    reader = spark.read.schema(_read_schema(table)).option("header", False).option("mode", "PERMISSIVE")
    found, missing = [], None
    for pattern in shard_paths(root, table, shards):
        try:
            found.append(reader.csv(pattern))
        except AnalysisException as error:
            if not is_missing_path(error):
                raise
            missing = error
    if not found and shards is None:
        raise missing
    if not found:
        df = spark.createDataFrame([], _read_schema(table))
    else:
        df = found[0]
        for other in found[1:]:
            df = df.unionByName(other)
    return df.select(*[
        F.col(n).cast("boolean").alias(n) if isinstance(t, T.BooleanType) else F.col(n)
        for n, t, _ in schemas.COLUMNS[table]
    ])


def name_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Name positional columns (``_c0``, ``_c1``, ...); a wrong count raises."""
    if len(df.columns) != len(names):
        raise ValueError(f"{len(df.columns)} columns, {len(names)} names")
    return df.toDF(*names)


def scan_csv_inferred(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """Headerless CSV with inferred types and columns named by position (an extra pass over the data)."""
    return name_columns(spark.read.csv(path, header=False, inferSchema=True), names)


def write_shards(df: DataFrame, root: str, table: str, shards: int) -> None:
    """Write rows as ``shards`` headerless gzip CSV files under ``<root>/<table>/``, flags as 0/1."""
    out = df.select(*[
        F.col(n).cast("int").alias(n) if isinstance(t, T.BooleanType) else F.col(n)
        for n, t, _ in schemas.COLUMNS[table]
    ])
    (out.repartition(shards).write.mode("overwrite").option("header", False)
     .option("compression", "gzip").option("emptyValue", "").csv(f"{root.rstrip('/')}/{table}"))
