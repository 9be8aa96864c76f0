"""Keyed state tables on plain Parquet, updated by upserts.

A state table is a folder of versions (``v=<n>``) and a commit log (``_log``).
An upsert writes only its own rows as a new delta version and then appends the
log entry; readers fold the latest snapshot and the deltas logged after it
with the table's merge, so a job stopped mid-write leaves the table as it was
and an upsert costs the size of its batch, not of the table. Every
``compact_every`` deltas the folded state is written as a new snapshot, which
bounds what a read has to fold.

Each upsert may carry a batch id: a batch already in the log is skipped, which
makes replays (a stream restarting its last micro-batch) idempotent.

The merge is a function over rows from several versions (with the version in
column ``_v``) returning one row per key; merges of mergeable partial states
(maxima of time-first structs, sums) ignore ``_v``. By default the row of the
latest version replaces older rows of its key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tracelens.sources.paths import is_missing_path

_LOG = "version long, batch_id string, kind string"


def replace_by_version(keys: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Merge keeping, per key, the row of the latest version (NULL keys group together)."""

    def merge(df: DataFrame) -> DataFrame:
        cols = [c for c in df.columns if c not in keys and c != "_v"]
        best = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), "_v").alias("_b"))
        return best.select(*keys, *[F.col(f"_b.{c}").alias(c) for c in cols])

    return merge


class KeyedStateTable:
    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str],
                 merge: Callable[[DataFrame], DataFrame] | None = None, compact_every: int = 8):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.merge = merge or replace_by_version(self.keys)
        self.compact_every = compact_every

    def _log(self) -> list:
        try:
            return self.spark.read.schema(_LOG).json(f"{self.path}/_log").collect()
        except AnalysisException as error:
            if not is_missing_path(error):
                raise
            return []

    def _append_log(self, version: int, batch_id, kind: str) -> Row:
        entry = Row(version=version, batch_id=None if batch_id is None else str(batch_id), kind=kind)
        # made of literals, as createDataFrame would start a Python worker for this one row
        row = self.spark.range(0, 1, numPartitions=1).select(*[F.lit(value).alias(name) for name, value in entry.asDict().items()])
        row.write.mode("overwrite").json(f"{self.path}/_log/n={version}")
        return entry

    def _live(self, log) -> list[int]:
        snaps = [r["version"] for r in log if r["kind"] == "snapshot"]
        base = max(snaps) if snaps else -1
        return sorted(r["version"] for r in log if r["version"] >= base and
                      (r["kind"] == "delta" or r["version"] == base))

    def _fold(self, log) -> DataFrame | None:
        live = self._live(log)
        if not live:
            return None
        # Versions with the same schema are read in one scan. In a union of scans, a filter or semi join on the state's keys
        # would run once for every version.
        alike = {}
        for path in (f"{self.path}/v={v}" for v in live):
            alike.setdefault(self.spark.read.parquet(path).schema, []).append(path)
        version = F.substring_index(F.substring_index("_metadata.file_path", "/v=", -1), "/", 1).cast("int")
        parts = [self.spark.read.schema(schema).parquet(*paths).withColumn("_v", version) for schema, paths in alike.items()]
        return self.merge(reduce(DataFrame.unionByName, parts))

    def read(self) -> DataFrame | None:
        """The current state (latest snapshot folded with later deltas), or None before any upsert."""
        return self._fold(self._log())

    def upsert(self, rows: DataFrame, batch_id=None) -> DataFrame:
        """Record ``rows`` as a new delta (skipped for a logged batch id) and return the current state."""
        log = self._log()
        if batch_id is None or not any(r["batch_id"] == str(batch_id) for r in log):
            nxt = max((r["version"] for r in log), default=-1) + 1
            rows.write.mode("overwrite").parquet(f"{self.path}/v={nxt}")
            log = [*log, self._append_log(nxt, batch_id, "delta")]
            if len(self._live(log)) > self.compact_every:
                log = [*log, self._compact(log)]
        return self._fold(log)

    def _compact(self, log) -> Row:
        nxt = max(r["version"] for r in log) + 1
        self._fold(log).write.mode("overwrite").parquet(f"{self.path}/v={nxt}")
        return self._append_log(nxt, None, "snapshot")
