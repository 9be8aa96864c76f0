"""Incremental ingest of shard files as they arrive, restartable at any point.

Progress is a commit log of ingested files (``_commits``, one small JSON folder
per batch). A run lists the files present in the input that the log does not
hold, takes them in batches, and for each batch writes the typed rows and the
quarantine rows into folders named by the batch id, then appends the batch's
commit record. Readers take only batches present in the commit log, so a run
stopped between the data write and the commit leaves no visible rows; the
files of that batch are picked up again by the next run under a new batch id.
Processing the same files again adds nothing.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens import schemas
from tracelens.sources import lines as L
from tracelens.sources.paths import is_missing_path

_COMMITS = "file string, batch_id string"


class IncrementalShardIngest:
    def __init__(self, spark: SparkSession, path: str, table: str = "task_events"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.table = table

    def committed(self) -> DataFrame:
        """(file, batch_id) of every committed file."""
        try:
            return self.spark.read.schema(_COMMITS).json(f"{self.path}/_commits")
        except AnalysisException as error:
            if not is_missing_path(error):
                raise
            return self.spark.createDataFrame([], _COMMITS)

    def pending_files(self, shard_lines: DataFrame) -> list[str]:
        """Files of this table present in the input and not yet committed, in name order."""
        files = shard_lines.where(F.col("file").startswith(f"{self.table}/")).select("file").distinct()
        todo = files.join(self.committed().select("file"), "file", "left_anti")
        return sorted(r["file"] for r in todo.collect())

    def write_batch(self, shard_lines: DataFrame, files: list[str], batch_id: str) -> None:
        """Parse and store one batch of files (not yet visible to readers)."""
        chosen = shard_lines.where(F.col("file").isin(*files))
        classified = L.classify(chosen, [self.table])
        typed = L.typed_rows(classified, self.table)
        typed.write.mode("overwrite").parquet(f"{self.path}/rows/batch_id={batch_id}")
        L.quarantine(classified).write.mode("overwrite").parquet(f"{self.path}/quarantine/batch_id={batch_id}")

    def commit(self, files: list[str], batch_id: str) -> None:
        """Make a stored batch visible by appending its files to the commit log."""
        rec = self.spark.createDataFrame([(f, batch_id) for f in files], _COMMITS)
        rec.coalesce(1).write.mode("overwrite").json(f"{self.path}/_commits/batch_id={batch_id}")

    def run(self, shard_lines: DataFrame, files_per_batch: int = 16, max_batches: int | None = None) -> int:
        """Ingest pending files in batches; returns the number of batches committed."""
        pending = self.pending_files(shard_lines)
        done = 0
        for i in range(0, len(pending), files_per_batch):
            if max_batches is not None and done >= max_batches:
                break
            files = pending[i:i + files_per_batch]
            batch_id = uuid.uuid4().hex
            self.write_batch(shard_lines, files, batch_id)
            self.commit(files, batch_id)
            done += 1
        return done

    def _visible(self, kind: str, schema: str) -> DataFrame:
        batches = self.committed().select("batch_id").distinct()
        try:
            rows = self.spark.read.parquet(f"{self.path}/{kind}")
        except AnalysisException as error:
            if not is_missing_path(error):
                raise
            return self.spark.createDataFrame([], schema)
        return rows.join(batches, "batch_id", "left_semi").drop("batch_id")

    def rows(self) -> DataFrame:
        """Typed rows of all committed batches."""
        cols = ", ".join(f"{n} {t.simpleString()}" for n, t, _ in schemas.COLUMNS[self.table])
        return self._visible("rows", f"{cols}, file string, line_no bigint")

    def quarantined(self) -> DataFrame:
        return self._visible("quarantine", "file string, line_no bigint, line string, table_name string, reason string")
