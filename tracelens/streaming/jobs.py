"""Streaming jobs: deduplication, hourly eviction counts, machine load windows, job status, bursts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tracelens.functions import hour_window, usage_window
from tracelens.schemas import EVICT, TIME_AFTER_TRACE
from tracelens.sources.state_table import KeyedStateTable


AVAILABLE_NOW = {"availableNow": True}
#: For state that holds every row seen: it is kept on the executors' disks, with a bounded share of memory. Its rows are
#: not counted, as that would look up every new row once more; the stream's progress reports leave their total out.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _start_with_state_on_disk(spark: SparkSession, writer):
    """Start a stream with the settings of STATE_STORE; those of the session stay as they were."""
    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    try:
        for name, value in STATE_STORE.items():
            spark.conf.set(name, value)
        return writer.start()
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _run(writer, checkpoint: str, trigger: dict | None = None, start=DataStreamWriter.start):
    """Start a stream with ``trigger`` (default: process what is there, then stop).

    With the default the call returns once the available input is processed;
    with a continuing trigger (for example ``{"processingTime": "1 minute"}``)
    it returns the running query, which ``spark.streams`` also lists.
    """
    trigger = trigger or AVAILABLE_NOW
    q = start(writer.option("checkpointLocation", checkpoint).trigger(**trigger))
    if trigger == AVAILABLE_NOW:
        q.awaitTermination()
    return q


def _upserting(table: KeyedStateTable):
    def each(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, batch_id)

    return each


def dedup_task_events(events: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> DataFrame:
    """Each distinct task event row once, however late its repeats arrive.

    ``dropDuplicates`` over all columns keeps every seen row in the state store
    (no watermark, so nothing is forgotten); the file sink commits each batch
    exactly once.
    """
    _run(events.dropDuplicates().writeStream.format("parquet").option("path", out).outputMode("append"),
         checkpoint, trigger, partial(_start_with_state_on_disk, events.sparkSession))
    return events.sparkSession.read.schema(events.schema).parquet(out)


def _updates_into(agg: DataFrame, keys: list[str], table_path: str, checkpoint: str,
                  trigger: dict | None) -> DataFrame:
    table = KeyedStateTable(agg.sparkSession, table_path, keys)
    _run(agg.writeStream.outputMode("update").foreachBatch(_upserting(table)), checkpoint, trigger)
    out = table.read()
    return out if out is not None else agg.sparkSession.createDataFrame([], agg.schema)


def eviction_counts_hourly(events: DataFrame, table_path: str, checkpoint: str,
                           trigger: dict | None = None) -> DataFrame:
    """EVICT rows per (trace hour, scheduling class), NULL class included; the end sentinel left out."""
    ev = events.where((F.col("event_type") == EVICT) & (F.col("time") != TIME_AFTER_TRACE))
    agg = ev.groupBy(hour_window("time").alias("window_start"), "scheduling_class").agg(
        F.count(F.lit(1)).alias("evictions"))
    return _updates_into(agg, ["window_start", "scheduling_class"], table_path, checkpoint, trigger)


def machine_load_windows(usage: DataFrame, table_path: str, checkpoint: str,
                         trigger: dict | None = None) -> DataFrame:
    """Summed task CPU and memory per machine and 5-minute window, as the batch analysis."""
    agg = usage.groupBy("machine_id", usage_window("start_time").alias("window_start")).agg(
        F.count(F.lit(1)).alias("usage_rows"),
        F.sum("cpu_rate").alias("cpu_rate_sum"),
        F.sum("canonical_memory_usage").alias("memory_sum"),
    )
    return _updates_into(agg, ["machine_id", "window_start"], table_path, checkpoint, trigger)


def job_status(job_events: DataFrame, table_path: str, checkpoint: str,
               trigger: dict | None = None) -> DataFrame:
    """Each job's latest event (time, then largest type), row count, and user and class at it."""
    agg = job_events.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.max(F.struct("time", "event_type", "user")).alias("u"),
        F.max(F.struct("time", "event_type", "scheduling_class")).alias("c"),
    ).select(
        "job_id", F.col("u.time").alias("last_time"), F.col("u.event_type").alias("last_event_type"),
        "events", F.col("u.user").alias("user"), F.col("c.scheduling_class").alias("scheduling_class"),
    )
    return _updates_into(agg, ["job_id"], table_path, checkpoint, trigger)


def eviction_bursts(events: DataFrame, table_path: str, checkpoint: str, threshold: int = 3,
                    trigger: dict | None = None) -> DataFrame:
    """Machine-hours with at least ``threshold`` EVICT rows, with their distinct evicted tasks.

    The stream keeps per-(machine, hour, task) eviction counts; each batch
    upserts them into a state table and re-derives only the machine-hours it
    touched, upserting those that reach the threshold into the flagged table.
    Counts only grow, so a flagged window never has to be withdrawn.
    """
    spark = events.sparkSession
    ev = events.where((F.col("event_type") == EVICT) & F.col("machine_id").isNotNull()
                      & (F.col("time") != TIME_AFTER_TRACE))
    keys = ["machine_id", "window_start"]
    per_task = ev.groupBy("machine_id", hour_window("time").alias("window_start"), "job_id", "task_index").agg(
        F.count(F.lit(1)).alias("rows"))
    tasks = KeyedStateTable(spark, f"{table_path}/task_hours", [*keys, "job_id", "task_index"])
    flagged = KeyedStateTable(spark, f"{table_path}/flagged", keys)

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # read twice; otherwise the stream's aggregation would run again
        try:
            state = tasks.upsert(batch, batch_id)
            touched = batch.select(*keys).distinct()
            sums = state.join(touched, keys, "left_semi").groupBy(*keys).agg(
                F.sum("rows").alias("evictions"), F.count(F.lit(1)).alias("evicted_tasks"))
            flagged.upsert(sums.where(F.col("evictions") >= threshold), batch_id)
        finally:
            batch.unpersist()

    _run(per_task.writeStream.outputMode("update").foreachBatch(each), checkpoint, trigger)
    out = flagged.read()
    if out is None:
        return spark.createDataFrame(
            [], "machine_id bigint, window_start bigint, evictions bigint, evicted_tasks bigint")
    return out
