"""Declared schemas and event codes of the cluster trace tables.

Columns keep the trace's own order (CSV shards are headerless, so a field is
known only by its position) and are lower-cased. Times and ids are 64-bit;
booleans are stored as 0/1 in the shards.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Machine event codes.
MACHINE_ADD = 0
MACHINE_REMOVE = 1
MACHINE_UPDATE = 2

# Job and task event codes.
SUBMIT = 0
SCHEDULE = 1
EVICT = 2
FAIL = 3
FINISH = 4
KILL = 5
LOST = 6
UPDATE_PENDING = 7
UPDATE_RUNNING = 8

# Time sentinels: 0 is "before the trace began", the largest long is "after it ended".
TIME_BEFORE_TRACE = 0
TIME_AFTER_TRACE = 9223372036854775807
# Last in-trace time (microseconds).
TRACE_END = 2506200000000

HOUR = 3600000000
FIVE_MINUTES = 300000000
# Usage measurement windows start at 600 s and follow a 5-minute grid.
USAGE_GRID_ORIGIN = 600000000

_L, _I, _D, _S, _B = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.BooleanType()

# (column, type, mandatory) per table, in shard column order.
COLUMNS: dict[str, list[tuple[str, T.DataType, bool]]] = {
    "machine_events": [
        ("time", _L, True), ("machine_id", _L, True), ("event_type", _I, True),
        ("platform_id", _S, False), ("cpus", _D, False), ("memory", _D, False),
    ],
    "machine_attributes": [
        ("time", _L, True), ("machine_id", _L, True), ("attribute_name", _S, True),
        ("attribute_value", _S, False), ("attribute_deleted", _B, True),
    ],
    "job_events": [
        ("time", _L, True), ("missing_info", _I, False), ("job_id", _L, True),
        ("event_type", _I, True), ("user", _S, False), ("scheduling_class", _I, False),
        ("job_name", _S, False), ("logical_job_name", _S, False),
    ],
    "task_events": [
        ("time", _L, True), ("missing_info", _I, False), ("job_id", _L, True),
        ("task_index", _I, True), ("machine_id", _L, False), ("event_type", _I, True),
        ("user", _S, False), ("scheduling_class", _I, False), ("priority", _I, True),
        ("cpu_request", _D, False), ("memory_request", _D, False),
        ("disk_space_request", _D, False), ("different_machines_restriction", _B, False),
    ],
    "task_usage": [
        ("start_time", _L, True), ("end_time", _L, True), ("job_id", _L, True),
        ("task_index", _I, True), ("machine_id", _L, True), ("cpu_rate", _D, False),
        ("canonical_memory_usage", _D, False), ("assigned_memory_usage", _D, False),
        ("unmapped_page_cache", _D, False), ("total_page_cache", _D, False),
        ("maximum_memory_usage", _D, False), ("disk_io_time", _D, False),
        ("local_disk_space_usage", _D, False), ("maximum_cpu_rate", _D, False),
        ("maximum_disk_io_time", _D, False), ("cycles_per_instruction", _D, False),
        ("memory_accesses_per_instruction", _D, False), ("sample_portion", _D, False),
        ("aggregation_type", _B, False), ("sampled_cpu_usage", _D, False),
    ],
    "task_constraints": [
        ("time", _L, True), ("job_id", _L, True), ("task_index", _I, True),
        ("comparison_operator", _I, True), ("attribute_name", _S, True),
        ("attribute_value", _S, False),
    ],
}

TABLES = tuple(COLUMNS)


def schema(table: str) -> T.StructType:
    """The typed schema of a trace table (every field nullable, as readers ignore the flag)."""
    return T.StructType([T.StructField(n, t, True) for n, t, _ in COLUMNS[table]])


def column_names(table: str) -> list[str]:
    return [n for n, _, _ in COLUMNS[table]]
