"""Whether the trace tables belong together: rows that refer to jobs, tasks, machines or placements that are missing.

The different keys of a table are checked before its rows are: only keys without a counterpart, usually few, are
joined back, and then all checks of a table are made in one pass over its rows.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.schemas import SCHEDULE
from tracelens.session import fresh_work_dir
from tracelens.tables import read_table

TASK = ["job_id", "task_index"]


class Check(NamedTuple):
    """Rows of ``table`` fail if their ``keys`` are not in ``other``; where a key may be missing, NULL passes."""

    table: str
    keys: list[str]
    other: str
    placed: bool = False
    may_be_null: bool = False


CHECKS = {
    "event_job": Check("task_events", ["job_id"], "job_events"),
    "event_machine": Check("task_events", ["machine_id"], "machine_events", may_be_null=True),
    "usage_task": Check("task_usage", TASK, "task_events"),
    "usage_placement": Check("task_usage", [*TASK, "machine_id"], "task_events", placed=True),
    "usage_machine": Check("task_usage", ["machine_id"], "machine_events"),
    "constraint_task": Check("task_constraints", TASK, "task_events"),
    "attribute_machine": Check("machine_attributes", ["machine_id"], "machine_events"),
}
#: The check that a row passes or fails by itself, and its table.
INTERVAL_CHECK, INTERVAL_TABLE = "usage_interval", "task_usage"


def failing_keys(tables: dict[str, DataFrame], check: Check) -> DataFrame:
    """The different keys of the checked table that the other table lacks."""
    other = tables[check.other]
    if check.placed:
        other = other.where(F.col("event_type") == SCHEDULE)
    keys = tables[check.table].select(*check.keys).distinct()
    if check.may_be_null:
        keys = keys.dropna()
    return keys.join(other.select(*check.keys).distinct(), check.keys, "left_anti")


def judged_rows(tables: dict[str, DataFrame], table: str) -> DataFrame:
    """(``table_name``, ``failed``, ``row``, ``n``): how many rows of a table passed everything, and each row that didn't.

    ``failed`` names the checks, and ``row`` is the failing row as JSON (NULL for those that passed).
    """
    rows = tables[table].select(F.struct("*").alias("row"))
    failed = []
    if table == INTERVAL_TABLE:
        failed.append(F.when(F.col("row.end_time") < F.col("row.start_time"), INTERVAL_CHECK))
    for name, check in CHECKS.items():
        if check.table == table:
            lacking = failing_keys(tables, check).select(*[F.col(key).alias(f"{name}_{key}") for key in check.keys],
                                                         F.lit(name).alias(name))
            same = [F.col(f"row.{key}").eqNullSafe(F.col(f"{name}_{key}")) for key in check.keys]
            rows = rows.join(lacking, same, "left")
            failed.append(F.col(name))
    return (rows.select(F.array_compact(F.array(*failed)).alias("failed"), "row")
            .withColumn("row", F.when(F.size("failed") > 0, F.to_json("row")))
            .groupBy("failed", "row").agg(F.count("*").alias("n")).select(F.lit(table).alias("table_name"), "failed", "row", "n"))


def audit(judged: DataFrame) -> DataFrame:
    """One row per check (``check_name``, ``rows_checked``, ``violations``), also where a table is empty."""
    tables = {name: check.table for name, check in CHECKS.items()} | {INTERVAL_CHECK: INTERVAL_TABLE}
    totals = judged.agg(*[F.sum(F.when(F.col("table_name") == table, F.col("n"))).alias(f"{name}_rows") for name, table in tables.items()],
                        *[F.sum(F.when(F.array_contains("failed", name), F.col("n"))).alias(name) for name in tables])
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.coalesce(f"{name}_rows", F.lit(0)).alias("rows_checked"),
                 F.coalesce(name, F.lit(0)).alias("violations")) for name in tables])))


def quarantine(judged: DataFrame) -> DataFrame:
    """The failing rows: ``check_name``, ``table_name``, ``row`` (JSON) and ``n``, how often the table has it."""
    return judged.select(F.explode("failed").alias("check_name"), "table_name", "row", "n")


def write_integrity_audit(spark: SparkSession, path: str, tables: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Check all tables, store what was found below ``path``, and return the audit and the quarantined rows."""
    for table in sorted({check.table for check in CHECKS.values()}):
        judged_rows(tables, table).write.parquet(f"{path}/judged/{table}")
    judged = spark.read.parquet(*[f"{path}/judged/{table}" for table in sorted({check.table for check in CHECKS.values()})])
    quarantine(judged).write.parquet(f"{path}/quarantine")
    return audit(judged), spark.read.parquet(f"{path}/quarantine")


TRACE_INTEGRITY_AUDIT_SQL = """
SELECT 'event_job' AS check_name, count(*) AS rows_checked,
       count(*) FILTER (WHERE job_id NOT IN (SELECT job_id FROM job_events)) AS violations FROM task_events
UNION ALL SELECT 'event_machine', count(*),
       count(*) FILTER (WHERE machine_id IS NOT NULL AND machine_id NOT IN (SELECT machine_id FROM machine_events))
FROM task_events
UNION ALL SELECT 'usage_task', count(*),
       count(*) FILTER (WHERE (job_id, task_index) NOT IN (SELECT (job_id, task_index) FROM task_events))
FROM task_usage
UNION ALL SELECT 'usage_placement', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM task_events e WHERE e.event_type = 1 AND e.job_id = u.job_id
                                          AND e.task_index = u.task_index AND e.machine_id = u.machine_id))
FROM task_usage u
UNION ALL SELECT 'usage_machine', count(*),
       count(*) FILTER (WHERE machine_id NOT IN (SELECT machine_id FROM machine_events)) FROM task_usage
UNION ALL SELECT 'usage_interval', count(*), count(*) FILTER (WHERE end_time < start_time) FROM task_usage
UNION ALL SELECT 'constraint_task', count(*),
       count(*) FILTER (WHERE (job_id, task_index) NOT IN (SELECT (job_id, task_index) FROM task_events))
FROM task_constraints
UNION ALL SELECT 'attribute_machine', count(*),
       count(*) FILTER (WHERE machine_id NOT IN (SELECT machine_id FROM machine_events)) FROM machine_attributes
"""


def trace_integrity_audit_job(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Count the rows that refer to something missing, and write them to quarantine below ``path``.

    Reads the trace tables in ``folder``.
    """
    names = {name for check in CHECKS.values() for name in (check.table, check.other)}
    tables = {name: read_table(spark, folder, name) for name in names}
    return write_integrity_audit(spark, path or fresh_work_dir(spark, "integrity_audit"), tables)[0]
