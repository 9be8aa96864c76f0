"""A smaller trace that still joins: whole jobs, and the machines they ran on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.session import fresh_work_dir
from tracelens.tables import read_table

#: The share of jobs kept, in percent.
PERCENT = 10
JOB_TABLES = ["job_events", "task_events", "task_usage", "task_constraints"]
MACHINE_TABLES = ["machine_events", "machine_attributes"]


def is_chosen(job_id: Column, percent: int = PERCENT) -> Column:
    """Whether a job is in the sample, by a hash of its id: the same in every table, and in every larger sample."""
    digits = F.substring(F.sha2(job_id.cast("string").cast("binary"), 256), 1, 8)
    return F.conv(digits, 16, 10).cast("long") % 100 < percent


def write_job_sample(spark: SparkSession, path: str, tables: dict[str, DataFrame], percent: int = PERCENT) -> DataFrame:
    """Store the sampled tables as ``path/<table>.parquet``, and return each one's ``total_rows``, ``kept_rows`` and ``kept_ids``.

    All rows of a chosen job are kept, and all rows of the machines that its events or measurements name.
    """
    def stored(name: str) -> DataFrame:
        return spark.read.schema(tables[name].schema).parquet(f"{path}/{name}.parquet")

    for name in JOB_TABLES:
        tables[name].where(is_chosen(F.col("job_id"), percent)).write.parquet(f"{path}/{name}.parquet")
    machines = stored("task_events").select("machine_id").union(stored("task_usage").select("machine_id")).distinct()
    for name in MACHINE_TABLES:
        tables[name].join(machines, "machine_id", "left_semi").select(*tables[name].columns).write.parquet(f"{path}/{name}.parquet")

    def summary(name: str) -> DataFrame:
        key = "job_id" if name in JOB_TABLES else "machine_id"
        kept = stored(name).agg(F.count("*").alias("kept_rows"), F.count_distinct(key).alias("kept_ids"))
        total = tables[name].agg(F.count("*").alias("total_rows"))
        return total.crossJoin(kept).select(F.lit(name).alias("table_name"), "total_rows", "kept_rows", "kept_ids")  # one row each

    return reduce(DataFrame.unionByName, map(summary, [*JOB_TABLES, *MACHINE_TABLES]))


TRACE_JOB_SAMPLE_SQL = """
WITH j AS (SELECT job_id FROM (SELECT job_id FROM job_events UNION SELECT job_id FROM task_events
                               UNION SELECT job_id FROM task_usage UNION SELECT job_id FROM task_constraints)
           WHERE CAST('0x' || left(sha256(CAST(job_id AS VARCHAR)), 8) AS BIGINT) % 100 < 10),
m AS (SELECT machine_id FROM task_events WHERE job_id IN (FROM j) UNION SELECT machine_id FROM task_usage WHERE job_id IN (FROM j)),
k AS (SELECT machine_id FROM m WHERE machine_id IS NOT NULL)
""" + " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS total_rows, count(*) FILTER (WHERE {key} IN (FROM {kept})) AS kept_rows, "
    f"count(DISTINCT {key}) FILTER (WHERE {key} IN (FROM {kept})) AS kept_ids FROM {name}\n"
    for names, key, kept in ((JOB_TABLES, "job_id", "j"), (MACHINE_TABLES, "machine_id", "k")) for name in names)


def trace_job_sample_job(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write a tenth of the jobs in ``folder``, with their machines, as a trace of its own below ``path``."""
    tables = {name: read_table(spark, folder, name) for name in [*JOB_TABLES, *MACHINE_TABLES]}
    return write_job_sample(spark, path or fresh_work_dir(spark, "job_sample"), tables)
