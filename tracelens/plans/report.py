"""The combined report: the nine core analyses over one set of trace tables, each stored.

Each result table is written once to ``<out>/<analysis>``; the returned summary
lists every stored table with its row count, read back from the stored copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.plans import capacity, peaks, placement, usage, workload
from tracelens.session import fresh_work_dir
from tracelens.tables import TraceTables


def analyses(t: TraceTables) -> dict[str, DataFrame]:
    """The nine analyses (the class analysis has a job and a task table)."""
    return {
        "cpu_distribution": capacity.cpu_distribution(t.machine_events),
        "lost_capacity": capacity.lost_capacity(t.machine_events),
        "jobs_by_class": workload.jobs_by_class(t.job_events),
        "tasks_by_class": workload.tasks_by_class(t.task_events),
        "eviction_rate": workload.eviction_rate(t.task_events),
        "job_machine_spread": placement.job_machine_spread(t.task_events),
        "single_machine_jobs": placement.single_machine_jobs(t.task_events),
        "request_usage_correlation": usage.request_usage_correlation(t.task_events, t.task_usage),
        "resource_peaks": peaks.resource_peaks(t.task_usage),
        "peak_evictions": peaks.peak_evictions(t.task_events, t.task_usage),
        "completion_time_by_priority": usage.completion_time_by_priority(t.task_events, t.task_usage),
        "failure_rate": workload.failure_rate(t.task_events),
    }


def trace_report(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Store every analysis result under ``out`` and return (analysis, path, rows) per table."""
    parts = []
    for name, df in analyses(TraceTables(spark, folder)).items():
        path = f"{out}/{name}"
        df.write.mode("overwrite").parquet(path)
        parts.append(spark.read.parquet(path).agg(
            F.lit(name).alias("analysis"), F.lit(path).alias("path"), F.count(F.lit(1)).alias("rows")))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def trace_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run and store the nine core analyses; one summary row per stored table."""
    return trace_report(spark, folder, fresh_work_dir(spark, "trace_report"))
