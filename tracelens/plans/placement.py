"""Task placement: how many machines a job's task events name.

``unique_machines`` is a HyperLogLog++ estimate (relative standard deviation
0.05) in the default form and an exact distinct
count in the ``*_exact`` form. A job whose rows name no machine has 0 and can
never be a single-machine job; a one-task job can.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.functions import percentage
from tracelens.tables import read_table


def job_machine_spread(task_events: DataFrame, exact: bool = False) -> DataFrame:
    """Per job: event rows and the (estimated or exact) distinct non-NULL machines."""
    if exact:
        per_machine = task_events.groupBy("job_id", "machine_id").agg(F.count(F.lit(1)).alias("rows"))
        return per_machine.groupBy("job_id").agg(
            F.sum("rows").alias("total_tasks"),
            F.count("machine_id").alias("unique_machines"),
        )
    return task_events.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("total_tasks"),
        F.approx_count_distinct("machine_id", 0.05).alias("unique_machines"),
    )


JOB_MACHINE_SPREAD_EXACT_SQL = """
SELECT job_id, count(*) AS total_tasks, count(DISTINCT machine_id) AS unique_machines
FROM task_events GROUP BY job_id
"""


def single_machine_jobs(task_events: DataFrame, exact: bool = False) -> DataFrame:
    """One row: jobs on exactly one machine, all jobs, and the percentage."""
    per = job_machine_spread(task_events, exact).agg(
        F.count_if(F.col("unique_machines") == 1).alias("same_machine_jobs"),
        F.count(F.lit(1)).alias("total_jobs"),
    )
    return per.withColumn("same_machine_percentage", percentage("same_machine_jobs", "total_jobs"))


SINGLE_MACHINE_JOBS_EXACT_SQL = """
WITH j AS (SELECT job_id, count(DISTINCT machine_id) AS m FROM task_events GROUP BY job_id)
SELECT count(*) FILTER (WHERE m = 1) AS same_machine_jobs, count(*) AS total_jobs,
       CASE WHEN count(*) > 0 THEN 100 * (count(*) FILTER (WHERE m = 1)) / count(*) END
         AS same_machine_percentage
FROM j
"""


def job_machine_spread_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per job: event rows and the (estimated or exact) distinct non-NULL machines.

    Reads the trace tables in ``folder``.
    """
    return job_machine_spread(read_table(spark, folder, "task_events"))


def job_machine_spread_exact_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per job: event rows and the exact count of distinct machines named."""
    return job_machine_spread(read_table(spark, folder, "task_events"), exact=True)


def single_machine_jobs_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row: jobs on exactly one machine, all jobs, and the percentage, over the trace tables in ``folder``."""
    return single_machine_jobs(read_table(spark, folder, "task_events"))


def single_machine_jobs_exact_job(spark: SparkSession, folder: str) -> DataFrame:
    """Jobs whose events name exactly one distinct machine, counted exactly."""
    return single_machine_jobs(read_table(spark, folder, "task_events"), exact=True)
