"""How jobs fare as wholes: the share of their tasks that finish, and what a program's repeated jobs are like."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.functions import percentage
from tracelens.plans.usage import job_usage_summary
from tracelens.plans.workload import job_durations, final_job_outcomes
from tracelens.schemas import FINISH
from tracelens.tables import read_table


def job_task_completion_share(task_events: DataFrame) -> DataFrame:
    """Per job, its tasks and those whose latest event is FINISH, also if others are tied with it."""
    latest = task_events.groupBy("job_id", "task_index").agg(
        F.max(F.struct("time", (F.col("event_type") == FINISH).alias("finished"))).alias("last"))
    per_job = latest.groupBy("job_id").agg(F.count("*").alias("tasks"), F.count_if("last.finished").alias("finished_tasks"))
    return per_job.withColumn("completion_share", percentage(F.col("finished_tasks"), F.col("tasks")))


JOB_TASK_COMPLETION_SHARE_SQL = """
WITH l AS (SELECT job_id, task_index, max(time) AS time FROM task_events GROUP BY ALL),
f AS (SELECT job_id, task_index, bool_or(event_type = 4) AS finished FROM task_events JOIN l USING (job_id, task_index, time)
      GROUP BY ALL)
SELECT job_id, count(*) AS tasks, count(*) FILTER (WHERE finished) AS finished_tasks,
       100 * count(*) FILTER (WHERE finished) / count(*) AS completion_share
FROM f GROUP BY job_id
"""


def recurring_job_profile(job_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Per program (logical job name): its jobs and their users, how many finish, how long they take and the CPU they use."""
    program = job_events.groupBy("job_id").agg(F.max("logical_job_name").alias("logical_job_name"))
    users = (job_events.where("user IS NOT NULL").select("job_id", "user").distinct().join(program, "job_id")
             .groupBy("logical_job_name").agg(F.count_distinct("user").alias("users"))
             .withColumnRenamed("logical_job_name", "program"))
    jobs = (program.join(final_job_outcomes(job_events).select("job_id", "outcome"), "job_id")
            .join(job_durations(job_events).select("job_id", "d"), "job_id", "left")
            .join(job_usage_summary(task_usage).select("job_id", "cpu_seconds"), "job_id", "left"))
    profile = jobs.groupBy("logical_job_name").agg(
        F.count("*").alias("jobs"), F.count_if(F.col("outcome") == "finish").alias("finished_jobs"),
        F.min("d").alias("min_duration"), F.avg("d").alias("mean_duration"), F.max("d").alias("max_duration"),
        F.sum("cpu_seconds").alias("cpu_seconds"))
    return profile.join(users, F.col("logical_job_name").eqNullSafe(F.col("program")), "left").select(
        "logical_job_name", "jobs", F.coalesce("users", F.lit(0)).alias("users"), "finished_jobs", "min_duration",
        "mean_duration", "max_duration", "cpu_seconds")


RECURRING_JOB_PROFILE_SQL = """
WITH p AS (SELECT job_id, max(logical_job_name) AS logical_job_name FROM job_events GROUP BY 1),
u AS (SELECT p.logical_job_name, count(DISTINCT j.user) AS users FROM job_events j JOIN p USING (job_id) GROUP BY 1),
o AS (SELECT job_id, arg_max(event_type, (time, event_type)) FILTER (WHERE event_type BETWEEN 3 AND 6) AS last,
             min(time) FILTER (WHERE event_type = 0) AS start FROM job_events GROUP BY 1),
e AS (SELECT o.job_id, o.start, min(j.time) AS "end" FROM o JOIN job_events j USING (job_id)
      WHERE j.event_type BETWEEN 3 AND 6 AND j.time >= o.start GROUP BY ALL),
d AS (SELECT job_id, "end" - start AS d FROM e
      WHERE start NOT IN (0, 9223372036854775807) AND "end" NOT IN (0, 9223372036854775807)),
c AS (SELECT job_id, sum(cpu_rate * (end_time - start_time) / 1e6) AS cpu_seconds FROM task_usage GROUP BY 1),
g AS (SELECT p.logical_job_name, count(*) AS jobs, count(*) FILTER (WHERE o.last = 4) AS finished_jobs,
             min(d.d) AS min_duration, avg(d.d) AS mean_duration, max(d.d) AS max_duration, sum(c.cpu_seconds) AS cpu_seconds
      FROM p JOIN o USING (job_id) LEFT JOIN d USING (job_id) LEFT JOIN c USING (job_id) GROUP BY 1)
SELECT g.logical_job_name, g.jobs, u.users, g.finished_jobs, g.min_duration, g.mean_duration, g.max_duration, g.cpu_seconds
FROM g JOIN u ON g.logical_job_name IS NOT DISTINCT FROM u.logical_job_name
"""


def job_task_completion_share_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per job, the share of its tasks that finish.

    Reads the trace tables in ``folder``.
    """
    return job_task_completion_share(read_table(spark, folder, "task_events"))


def recurring_job_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per program, what its jobs are like.

    Reads the trace tables in ``folder``.
    """
    return recurring_job_profile(read_table(spark, folder, "job_events"), read_table(spark, folder, "task_usage"))
