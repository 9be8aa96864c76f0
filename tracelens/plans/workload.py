"""Workload mix, eviction and failure rates, and per-entity counts from the job and task logs.

The class analyses count **event rows**, not jobs or tasks; the ``*_distinct``
variants give the per-entity reading. Eviction
rate counts distinct evicted tasks over all event rows of a class, failure
rate counts FAIL rows; for the NULL class both numerators are 0.

Per-task distinct counts are computed in two aggregation levels: first per
(group, job_id, task_index), then per group. The first level spreads a job with
many tasks across the cluster and is reduced map-side, the second is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelens.functions import format_percent, percentage
from tracelens.operators.topk import top_k
from tracelens.schemas import EVICT, FAIL, LOST, SCHEDULE, SUBMIT, TIME_AFTER_TRACE
from tracelens.tables import read_table

TASK = ["job_id", "task_index"]


def jobs_by_class(job_events: DataFrame) -> DataFrame:
    """Job event rows per scheduling class."""
    return job_events.groupBy("scheduling_class").count()


JOBS_BY_CLASS_SQL = "SELECT scheduling_class, count(*) AS count FROM job_events GROUP BY scheduling_class"


def tasks_by_class(task_events: DataFrame) -> DataFrame:
    """Task event rows per scheduling class."""
    return task_events.groupBy("scheduling_class").count()


TASKS_BY_CLASS_SQL = "SELECT scheduling_class, count(*) AS count FROM task_events GROUP BY scheduling_class"


def _class_task_level(task_events: DataFrame) -> DataFrame:
    """Per (class, task): rows, FAIL rows, and whether an EVICT row exists (NULL class never)."""
    has_class = F.col("scheduling_class").isNotNull()
    return task_events.groupBy("scheduling_class", *TASK).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((F.col("event_type") == FAIL) & has_class).alias("fails"),
        F.max(((F.col("event_type") == EVICT) & has_class).cast("int")).alias("evicted"),
    )


def class_rates(task_events: DataFrame) -> DataFrame:
    """Per class: event rows, distinct evicted tasks, FAIL rows and both rates."""
    per = _class_task_level(task_events).groupBy("scheduling_class").agg(
        F.sum("rows").alias("total_tasks"),
        F.count_if(F.col("evicted") == 1).alias("evicted_tasks"),
        F.sum("fails").alias("failed_tasks"),
    )
    return per.select(
        "scheduling_class",
        "total_tasks",
        "evicted_tasks",
        percentage("evicted_tasks", "total_tasks").alias("eviction_rate"),
        "failed_tasks",
        percentage("failed_tasks", "total_tasks").alias("failure_rate"),
    )


def eviction_rate(task_events: DataFrame) -> DataFrame:
    """Distinct evicted tasks as a percentage of all event rows, per class."""
    return class_rates(task_events).select(
        "scheduling_class", "total_tasks", "evicted_tasks", "eviction_rate"
    ).orderBy(F.col("scheduling_class").asc_nulls_first())


EVICTION_RATE_SQL = """
WITH totals AS (SELECT scheduling_class, count(*) AS total_tasks FROM task_events GROUP BY scheduling_class),
evicted AS (
  SELECT scheduling_class, count(*) AS evicted_tasks
  FROM (SELECT DISTINCT scheduling_class, job_id, task_index FROM task_events WHERE event_type = 2)
  GROUP BY scheduling_class
)
SELECT t.scheduling_class, t.total_tasks, coalesce(e.evicted_tasks, 0) AS evicted_tasks,
       100 * coalesce(e.evicted_tasks, 0) / t.total_tasks AS eviction_rate
FROM totals t LEFT JOIN evicted e ON t.scheduling_class = e.scheduling_class
ORDER BY t.scheduling_class NULLS FIRST
"""


def failure_rate(task_events: DataFrame) -> DataFrame:
    """FAIL rows as a percentage of all event rows, per class."""
    has_class = F.col("scheduling_class").isNotNull()
    per = task_events.groupBy("scheduling_class").agg(
        F.count(F.lit(1)).alias("total_tasks"),
        F.count_if((F.col("event_type") == FAIL) & has_class).alias("failed_tasks"),
    )
    return per.select(
        "scheduling_class",
        "total_tasks",
        "failed_tasks",
        percentage("failed_tasks", "total_tasks").alias("failure_rate"),
    ).orderBy(F.col("scheduling_class").asc_nulls_first())


FAILURE_RATE_SQL = """
WITH totals AS (SELECT scheduling_class, count(*) AS total_tasks FROM task_events GROUP BY scheduling_class),
failed AS (SELECT scheduling_class, count(*) AS failed_tasks FROM task_events WHERE event_type = 3
           GROUP BY scheduling_class)
SELECT t.scheduling_class, t.total_tasks, coalesce(f.failed_tasks, 0) AS failed_tasks,
       100 * coalesce(f.failed_tasks, 0) / t.total_tasks AS failure_rate
FROM totals t LEFT JOIN failed f ON t.scheduling_class = f.scheduling_class
ORDER BY t.scheduling_class NULLS FIRST
"""


def class_rate_report(task_events: DataFrame) -> DataFrame:
    """One row per class with both counts, both rates and their percent labels."""
    r = class_rates(task_events)
    return r.select(
        "scheduling_class", "total_tasks", "evicted_tasks", "eviction_rate",
        "failed_tasks", "failure_rate",
        format_percent("eviction_rate").alias("eviction_text"),
        format_percent("failure_rate").alias("failure_text"),
    ).orderBy(F.col("scheduling_class").asc_nulls_first())


CLASS_RATE_REPORT_SQL = """
WITH e AS (""" + EVICTION_RATE_SQL.replace("ORDER BY t.scheduling_class NULLS FIRST", "") + """),
f AS (""" + FAILURE_RATE_SQL.replace("ORDER BY t.scheduling_class NULLS FIRST", "") + """)
SELECT e.scheduling_class, e.total_tasks, e.evicted_tasks, e.eviction_rate, f.failed_tasks, f.failure_rate,
       printf('%.2f%%', round(e.eviction_rate, 2)) AS eviction_text,
       printf('%.2f%%', round(f.failure_rate, 2)) AS failure_text
FROM e JOIN f ON e.scheduling_class IS NOT DISTINCT FROM f.scheduling_class
"""

EVICTION_RATE_LABELS_SQL = """
SELECT scheduling_class, eviction_rate, printf('%.2f%%', round(eviction_rate, 2)) AS label
FROM (""" + EVICTION_RATE_SQL + """)
"""


def jobs_by_class_distinct(job_events: DataFrame) -> DataFrame:
    """Distinct jobs with a row of each class (a job may count under several)."""
    return (
        job_events.select("scheduling_class", "job_id").distinct()
        .groupBy("scheduling_class").agg(F.count(F.lit(1)).alias("jobs"))
    )


JOBS_BY_CLASS_DISTINCT_SQL = """
SELECT scheduling_class, count(DISTINCT job_id) AS jobs FROM job_events GROUP BY scheduling_class
"""


def tasks_by_class_distinct(task_events: DataFrame) -> DataFrame:
    """Distinct tasks and jobs with a row of each class."""
    per_task = task_events.select("scheduling_class", *TASK).distinct()
    return per_task.groupBy("scheduling_class").agg(
        F.count(F.lit(1)).alias("tasks"), F.count_distinct("job_id").alias("jobs")
    )


TASKS_BY_CLASS_DISTINCT_SQL = """
SELECT scheduling_class, count(*) AS tasks, count(DISTINCT job_id) AS jobs
FROM (SELECT DISTINCT scheduling_class, job_id, task_index FROM task_events)
GROUP BY scheduling_class
"""


def event_type_mix_by_class(task_events: DataFrame) -> DataFrame:
    """Rows per (class, event type) with the type's share of its class."""
    counts = task_events.groupBy("scheduling_class", "event_type").agg(F.count(F.lit(1)).alias("events"))
    per_class = Window.partitionBy("scheduling_class")
    return counts.withColumn("share", percentage(F.col("events"), F.sum("events").over(per_class)))


EVENT_TYPE_MIX_BY_CLASS_SQL = """
SELECT scheduling_class, event_type, count(*) AS events,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY scheduling_class) AS share
FROM task_events GROUP BY scheduling_class, event_type
"""


def evictions_by_priority(task_events: DataFrame) -> DataFrame:
    """Per priority: distinct tasks, EVICT rows, distinct evicted tasks and their share."""
    per_task = task_events.groupBy("priority", *TASK).agg(
        F.count_if(F.col("event_type") == EVICT).alias("evicts")
    )
    per = per_task.groupBy("priority").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.sum("evicts").alias("eviction_events"),
        F.count_if(F.col("evicts") > 0).alias("evicted_tasks"),
    )
    return per.withColumn("evicted_share", percentage("evicted_tasks", "tasks"))


EVICTIONS_BY_PRIORITY_SQL = """
WITH t AS (SELECT priority, job_id, task_index, count(*) FILTER (WHERE event_type = 2) AS evicts
           FROM task_events GROUP BY priority, job_id, task_index)
SELECT priority, count(*) AS tasks, CAST(sum(evicts) AS BIGINT) AS eviction_events,
       count(*) FILTER (WHERE evicts > 0) AS evicted_tasks,
       100 * (count(*) FILTER (WHERE evicts > 0)) / count(*) AS evicted_share
FROM t GROUP BY priority
"""


def user_workload_summary(task_events: DataFrame) -> DataFrame:
    """Per user: distinct jobs and tasks, event rows, evictions, failures, requested CPU."""
    per_task = task_events.groupBy("user", *TASK).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("event_type") == EVICT).alias("evicts"),
        F.count_if(F.col("event_type") == FAIL).alias("fails"),
        F.max("cpu_request").alias("cpu"),
    )
    return per_task.groupBy("user").agg(
        F.count_distinct("job_id").alias("jobs"),
        F.count(F.lit(1)).alias("tasks"),
        F.sum("rows").alias("events"),
        F.sum("evicts").alias("evictions"),
        F.sum("fails").alias("failures"),
        F.sum("cpu").alias("cpu_requested"),
    )


USER_WORKLOAD_SUMMARY_SQL = """
WITH t AS (SELECT "user", job_id, task_index, count(*) AS rows,
                  count(*) FILTER (WHERE event_type = 2) AS evicts,
                  count(*) FILTER (WHERE event_type = 3) AS fails, max(cpu_request) AS cpu
           FROM task_events GROUP BY "user", job_id, task_index)
SELECT "user", count(DISTINCT job_id) AS jobs, count(*) AS tasks, CAST(sum(rows) AS BIGINT) AS events,
       CAST(sum(evicts) AS BIGINT) AS evictions, CAST(sum(fails) AS BIGINT) AS failures,
       sum(cpu) AS cpu_requested
FROM t GROUP BY "user"
"""


def tasks_per_job_histogram(task_events: DataFrame) -> DataFrame:
    """How many jobs have each number of distinct tasks."""
    sizes = task_events.select(*TASK).distinct().groupBy("job_id").agg(F.count(F.lit(1)).alias("tasks"))
    return sizes.groupBy("tasks").agg(F.count(F.lit(1)).alias("jobs"))


TASKS_PER_JOB_HISTOGRAM_SQL = """
SELECT tasks, count(*) AS jobs
FROM (SELECT job_id, count(DISTINCT task_index) AS tasks FROM task_events GROUP BY job_id)
GROUP BY tasks
"""


def top_failing_machines(task_events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` machines with most FAIL rows (ties by machine id), with distinct failed tasks."""
    fails = task_events.where((F.col("event_type") == FAIL) & F.col("machine_id").isNotNull())
    per_task = fails.groupBy("machine_id", *TASK).agg(F.count(F.lit(1)).alias("rows"))
    per = per_task.groupBy("machine_id").agg(
        F.sum("rows").alias("failures"), F.count(F.lit(1)).alias("failed_tasks")
    )
    return top_k(per, [F.col("failures").desc(), F.col("machine_id").asc()], k).select(
        "rank", "machine_id", "failures", "failed_tasks"
    )


TOP_FAILING_MACHINES_SQL = """
WITH f AS (SELECT machine_id, count(*) AS failures, count(DISTINCT (job_id, task_index)) AS failed_tasks
           FROM task_events WHERE event_type = 3 AND machine_id IS NOT NULL GROUP BY machine_id)
SELECT CAST(row_number() OVER (ORDER BY failures DESC, machine_id) AS INTEGER) AS rank,
       machine_id, failures, failed_tasks
FROM f ORDER BY rank LIMIT 20
"""


def machine_task_spread(task_events: DataFrame) -> DataFrame:
    """Per machine: SCHEDULE rows, distinct jobs and tasks, EVICT and FAIL rows."""
    placed = task_events.where(F.col("machine_id").isNotNull())
    per_task = placed.groupBy("machine_id", *TASK).agg(
        F.count_if(F.col("event_type") == SCHEDULE).alias("s"),
        F.count_if(F.col("event_type") == EVICT).alias("e"),
        F.count_if(F.col("event_type") == FAIL).alias("f"),
    )
    return per_task.groupBy("machine_id").agg(
        F.sum("s").alias("placements"),
        F.count_distinct("job_id").alias("distinct_jobs"),
        F.count(F.lit(1)).alias("distinct_tasks"),
        F.sum("e").alias("evictions"),
        F.sum("f").alias("failures"),
    )


MACHINE_TASK_SPREAD_SQL = """
SELECT machine_id, count(*) FILTER (WHERE event_type = 1) AS placements,
       count(DISTINCT job_id) AS distinct_jobs, count(DISTINCT (job_id, task_index)) AS distinct_tasks,
       count(*) FILTER (WHERE event_type = 2) AS evictions, count(*) FILTER (WHERE event_type = 3) AS failures
FROM task_events WHERE machine_id IS NOT NULL GROUP BY machine_id
"""

_OUTCOME = {3: "fail", 4: "finish", 5: "kill", 6: "lost"}


def final_job_outcomes(job_events: DataFrame) -> DataFrame:
    """(``job_id``, ``scheduling_class``, ``outcome``); the outcome is the latest terminal event, else 'running'."""
    terminal = F.col("event_type").between(FAIL, LOST)
    per_job = job_events.groupBy("job_id").agg(
        F.max(F.when(terminal, F.struct("time", "event_type"))).alias("last"),
        F.max("scheduling_class").alias("scheduling_class"),
    )
    outcome = F.lit("running")
    for code, name in sorted(_OUTCOME.items(), reverse=True):
        outcome = F.when(F.col("last.event_type") == code, F.lit(name)).otherwise(outcome)
    return per_job.select("job_id", "scheduling_class", outcome.alias("outcome"))


def job_outcomes(job_events: DataFrame) -> DataFrame:
    """Jobs per (class, final outcome)."""
    return final_job_outcomes(job_events).groupBy("scheduling_class", "outcome").agg(F.count(F.lit(1)).alias("jobs"))


JOB_OUTCOMES_SQL = """
WITH t AS (SELECT job_id, max(time) AS lt FROM job_events WHERE event_type BETWEEN 3 AND 6 GROUP BY job_id),
l AS (SELECT j.job_id, max(j.event_type) AS last_type
      FROM job_events j JOIN t ON j.job_id = t.job_id AND j.time = t.lt
      WHERE j.event_type BETWEEN 3 AND 6 GROUP BY j.job_id),
c AS (SELECT job_id, max(scheduling_class) AS scheduling_class FROM job_events GROUP BY job_id)
SELECT c.scheduling_class,
       CASE l.last_type WHEN 3 THEN 'fail' WHEN 4 THEN 'finish' WHEN 5 THEN 'kill' WHEN 6 THEN 'lost'
                        ELSE 'running' END AS outcome,
       count(*) AS jobs
FROM c LEFT JOIN l ON c.job_id = l.job_id GROUP BY 1, 2
"""


def job_durations(job_events: DataFrame) -> DataFrame:
    """(``job_id``, ``scheduling_class``, ``d``): time from earliest SUBMIT to the first terminal row after it.

    Jobs that began or ended outside the trace are left out.
    """
    starts = job_events.groupBy("job_id").agg(
        F.min(F.when(F.col("event_type") == SUBMIT, F.col("time"))).alias("start"),
        F.max("scheduling_class").alias("scheduling_class"),
    ).where(F.col("start").isNotNull())
    terminal = job_events.where(F.col("event_type").between(FAIL, LOST)).select("job_id", "time")
    ends = (
        starts.join(terminal, "job_id")
        .where(F.col("time") >= F.col("start"))
        .groupBy("job_id", "start", "scheduling_class")
        .agg(F.min("time").alias("end"))
    )
    sentinel = (F.col("start") == 0) | (F.col("start") == TIME_AFTER_TRACE) | (F.col("end") == 0) | (
        F.col("end") == TIME_AFTER_TRACE
    )
    return ends.where(~sentinel).select("job_id", "scheduling_class", (F.col("end") - F.col("start")).alias("d"))


def job_duration_by_class(job_events: DataFrame) -> DataFrame:
    """Per class: jobs, mean and max duration."""
    return job_durations(job_events).groupBy("scheduling_class").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.avg("d").alias("mean_duration"),
        F.max("d").alias("max_duration"),
    )


JOB_DURATION_BY_CLASS_SQL = """
WITH s AS (SELECT job_id, min(time) FILTER (WHERE event_type = 0) AS start,
                  max(scheduling_class) AS scheduling_class FROM job_events GROUP BY job_id),
e AS (SELECT s.job_id, s.start, s.scheduling_class, min(j.time) AS "end"
      FROM s JOIN job_events j ON s.job_id = j.job_id
      WHERE j.event_type BETWEEN 3 AND 6 AND j.time >= s.start GROUP BY 1, 2, 3)
SELECT scheduling_class, count(*) AS jobs, avg("end" - start) AS mean_duration,
       max("end" - start) AS max_duration
FROM e WHERE start NOT IN (0, 9223372036854775807) AND "end" NOT IN (0, 9223372036854775807)
GROUP BY scheduling_class
"""


def _events(spark, folder):
    return read_table(spark, folder, "task_events")


def jobs_by_class_job(spark: SparkSession, folder: str) -> DataFrame:
    """Job event rows per scheduling class, over the trace tables in ``folder``."""
    return jobs_by_class(read_table(spark, folder, "job_events"))


def tasks_by_class_job(spark: SparkSession, folder: str) -> DataFrame:
    """Task event rows per scheduling class, over the trace tables in ``folder``."""
    return tasks_by_class(_events(spark, folder))


def eviction_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct evicted tasks as a percentage of all event rows, per class, over the trace tables in ``folder``."""
    return eviction_rate(_events(spark, folder))


def failure_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    """FAIL rows as a percentage of all event rows, per class, over the trace tables in ``folder``."""
    return failure_rate(_events(spark, folder))


def class_rate_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per class with both counts, both rates and their percent labels, over the trace tables in ``folder``."""
    return class_rate_report(_events(spark, folder))


def jobs_by_class_distinct_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct jobs with a row of each class (a job may count under several), over the trace tables in ``folder``."""
    return jobs_by_class_distinct(read_table(spark, folder, "job_events"))


def tasks_by_class_distinct_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct tasks and jobs with a row of each class, over the trace tables in ``folder``."""
    return tasks_by_class_distinct(_events(spark, folder))


def event_type_mix_by_class_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per (class, event type) with the type's share of its class, over the trace tables in ``folder``."""
    return event_type_mix_by_class(_events(spark, folder))


def evictions_by_priority_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per priority: distinct tasks, EVICT rows, distinct evicted tasks and their share.

    Reads the trace tables in ``folder``.
    """
    return evictions_by_priority(_events(spark, folder))


def user_workload_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: distinct jobs and tasks, event rows, evictions, failures, requested CPU.

    Reads the trace tables in ``folder``.
    """
    return user_workload_summary(_events(spark, folder))


def tasks_per_job_histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many jobs have each number of distinct tasks, over the trace tables in ``folder``."""
    return tasks_per_job_histogram(_events(spark, folder))


def top_failing_machines_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ``k`` machines with most FAIL rows (ties by machine id), with distinct failed tasks.

    Reads the trace tables in ``folder``.
    """
    return top_failing_machines(_events(spark, folder))


def machine_task_spread_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per machine: SCHEDULE rows, distinct jobs and tasks, EVICT and FAIL rows, over the trace tables in ``folder``."""
    return machine_task_spread(_events(spark, folder))


def job_outcomes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Jobs per (class, final outcome); the outcome is the latest terminal event, else 'running'.

    Reads the trace tables in ``folder``.
    """
    return job_outcomes(read_table(spark, folder, "job_events"))


def job_duration_by_class_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per class: jobs, mean and max time from earliest SUBMIT to the first terminal row after it.

    Reads the trace tables in ``folder``.
    """
    return job_duration_by_class(read_table(spark, folder, "job_events"))
