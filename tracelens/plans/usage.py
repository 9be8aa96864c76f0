"""Requested against measured resources, per-job and per-machine usage summaries.

Usage rows are reduced per task, job or machine before any join with the event
log: a busy task's measurements become one row, so joins stay one-to-one-ish
and a hot job cannot blow a join up. ``completion_time_by_priority`` reports the
mean length of measurement intervals that match a FINISH event (a measure of
the sampling, not a task run time; ``run_time_by_priority`` gives run times).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelens.functions import hour_window, usage_window
from tracelens.operators.correlation import paired_correlations
from tracelens.operators.quantiles import exact_quantiles
from tracelens.operators.topk import top_k
from tracelens.plans.capacity import initial_rows
from tracelens.plans.lifecycle import CLUSTER_CAPACITY_TIMELINE_SQL, LAST_HOUR, cluster_capacity_timeline
from tracelens.schemas import FINISH, HOUR, TIME_AFTER_TRACE
from tracelens.tables import read_table

TASK = ["job_id", "task_index"]


def request_usage_correlation(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Pearson correlations over every (event row, usage row) pair of the same task.

    NULL requests and usages are read as 0. The pairs are never materialized:
    each side is reduced per task (see ``paired_correlations``).
    """
    ev = task_events.select(
        *TASK,
        F.coalesce("cpu_request", F.lit(0.0)).alias("cpu_request"),
        F.coalesce("memory_request", F.lit(0.0)).alias("memory_request"),
    )
    us = task_usage.select(
        *TASK,
        F.coalesce("cpu_rate", F.lit(0.0)).alias("cpu_rate"),
        F.coalesce("canonical_memory_usage", F.lit(0.0)).alias("canonical_memory_usage"),
    )
    return paired_correlations(
        ev, us, TASK,
        [("cpu_request", "cpu_rate", "cpu_correlation"),
         ("memory_request", "canonical_memory_usage", "memory_correlation")],
    )


REQUEST_USAGE_CORRELATION_SQL = """
WITH p AS (
  SELECT coalesce(e.cpu_request, 0) AS x1, coalesce(u.cpu_rate, 0) AS y1,
         coalesce(e.memory_request, 0) AS x2, coalesce(u.canonical_memory_usage, 0) AS y2
  FROM task_events e JOIN task_usage u ON e.job_id = u.job_id AND e.task_index = u.task_index
), c AS (SELECT corr(x1, y1) AS a, corr(x2, y2) AS b, count(*) AS n FROM p)
SELECT CASE WHEN n >= 2 AND NOT isnan(a) THEN a END AS cpu_correlation,
       CASE WHEN n >= 2 AND NOT isnan(b) THEN b END AS memory_correlation
FROM c
"""


def completion_time_by_priority(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Mean usage-interval length over (FINISH row, usage row) pairs on the same task and machine.

    Both sides are reduced per (job, task, machine) first, so each pair group
    contributes ``finishes * sum(lengths)`` over ``finishes * rows``.
    """
    keys = [*TASK, "machine_id"]
    fin = (
        task_events.where((F.col("event_type") == FINISH) & F.col("machine_id").isNotNull())
        .groupBy(*keys, "priority").agg(F.count(F.lit(1)).alias("f"))
    )
    use = task_usage.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("u"),
        F.sum((F.col("end_time") - F.col("start_time")).cast("double")).alias("len"),
    )
    j = fin.join(use, keys)
    return j.groupBy("priority").agg(
        (F.sum(F.col("f") * F.col("len")) / F.sum(F.col("f") * F.col("u"))).alias("avg_completion_time")
    ).orderBy("priority")


COMPLETION_TIME_BY_PRIORITY_SQL = """
SELECT e.priority, avg(u.end_time - u.start_time) AS avg_completion_time
FROM task_events e JOIN task_usage u
  ON e.job_id = u.job_id AND e.task_index = u.task_index AND e.machine_id = u.machine_id
WHERE e.event_type = 4 GROUP BY e.priority ORDER BY e.priority
"""

def _cpu_seconds():
    """CPU rate times interval length, in seconds (NULL rate gives NULL)."""
    return F.col("cpu_rate") * (F.col("end_time") - F.col("start_time")) / F.lit(1000000.0)


def job_usage_summary(task_usage: DataFrame) -> DataFrame:
    """Per job: usage rows, distinct tasks and machines, CPU seconds, mean and peak memory."""
    per = task_usage.groupBy("job_id", "task_index", "machine_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(_cpu_seconds()).alias("cpu"),
        F.sum("canonical_memory_usage").alias("mem_sum"),
        F.count("canonical_memory_usage").alias("mem_n"),
        F.max("maximum_memory_usage").alias("peak"),
    )
    return per.groupBy("job_id").agg(
        F.sum("rows").alias("usage_rows"),
        F.count_distinct("task_index").alias("tasks"),
        F.count_distinct("machine_id").alias("machines"),
        F.sum("cpu").alias("cpu_seconds"),
        F.try_divide(F.sum("mem_sum"), F.sum("mem_n")).alias("mean_memory"),
        F.max("peak").alias("peak_memory"),
    )


JOB_USAGE_SUMMARY_SQL = """
SELECT job_id, count(*) AS usage_rows, count(DISTINCT task_index) AS tasks,
       count(DISTINCT machine_id) AS machines,
       sum(cpu_rate * (end_time - start_time) / 1000000.0) AS cpu_seconds,
       avg(canonical_memory_usage) AS mean_memory, max(maximum_memory_usage) AS peak_memory
FROM task_usage GROUP BY job_id
"""


def _job_users(job_events: DataFrame) -> DataFrame:
    return job_events.groupBy("job_id").agg(F.max("user").alias("user"))


def top_cpu_jobs(task_usage: DataFrame, job_events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` jobs with most CPU seconds (ties by job id), with their owner."""
    per_job = task_usage.groupBy("job_id").agg(F.sum(_cpu_seconds()).alias("cpu_seconds"))
    top = top_k(per_job.where(F.col("cpu_seconds").isNotNull()),
                [F.col("cpu_seconds").desc(), F.col("job_id").asc()], k)
    return (
        top.join(_job_users(job_events), "job_id", "left")
        .select("rank", "job_id", "cpu_seconds", "user")
        .orderBy("rank")
    )


TOP_CPU_JOBS_SQL = """
WITH c AS (SELECT job_id, sum(cpu_rate * (end_time - start_time) / 1000000.0) AS cpu_seconds
           FROM task_usage GROUP BY job_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY cpu_seconds DESC, job_id) AS INTEGER) AS rank, job_id, cpu_seconds
      FROM c WHERE cpu_seconds IS NOT NULL),
u AS (SELECT job_id, max("user") AS "user" FROM job_events GROUP BY job_id)
SELECT r.rank, r.job_id, r.cpu_seconds, u."user" FROM r LEFT JOIN u ON r.job_id = u.job_id
WHERE r.rank <= 10 ORDER BY r.rank
"""


def task_request_vs_usage(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Per task with usage: largest requests against mean and peak measured use."""
    use = task_usage.groupBy(*TASK).agg(
        F.avg("cpu_rate").alias("mean_cpu_rate"),
        F.avg("canonical_memory_usage").alias("mean_memory"),
        F.max("maximum_cpu_rate").alias("max_cpu_rate"),
    )
    req = task_events.groupBy(*TASK).agg(
        F.max("cpu_request").alias("cpu_request"), F.max("memory_request").alias("memory_request")
    )
    j = use.join(req, TASK, "left")
    return j.select(
        *TASK, "cpu_request", "memory_request", "mean_cpu_rate", "mean_memory", "max_cpu_rate",
        F.try_divide(F.col("mean_cpu_rate"), F.col("cpu_request")).alias("cpu_usage_ratio"),
    )


TASK_REQUEST_VS_USAGE_SQL = """
WITH u AS (SELECT job_id, task_index, avg(cpu_rate) AS mean_cpu_rate, avg(canonical_memory_usage) AS mean_memory,
                  max(maximum_cpu_rate) AS max_cpu_rate FROM task_usage GROUP BY 1, 2),
r AS (SELECT job_id, task_index, max(cpu_request) AS cpu_request, max(memory_request) AS memory_request
      FROM task_events GROUP BY 1, 2)
SELECT u.job_id, u.task_index, r.cpu_request, r.memory_request, u.mean_cpu_rate, u.mean_memory, u.max_cpu_rate,
       CASE WHEN r.cpu_request <> 0 THEN u.mean_cpu_rate / r.cpu_request END AS cpu_usage_ratio
FROM u LEFT JOIN r ON u.job_id = r.job_id AND u.task_index = r.task_index
"""


def _usage_per_task(task_usage: DataFrame) -> DataFrame:
    return task_usage.groupBy(*TASK).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("cpu_rate").alias("cpu_sum"), F.count("cpu_rate").alias("cpu_n"),
        F.sum("canonical_memory_usage").alias("mem_sum"), F.count("canonical_memory_usage").alias("mem_n"),
    )


def usage_by_priority(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Mean measured CPU and memory per task priority (a task's largest priority)."""
    prio = task_events.groupBy(*TASK).agg(F.max("priority").alias("priority"))
    j = _usage_per_task(task_usage).join(prio, TASK)
    return j.groupBy("priority").agg(
        F.sum("rows").alias("usage_rows"),
        F.try_divide(F.sum("cpu_sum"), F.sum("cpu_n")).alias("mean_cpu_rate"),
        F.try_divide(F.sum("mem_sum"), F.sum("mem_n")).alias("mean_memory"),
    )


USAGE_BY_PRIORITY_SQL = """
WITH p AS (SELECT job_id, task_index, max(priority) AS priority FROM task_events GROUP BY 1, 2)
SELECT p.priority, count(*) AS usage_rows, avg(u.cpu_rate) AS mean_cpu_rate,
       avg(u.canonical_memory_usage) AS mean_memory
FROM task_usage u JOIN p ON u.job_id = p.job_id AND u.task_index = p.task_index GROUP BY p.priority
"""


def cpi_by_platform(task_usage: DataFrame, machine_events: DataFrame) -> DataFrame:
    """Mean cycles and memory accesses per instruction, per platform of the measured machine."""
    platforms = machine_events.where(F.col("platform_id").isNotNull()).select("machine_id", "platform_id").distinct()
    per_machine = task_usage.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("cycles_per_instruction").alias("cpi_sum"), F.count("cycles_per_instruction").alias("cpi_n"),
        F.sum("memory_accesses_per_instruction").alias("mai_sum"),
        F.count("memory_accesses_per_instruction").alias("mai_n"),
    )
    j = per_machine.join(platforms, "machine_id")
    return j.groupBy("platform_id").agg(
        F.sum("rows").alias("usage_rows"),
        F.try_divide(F.sum("cpi_sum"), F.sum("cpi_n")).alias("mean_cpi"),
        F.try_divide(F.sum("mai_sum"), F.sum("mai_n")).alias("mean_mai"),
    )


CPI_BY_PLATFORM_SQL = """
WITH p AS (SELECT DISTINCT machine_id, platform_id FROM machine_events WHERE platform_id IS NOT NULL)
SELECT p.platform_id, count(*) AS usage_rows, avg(u.cycles_per_instruction) AS mean_cpi,
       avg(u.memory_accesses_per_instruction) AS mean_mai
FROM task_usage u JOIN p ON u.machine_id = p.machine_id GROUP BY p.platform_id
"""


def user_resource_usage(task_usage: DataFrame, job_events: DataFrame) -> DataFrame:
    """Per job owner: jobs with usage, CPU seconds and mean memory."""
    per_job = task_usage.groupBy("job_id").agg(
        F.sum(_cpu_seconds()).alias("cpu"),
        F.sum("canonical_memory_usage").alias("mem_sum"), F.count("canonical_memory_usage").alias("mem_n"),
    )
    j = per_job.join(_job_users(job_events), "job_id", "left")
    return j.groupBy("user").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.sum("cpu").alias("cpu_seconds"),
        F.try_divide(F.sum("mem_sum"), F.sum("mem_n")).alias("mean_memory"),
    )


USER_RESOURCE_USAGE_SQL = """
WITH ju AS (SELECT job_id, max("user") AS "user" FROM job_events GROUP BY job_id)
SELECT ju."user", count(DISTINCT u.job_id) AS jobs,
       sum(u.cpu_rate * (u.end_time - u.start_time) / 1000000.0) AS cpu_seconds,
       avg(u.canonical_memory_usage) AS mean_memory
FROM task_usage u LEFT JOIN ju ON u.job_id = ju.job_id GROUP BY ju."user"
"""

QUANTILE_METRICS = ["cpu_rate", "canonical_memory_usage", "cycles_per_instruction"]
QUANTILE_PROBS = [0.5, 0.9, 0.99]


def usage_quantiles_exact(task_usage: DataFrame) -> DataFrame:
    """Exact 50th, 90th and 99th percentiles (value at position ceil(p*n)) of three metrics."""
    spark = task_usage.sparkSession
    q = exact_quantiles(task_usage, QUANTILE_METRICS, QUANTILE_PROBS)
    counts = task_usage.agg(*[F.count(m).alias(m) for m in QUANTILE_METRICS])
    rows = [(m, float(q[(m, 0.5)]) if q[(m, 0.5)] is not None else None,
             *[float(q[(m, p)]) if q[(m, p)] is not None else None for p in QUANTILE_PROBS[1:]])
            for m in QUANTILE_METRICS]
    found = spark.createDataFrame(rows, "metric string, p50 double, p90 double, p99 double")
    n = counts.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("n")) for m in QUANTILE_METRICS
    ])).alias("s")).select("s.*")
    return n.join(found, "metric").select("metric", "n", "p50", "p90", "p99")


USAGE_QUANTILES_EXACT_SQL = """
WITH v AS (
  SELECT 'cpu_rate' AS metric, cpu_rate AS x FROM task_usage
  UNION ALL SELECT 'canonical_memory_usage', canonical_memory_usage FROM task_usage
  UNION ALL SELECT 'cycles_per_instruction', cycles_per_instruction FROM task_usage
), r AS (
  SELECT metric, x, row_number() OVER (PARTITION BY metric ORDER BY x) AS rn,
         count(*) OVER (PARTITION BY metric) AS n
  FROM v WHERE x IS NOT NULL
), m AS (SELECT DISTINCT metric FROM v)
SELECT m.metric, coalesce(max(r.n), 0) AS n,
       max(r.x) FILTER (WHERE r.rn = ceil(0.5 * r.n)) AS p50,
       max(r.x) FILTER (WHERE r.rn = ceil(0.9 * r.n)) AS p90,
       max(r.x) FILTER (WHERE r.rn = ceil(0.99 * r.n)) AS p99
FROM m LEFT JOIN r ON m.metric = r.metric GROUP BY m.metric
"""


def _stack_metrics(task_usage: DataFrame) -> DataFrame:
    return task_usage.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("x")) for m in QUANTILE_METRICS
    ])).alias("s")).select("s.*")


def usage_quantiles_approx(task_usage: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Estimated 50th, 90th and 99th percentiles (rank error at most n/accuracy)."""
    per = task_usage.agg(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.count(m).alias("n"),
                 F.percentile_approx(F.col(m).cast("double"), QUANTILE_PROBS, accuracy).alias("q"))
        for m in QUANTILE_METRICS]).alias("s")).select(F.explode("s").alias("s")).select("s.*")
    return per.select("metric", "n", *[F.col("q")[i].alias(f"p{int(p * 100)}") for i, p in enumerate(QUANTILE_PROBS)])


def machine_cpu_quantiles_approx(task_usage: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per machine: non-NULL CPU rates and their estimated median and 90th percentile."""
    per = task_usage.groupBy("machine_id").agg(
        F.count("cpu_rate").alias("n"),
        F.percentile_approx("cpu_rate", [0.5, 0.9], accuracy).alias("q"),
    )
    return per.select("machine_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def machine_job_diversity_approx(task_usage: DataFrame) -> DataFrame:
    """Per machine: usage rows and estimated distinct jobs and tasks (never above the rows)."""
    per = task_usage.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("usage_rows"),
        F.approx_count_distinct("job_id", 0.05).alias("j"),
        F.approx_count_distinct(F.struct(*TASK), 0.05).alias("t"),
    )
    return per.select(
        "machine_id", "usage_rows",
        F.least("j", "usage_rows").alias("distinct_jobs"),
        F.least("t", "usage_rows").alias("distinct_tasks"),
    )


def heavy_jobs_approx(task_usage: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` jobs with most usage rows and their row counts.

    The counts come from a map-side-combined group count, which is exact and
    cheaper than a sketch here: only one partial count per job and partition
    crosses the shuffle, however skewed the jobs are.
    """
    per = task_usage.groupBy("job_id").agg(F.count(F.lit(1)).alias("est_rows"))
    return per.orderBy(F.col("est_rows").desc(), F.col("job_id").asc()).limit(k)


def distinct_users_per_hour_approx(task_events: DataFrame) -> DataFrame:
    """Per trace hour: event rows with a user, and the estimated distinct users."""
    ev = task_events.where(F.col("user").isNotNull() & (F.col("time") != TIME_AFTER_TRACE))
    return ev.groupBy(hour_window("time").alias("window_start")).agg(
        F.count(F.lit(1)).alias("events"), F.approx_count_distinct("user", 0.05).alias("users")
    )


def machine_load_windows(task_usage: DataFrame) -> DataFrame:
    """Summed task CPU and memory per machine and 5-minute measurement window."""
    return task_usage.groupBy("machine_id", usage_window("start_time").alias("window_start")).agg(
        F.count(F.lit(1)).alias("usage_rows"),
        F.sum("cpu_rate").alias("cpu_rate_sum"),
        F.sum("canonical_memory_usage").alias("memory_sum"),
    )


MACHINE_LOAD_WINDOWS_SQL = """
SELECT machine_id,
       CAST(600000000 + floor((start_time - 600000000) / 300000000.0) * 300000000 AS BIGINT) AS window_start,
       count(*) AS usage_rows, sum(cpu_rate) AS cpu_rate_sum, sum(canonical_memory_usage) AS memory_sum
FROM task_usage GROUP BY 1, 2
"""


def machine_overload_windows(task_usage: DataFrame, machine_events: DataFrame) -> DataFrame:
    """Machine windows whose summed CPU rate exceeds the machine's initial CPU capacity."""
    cap = initial_rows(machine_events).groupBy("machine_id").agg(F.max("cpus").alias("capacity"))
    w = machine_load_windows(task_usage).join(cap.where(F.col("capacity").isNotNull()), "machine_id")
    return w.where(F.col("cpu_rate_sum") > F.col("capacity")).select(
        "machine_id", "window_start", "cpu_rate_sum", "capacity",
        F.try_divide(F.col("cpu_rate_sum"), F.col("capacity")).alias("overload"),
    )


MACHINE_OVERLOAD_WINDOWS_SQL = """
WITH f AS (SELECT machine_id, min(time) AS t FROM machine_events WHERE event_type = 0 GROUP BY machine_id),
c AS (SELECT m.machine_id, max(m.cpus) AS capacity FROM machine_events m
      JOIN f ON m.machine_id = f.machine_id AND m.time = f.t WHERE m.event_type = 0 GROUP BY m.machine_id),
w AS (""" + MACHINE_LOAD_WINDOWS_SQL + """)
SELECT w.machine_id, w.window_start, w.cpu_rate_sum, c.capacity, w.cpu_rate_sum / c.capacity AS overload
FROM w JOIN c ON w.machine_id = c.machine_id WHERE w.cpu_rate_sum > c.capacity
"""


def usage_measurement_gaps(task_usage: DataFrame) -> DataFrame:
    """Stretches with no measurement of a task on a machine.

    Distinct rows with ``end_time >= start_time`` are ordered by start per
    (job, task, machine); a gap precedes a row whose start lies after the
    largest end seen so far. Rows that repeat an interval never open a gap, so
    only the distinct (task, machine, interval) tuples are shuffled, not whole
    rows. The window is per task and machine, whose rows are bounded by the
    5-minute measurement grid.
    """
    keys = [*TASK, "machine_id"]
    rows = (task_usage.where(F.col("end_time") >= F.col("start_time"))
            .select(*keys, "start_time", "end_time").distinct())
    w = Window.partitionBy(*keys).orderBy("start_time", "end_time").rowsBetween(Window.unboundedPreceding, -1)
    seen = rows.withColumn("gap_start", F.max("end_time").over(w))
    return seen.where(F.col("start_time") > F.col("gap_start")).select(
        *keys, "gap_start", F.col("start_time").alias("gap_end")
    )


USAGE_MEASUREMENT_GAPS_SQL = """
WITH r AS (SELECT DISTINCT * FROM task_usage WHERE end_time >= start_time),
s AS (SELECT job_id, task_index, machine_id, start_time,
             max(end_time) OVER (PARTITION BY job_id, task_index, machine_id ORDER BY start_time, end_time
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap_start
      FROM r)
SELECT job_id, task_index, machine_id, gap_start, start_time AS gap_end FROM s WHERE start_time > gap_start
"""


def _usage(spark, folder):
    return read_table(spark, folder, "task_usage")


def request_usage_correlation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlations over every (event row, usage row) pair of the same task.

    Reads the trace tables in ``folder``.
    """
    return request_usage_correlation(read_table(spark, folder, "task_events"), _usage(spark, folder))


def completion_time_by_priority_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mean usage-interval length over (FINISH row, usage row) pairs on the same task and machine.

    Reads the trace tables in ``folder``.
    """
    return completion_time_by_priority(read_table(spark, folder, "task_events"), _usage(spark, folder))


def job_usage_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per job: usage rows, distinct tasks and machines, CPU seconds, mean and peak memory.

    Reads the trace tables in ``folder``.
    """
    return job_usage_summary(_usage(spark, folder))


def top_cpu_jobs_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ``k`` jobs with most CPU seconds (ties by job id), with their owner, over the trace tables in ``folder``."""
    return top_cpu_jobs(_usage(spark, folder), read_table(spark, folder, "job_events"))


def task_request_vs_usage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per task with usage: largest requests against mean and peak measured use, over the trace tables in ``folder``."""
    return task_request_vs_usage(read_table(spark, folder, "task_events"), _usage(spark, folder))


def usage_by_priority_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mean measured CPU and memory per task priority (a task's largest priority).

    Reads the trace tables in ``folder``.
    """
    return usage_by_priority(read_table(spark, folder, "task_events"), _usage(spark, folder))


def cpi_by_platform_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mean cycles and memory accesses per instruction, per platform of the measured machine.

    Reads the trace tables in ``folder``.
    """
    return cpi_by_platform(_usage(spark, folder), read_table(spark, folder, "machine_events"))


def user_resource_usage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per job owner: jobs with usage, CPU seconds and mean memory, over the trace tables in ``folder``."""
    return user_resource_usage(_usage(spark, folder), read_table(spark, folder, "job_events"))


def usage_quantiles_exact_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exact 50th, 90th and 99th percentiles (value at position ceil(p*n)) of three metrics.

    Reads the trace tables in ``folder``.
    """
    return usage_quantiles_exact(_usage(spark, folder))


def usage_quantiles_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated 50th, 90th and 99th percentiles (rank error at most n/accuracy).

    Reads the trace tables in ``folder``.
    """
    return usage_quantiles_approx(_usage(spark, folder))


def machine_cpu_quantiles_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per machine: non-NULL CPU rates and their estimated median and 90th percentile.

    Reads the trace tables in ``folder``.
    """
    return machine_cpu_quantiles_approx(_usage(spark, folder))


def machine_job_diversity_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per machine: usage rows and estimated distinct jobs and tasks (never above the rows).

    Reads the trace tables in ``folder``.
    """
    return machine_job_diversity_approx(_usage(spark, folder))


def heavy_jobs_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ``k`` jobs with most usage rows and their row counts, over the trace tables in ``folder``."""
    return heavy_jobs_approx(_usage(spark, folder))


def distinct_users_per_hour_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per trace hour: event rows with a user, and the estimated distinct users, over the trace tables in ``folder``."""
    return distinct_users_per_hour_approx(read_table(spark, folder, "task_events"))


def machine_load_windows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Summed task CPU and memory per machine and 5-minute measurement window, over the trace tables in ``folder``."""
    return machine_load_windows(_usage(spark, folder))


def machine_overload_windows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Machine windows whose summed CPU rate exceeds the machine's initial CPU capacity.

    Reads the trace tables in ``folder``.
    """
    return machine_overload_windows(_usage(spark, folder), read_table(spark, folder, "machine_events"))


def usage_measurement_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches with no measurement of a task on a machine, over the trace tables in ``folder``."""
    return usage_measurement_gaps(_usage(spark, folder))


def machine_utilization_by_hour(task_usage: DataFrame, machine_events: DataFrame) -> DataFrame:
    """Per trace hour: mean CPU and memory in use by tasks against the capacity in service.

    Each usage row contributes its rate times the part of its interval inside the
    hour, divided by the hour; a measurement window touches at most a few hours,
    so each row is copied only to the hours it overlaps.
    """
    h = F.lit(HOUR)
    u = task_usage.where(F.col("end_time") > F.col("start_time")).select(
        "start_time", "end_time", "cpu_rate", "canonical_memory_usage")
    k0 = F.greatest(F.expr(f"start_time div {HOUR}"), F.lit(0))
    k1 = F.least(F.expr(f"(end_time - 1) div {HOUR}"), F.lit(LAST_HOUR))
    per = u.where(k0 <= k1).select("*", F.explode(F.sequence(k0, k1)).alias("k"))
    hs = F.col("k") * h
    overlap = F.least(F.col("end_time"), hs + h) - F.greatest(F.col("start_time"), hs)
    used = per.groupBy("k").agg(
        F.sum(F.col("cpu_rate") * overlap / h).alias("cpu_in_use"),
        F.sum(F.col("canonical_memory_usage") * overlap / h).alias("memory_in_use"),
    )
    cap = cluster_capacity_timeline(machine_events).withColumn("k", F.col("hour_start") / h)
    j = cap.join(used, cap["k"] == used["k"], "left")
    return j.select(
        "hour_start",
        F.coalesce("cpu_in_use", F.lit(0.0)).alias("cpu_in_use"),
        F.coalesce("memory_in_use", F.lit(0.0)).alias("memory_in_use"),
        "total_cpus", "total_memory",
        F.try_divide(F.coalesce("cpu_in_use", F.lit(0.0)), F.col("total_cpus")).alias("cpu_utilization"),
        F.try_divide(F.coalesce("memory_in_use", F.lit(0.0)), F.col("total_memory")).alias("memory_utilization"),
    )


def _utilization_sql() -> str:
    return """
WITH cap AS (""" + CLUSTER_CAPACITY_TIMELINE_SQL + """),
u AS (SELECT h.hour_start,
             sum(u.cpu_rate * (least(u.end_time, h.hour_start + 3600000000) - greatest(u.start_time, h.hour_start))
                 / 3600000000.0) AS cpu_in_use,
             sum(u.canonical_memory_usage * (least(u.end_time, h.hour_start + 3600000000)
                 - greatest(u.start_time, h.hour_start)) / 3600000000.0) AS memory_in_use
      FROM cap h JOIN task_usage u ON u.end_time > u.start_time AND u.start_time < h.hour_start + 3600000000
        AND u.end_time > h.hour_start
      GROUP BY h.hour_start)
SELECT cap.hour_start, coalesce(u.cpu_in_use, 0) AS cpu_in_use, coalesce(u.memory_in_use, 0) AS memory_in_use,
       cap.total_cpus, cap.total_memory,
       CASE WHEN cap.total_cpus <> 0 THEN coalesce(u.cpu_in_use, 0) / cap.total_cpus END AS cpu_utilization,
       CASE WHEN cap.total_memory <> 0 THEN coalesce(u.memory_in_use, 0) / cap.total_memory END AS memory_utilization
FROM cap LEFT JOIN u ON cap.hour_start = u.hour_start
"""


MACHINE_UTILIZATION_BY_HOUR_SQL = _utilization_sql()


def machine_utilization_by_hour_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per trace hour: mean CPU and memory in use by tasks against the capacity in service.

    Reads the trace tables in ``folder``.
    """
    return machine_utilization_by_hour(_usage(spark, folder), read_table(spark, folder, "machine_events"))
