"""The building blocks of the core analyses, each run on the trace tables.

Every job here shows one operator on the tables it was used on: readers and
sinks, filters and predicates, joins, aggregates, the first-rows window, sorts
and previews, and the scalar functions. The analyses in the other modules are
compositions of these.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.functions import duration, format_percent, percentage
from tracelens.operators import relational as R
from tracelens.operators.first_rows import earliest_per_key
from tracelens.operators.quantiles import approx_quantile, exact_quantiles
from tracelens.operators.range_join import points_in_intervals
from tracelens.plans.capacity import lost_capacity_breakdown
from tracelens.plans.peaks import resource_peaks
from tracelens.plans.workload import eviction_rate
from tracelens.schemas import EVICT, FAIL, FIVE_MINUTES, MACHINE_ADD, MACHINE_REMOVE
from tracelens.session import fresh_work_dir
from tracelens.sources.sinks import write_result
from tracelens.tables import read_table


def _t(spark, folder, name):
    return read_table(spark, folder, name)


def write_result_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the eviction-rate table as Parquet and read the stored copy back."""
    return write_result(eviction_rate(_t(spark, folder, "task_events")), fresh_work_dir(spark, "result"))


def project_job(spark: SparkSession, folder: str) -> DataFrame:
    """The four columns the correlation analysis keeps from the usage table."""
    return _t(spark, folder, "task_usage").select("job_id", "task_index", "cpu_rate", "canonical_memory_usage")


PROJECT_SQL = "SELECT job_id, task_index, cpu_rate, canonical_memory_usage FROM task_usage"


def derive_column_job(spark: SparkSession, folder: str) -> DataFrame:
    """Usage rows with their interval length appended."""
    u = _t(spark, folder, "task_usage").select("job_id", "task_index", "machine_id", "start_time", "end_time")
    return u.withColumn("duration", duration("start_time", "end_time"))


DERIVE_COLUMN_SQL = """
SELECT job_id, task_index, machine_id, start_time, end_time, end_time - start_time AS duration FROM task_usage
"""


def rename_alias_job(spark: SparkSession, folder: str) -> DataFrame:
    """Evictions with the machine column renamed and the relation qualified, as before a self-join."""
    ev = _t(spark, folder, "task_events").where(F.col("event_type") == EVICT).alias("ev")
    return ev.select(F.col("ev.machine_id").alias("evict_machine"), F.col("ev.time").alias("evict_time"))


RENAME_ALIAS_SQL = "SELECT machine_id AS evict_machine, time AS evict_time FROM task_events WHERE event_type = 2"


def filter_event_type_job(spark: SparkSession, folder: str) -> DataFrame:
    """The EVICT rows of the task log."""
    return _t(spark, folder, "task_events").where(F.col("event_type") == EVICT)


FILTER_EVENT_TYPE_SQL = "SELECT * FROM task_events WHERE event_type = 2"


def filter_columns_equal_job(spark: SparkSession, folder: str) -> DataFrame:
    """ADD rows whose time equals their machine's earliest ADD time (the first-rows filter)."""
    adds = _t(spark, folder, "machine_events").where(F.col("event_type") == MACHINE_ADD)
    first = adds.groupBy("machine_id").agg(F.min("time").alias("first_time"))
    return R.filter_columns_equal(adds.join(first, "machine_id"), "time", "first_time")


FILTER_COLUMNS_EQUAL_SQL = """
SELECT m.machine_id, m.time, m.event_type, m.platform_id, m.cpus, m.memory, f.first_time
FROM machine_events m JOIN (SELECT machine_id, min(time) AS first_time FROM machine_events WHERE event_type = 0
                            GROUP BY machine_id) f ON m.machine_id = f.machine_id
WHERE m.event_type = 0 AND m.time = f.first_time
"""


def filter_any_threshold_job(spark: SparkSession, folder: str) -> DataFrame:
    """Usage rows with CPU rate or memory use at or above a quarter of the largest machine."""
    u = _t(spark, folder, "task_usage").select("machine_id", "start_time", "end_time", "cpu_rate",
                                               "canonical_memory_usage")
    return R.filter_any_threshold(u, {"cpu_rate": 0.25, "canonical_memory_usage": 0.25})


FILTER_ANY_THRESHOLD_SQL = """
SELECT machine_id, start_time, end_time, cpu_rate, canonical_memory_usage FROM task_usage
WHERE cpu_rate >= 0.25 OR canonical_memory_usage >= 0.25
"""


def filter_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Jobs whose task events name exactly one distinct machine (a HAVING filter)."""
    ev = _t(spark, folder, "task_events")
    return R.filter_groups(ev, ["job_id"], F.count_distinct("machine_id"), lambda v: v == 1)


FILTER_GROUPS_SQL = """
SELECT job_id, count(DISTINCT machine_id) AS value FROM task_events GROUP BY job_id
HAVING count(DISTINCT machine_id) = 1
"""


def join_left_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Task rows per class left-joined with FAIL rows per class, missing counts as 0."""
    ev = _t(spark, folder, "task_events")
    totals = ev.groupBy("scheduling_class").agg(F.count(F.lit(1)).alias("total_tasks"))
    fails = ev.where(F.col("event_type") == FAIL).groupBy("scheduling_class").agg(
        F.count(F.lit(1)).alias("failed_tasks"))
    return R.fill_zero(R.join_left_counts(totals, fails, "scheduling_class"), ["failed_tasks"])


JOIN_LEFT_COUNTS_SQL = """
WITH t AS (SELECT scheduling_class, count(*) AS total_tasks FROM task_events GROUP BY 1),
f AS (SELECT scheduling_class, count(*) AS failed_tasks FROM task_events WHERE event_type = 3 GROUP BY 1)
SELECT t.scheduling_class, t.total_tasks, coalesce(f.failed_tasks, 0) AS failed_tasks
FROM t LEFT JOIN f ON t.scheduling_class = f.scheduling_class
"""


def fill_zero_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per job, EVICT rows after a left join of all jobs with their evictions, NULL read as 0."""
    ev = _t(spark, folder, "task_events")
    jobs = ev.select("job_id").distinct()
    evicts = ev.where(F.col("event_type") == EVICT).groupBy("job_id").agg(F.count(F.lit(1)).alias("evictions"))
    return R.fill_zero(jobs.join(evicts, "job_id", "left"), ["evictions"])


FILL_ZERO_SQL = """
SELECT j.job_id, coalesce(e.evictions, 0) AS evictions
FROM (SELECT DISTINCT job_id FROM task_events) j
LEFT JOIN (SELECT job_id, count(*) AS evictions FROM task_events WHERE event_type = 2 GROUP BY 1) e
  ON j.job_id = e.job_id
"""


def join_point_in_interval_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each eviction (machine, time) with each exact peak interval covering it on its machine."""
    ev = _t(spark, folder, "task_events").where((F.col("event_type") == EVICT) & F.col("machine_id").isNotNull())
    pts = ev.select("machine_id", "time").distinct()
    iv = resource_peaks(_t(spark, folder, "task_usage"), exact=True).groupBy(
        "machine_id", "start_time", "end_time").agg(F.count(F.lit(1)).alias("peak_rows"))
    return points_in_intervals(pts, iv, ["machine_id"], "time", "start_time", "end_time", FIVE_MINUTES).select(
        "machine_id", "time", "start_time", "end_time", "peak_rows")


def count_by_job(spark: SparkSession, folder: str) -> DataFrame:
    """Task event rows per event type."""
    return _t(spark, folder, "task_events").groupBy("event_type").count()


COUNT_BY_SQL = "SELECT event_type, count(*) AS count FROM task_events GROUP BY event_type"


def count_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """All EVICT rows of the task log, as one row."""
    ev = _t(spark, folder, "task_events")
    return ev.where(F.col("event_type") == EVICT).agg(F.count(F.lit(1)).alias("rows"))


COUNT_ROWS_SQL = "SELECT count(*) AS rows FROM task_events WHERE event_type = 2"


def sum_total_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of CPUs over all machine events, NULL skipped."""
    return _t(spark, folder, "machine_events").agg(F.sum("cpus").alias("total_cpus"))


SUM_TOTAL_SQL = "SELECT sum(cpus) AS total_cpus FROM machine_events"


def count_distinct_by_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct evicted tasks per scheduling class."""
    ev = _t(spark, folder, "task_events").where(F.col("event_type") == EVICT)
    return R.count_distinct_by(ev, ["scheduling_class"], ["job_id", "task_index"], "evicted_tasks")


COUNT_DISTINCT_BY_SQL = """
SELECT scheduling_class, count(*) AS evicted_tasks
FROM (SELECT DISTINCT scheduling_class, job_id, task_index FROM task_events WHERE event_type = 2)
GROUP BY scheduling_class
"""


def count_non_null_by_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per job, task event rows that name a machine."""
    return _t(spark, folder, "task_events").groupBy("job_id").agg(F.count("machine_id").alias("placed_rows"))


COUNT_NON_NULL_BY_SQL = "SELECT job_id, count(machine_id) AS placed_rows FROM task_events GROUP BY job_id"


def approx_distinct_by_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per job, estimated and exact distinct machines and whether the estimate is within bound."""
    return R.approx_distinct_by(_t(spark, folder, "task_events"), ["job_id"], "machine_id")


def mean_by_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mean requested CPU per scheduling class."""
    return _t(spark, folder, "task_events").groupBy("scheduling_class").agg(
        F.avg("cpu_request").alias("mean_cpu_request"))


MEAN_BY_SQL = "SELECT scheduling_class, avg(cpu_request) AS mean_cpu_request FROM task_events GROUP BY 1"


def pearson_corr_job(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of CPU rate with memory use over usage rows, NULL read as 0."""
    return R.pearson_corr(_t(spark, folder, "task_usage"), [("cpu_rate", "canonical_memory_usage")])


PEARSON_CORR_SQL = """
WITH c AS (SELECT corr(coalesce(cpu_rate, 0), coalesce(canonical_memory_usage, 0)) AS r FROM task_usage)
SELECT CASE WHEN NOT isnan(r) THEN r END AS cpu_rate_canonical_memory_usage FROM c
"""


def approx_quantile_job(spark: SparkSession, folder: str) -> DataFrame:
    """90th percentile of CPU rate and memory use: exact value, estimate, and whether the
    estimate's rank lies within 1% of n of the exact position."""
    u = _t(spark, folder, "task_usage")
    metrics = ["cpu_rate", "canonical_memory_usage"]
    exact = exact_quantiles(u, metrics, [0.9])
    est = u.agg(*[approx_quantile(m, 0.9).alias(m) for m in metrics]).first()
    # counted in place: a join on the metric would bring all values of a metric into one task
    per_metric = [F.struct(
        F.lit(m).alias("metric"),
        F.lit(exact[(m, 0.9)]).cast("double").alias("exact"),
        F.lit(est[m]).cast("double").alias("estimate"),
        F.count(m).alias("n"),
        F.count_if(F.col(m) < F.lit(est[m]).cast("double")).alias("below"),
        F.count_if(F.col(m) <= F.lit(est[m]).cast("double")).alias("upto"),
    ) for m in metrics]
    ranks = (u.agg(F.count(F.lit(1)).alias("rows"), F.array(*per_metric).alias("ranks")).where("rows > 0")
             .select(F.inline("ranks")))
    pos = F.ceil(F.col("n") * F.lit(0.9))
    tol = F.col("n") * F.lit(0.01)
    return ranks.select("metric", "n", "exact", "estimate",
                        ((F.col("below") + 1 - tol <= pos) & (pos <= F.col("upto") + tol)).alias("within_bound"))


def distinct_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (machine, time) pairs of evictions."""
    ev = _t(spark, folder, "task_events").where(F.col("event_type") == EVICT)
    return ev.select("machine_id", "time").distinct()


DISTINCT_ROWS_SQL = "SELECT DISTINCT machine_id, time FROM task_events WHERE event_type = 2"


def earliest_per_key_job(spark: SparkSession, folder: str) -> DataFrame:
    """ADD and REMOVE rows at each machine's earliest time of that event type, ties kept."""
    me = _t(spark, folder, "machine_events").where(F.col("event_type").isin(MACHINE_ADD, MACHINE_REMOVE))
    return earliest_per_key(me, ["machine_id", "event_type"])


EARLIEST_PER_KEY_SQL = """
SELECT m.* FROM machine_events m JOIN (
  SELECT machine_id, event_type, min(time) AS t FROM machine_events WHERE event_type IN (0, 1) GROUP BY 1, 2) f
ON m.machine_id = f.machine_id AND m.event_type = f.event_type AND m.time = f.t
"""


def sort_by_job(spark: SparkSession, folder: str) -> DataFrame:
    """Task event rows per priority, in ascending priority order."""
    return _t(spark, folder, "task_events").groupBy("priority").count().orderBy(F.col("priority").asc_nulls_first())


SORT_BY_SQL = "SELECT priority, count(*) AS count FROM task_events GROUP BY priority ORDER BY priority NULLS FIRST"


def preview_rows_job(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first ``n`` per-user task event counts by user."""
    return _t(spark, folder, "task_events").groupBy("user").count().orderBy(F.col("user").asc_nulls_first()).limit(n)


PREVIEW_ROWS_SQL = """
SELECT "user", count(*) AS count FROM task_events GROUP BY "user" ORDER BY "user" NULLS FIRST LIMIT 20
"""


def percentage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per priority, EVICT rows as a percentage of the priority's rows."""
    ev = _t(spark, folder, "task_events")
    per = ev.groupBy("priority").agg(F.count(F.lit(1)).alias("rows"),
                                     F.count_if(F.col("event_type") == EVICT).alias("evictions"))
    return per.withColumn("eviction_percentage", percentage("evictions", "rows"))


PERCENTAGE_SQL = """
SELECT priority, count(*) AS rows, count(*) FILTER (WHERE event_type = 2) AS evictions,
       100 * (count(*) FILTER (WHERE event_type = 2)) / count(*) AS eviction_percentage
FROM task_events GROUP BY priority
"""


def duration_job(spark: SparkSession, folder: str) -> DataFrame:
    """Total and longest usage-interval length per machine."""
    u = _t(spark, folder, "task_usage")
    d = duration("start_time", "end_time")
    return u.groupBy("machine_id").agg(F.sum(d).alias("measured"), F.max(d).alias("longest"))


DURATION_SQL = """
SELECT machine_id, CAST(sum(end_time - start_time) AS BIGINT) AS measured, max(end_time - start_time) AS longest
FROM task_usage GROUP BY machine_id
"""


def format_percent_job(spark: SparkSession, folder: str) -> DataFrame:
    """Eviction rate per class with its printable label."""
    r = eviction_rate(_t(spark, folder, "task_events"))
    return r.select("scheduling_class", "eviction_rate", format_percent("eviction_rate").alias("label"))


def share_breakdown_job(spark: SparkSession, folder: str) -> DataFrame:
    """The two slices of the lost-capacity chart."""
    return lost_capacity_breakdown(_t(spark, folder, "machine_events"))
