"""Runs of tasks: from placement on a machine to the end of that run, and what they used and reserved.

A run is a task placed on a machine at a time. It ends with the task's first terminal event from then on,
unless the task is placed again first. Measurements go to the latest run of their task and machine that had
begun by then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelens.plans.lifecycle import CLUSTER_CAPACITY_TIMELINE_SQL, LAST_HOUR, _ceil_hour, cluster_capacity_timeline
from tracelens.schemas import (
    EVICT, FAIL, FINISH, HOUR, KILL, LOST, MACHINE_ADD, SCHEDULE, SUBMIT, UPDATE_PENDING, UPDATE_RUNNING,
)
from tracelens.session import fresh_work_dir
from tracelens.tables import read_table

TASK = ["job_id", "task_index"]
RUN = [*TASK, "machine_id", "start_time"]
TERMINAL = [EVICT, FAIL, FINISH, KILL, LOST]
#: Event types in the order in which rows of a task count when they are tied in time.
TIED_ORDER = [EVICT, FAIL, LOST, SUBMIT, UPDATE_PENDING, SCHEDULE, UPDATE_RUNNING, FINISH, KILL]
#: Requests are summed exactly, so that what was added can be taken away again.
EXACT = "decimal(28,18)"


def task_runs(task_events: DataFrame) -> DataFrame:
    """One row per run: its key, ``priority``, ``cpu_request``, ``next_start``, ``end_time`` and ``end_type``.

    ``next_start`` is when the task is placed next, on whatever machine. Rows that repeat a run are one, with
    their largest priority and request. Of end types tied in time FINISH counts, else the smallest.
    """
    kind = F.col("event_type")
    end = F.when(kind.isin(TERMINAL), F.when(kind == FINISH, -1).otherwise(kind))
    moments = task_events.where(kind.isin(SCHEDULE, *TERMINAL)).groupBy(*TASK, "time").agg(
        F.min(end).alias("end"), F.bool_or(kind == SCHEDULE).alias("placed"))
    later = Window.partitionBy(*TASK).orderBy(F.desc("time"))
    nearest_end = F.struct("time", F.when(F.col("end") < 0, FINISH).otherwise(F.col("end")).alias("type"))
    spans = moments.select(
        *TASK, F.col("time").alias("start_time"), "placed",
        F.last(F.when(F.col("placed"), F.col("time")), True).over(later.rowsBetween(Window.unboundedPreceding, -1)).alias("next_start"),
        F.last(F.when(F.col("end").isNotNull(), nearest_end), True).over(later.rowsBetween(Window.unboundedPreceding, 0)).alias("end"),
    ).where("placed")
    runs = (task_events.where(kind == SCHEDULE).withColumnRenamed("time", "start_time").groupBy(*RUN)
            .agg(F.max("priority").alias("priority"), F.max("cpu_request").alias("cpu_request")))
    ended = F.col("next_start").isNull() | (F.col("end.time") < F.col("next_start"))
    return runs.join(spans, [*TASK, "start_time"]).select(
        *RUN, "priority", "cpu_request", "next_start", F.when(ended, F.col("end.time")).alias("end_time"),
        F.when(ended, F.col("end.type")).cast("int").alias("end_type"))


def measured_runs(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """All runs with their usage, and the usage rows that fit no run, in one table.

    Rows of a run have the ledger's columns and NULL in ``unfit``; the others have their whole usage row there.
    Runs and usage are shuffled once, by task and machine, and brought in order of time; nothing is paired.
    """
    place = [*TASK, "machine_id"]
    runs = task_runs(task_events).select(
        *place, F.col("start_time").alias("at"), F.struct("start_time", "priority", "end_time", "end_type").alias("run"),
        F.lit(None).cast(task_usage.schema).alias("row"))
    rows = task_usage.select(
        *place, F.col("start_time").alias("at"), F.lit(None).cast(runs.schema["run"].dataType).alias("run"),
        F.struct(*task_usage.columns).alias("row"))
    # repeats are dropped where the window needs the rows anyway
    together = runs.unionByName(rows).repartition(*place).distinct()
    so_far = Window.partitionBy(*place).orderBy("at", F.col("row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    row, run = F.col("row"), F.col("latest")
    fits = (run.isNotNull() & (row["start_time"] <= F.coalesce(run["end_time"], row["start_time"]))
            & (row["end_time"] >= row["start_time"]))
    judged = together.withColumn("latest", F.last("run", True).over(so_far)).select(
        *place, F.when(row.isNull() | fits, run).alias("run"), F.when(~fits, row).alias("unfit"), F.when(fits, row).alias("row"))
    seconds = (F.col("row.end_time") - F.col("row.start_time")) / 1e6
    return judged.groupBy(*place, "run", "unfit").agg(
        F.count("row").alias("usage_rows"), F.sum(F.col("row.cpu_rate") * seconds).alias("cpu_seconds"),
        F.max("row.maximum_memory_usage").alias("peak_memory"),
    ).select(*place, "run.*", "usage_rows", "cpu_seconds", "peak_memory", "unfit")


def write_run_ledger(spark: SparkSession, path: str, task_events: DataFrame, task_usage: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Store :func:`measured_runs` at ``path``, runs apart from the rest, and return both tables: runs and unfit usage."""
    measured = measured_runs(task_events, task_usage)
    measured.withColumn("kind", F.when(F.col("unfit").isNull(), "run").otherwise("unfit_usage")).write.partitionBy("kind").parquet(path)
    stored = spark.read.schema(measured.schema.add("kind", "string")).parquet(path)
    ledger = stored.where("kind = 'run'").select(*RUN, "priority", "end_time", "end_type", "usage_rows", "cpu_seconds", "peak_memory")
    return ledger, stored.where("kind = 'unfit_usage'").select("unfit.*")


TASK_RUN_LEDGER_SQL = """
WITH e AS (SELECT DISTINCT job_id, task_index, machine_id, time, event_type, priority FROM task_events),
p AS (SELECT job_id, task_index, machine_id, time AS start_time, max(priority) AS priority
      FROM e WHERE event_type = 1 GROUP BY ALL),
n AS (SELECT p.*, (SELECT min(x.time) FROM e x WHERE x.event_type = 1 AND x.job_id = p.job_id
                   AND x.task_index = p.task_index AND x.time > p.start_time) AS next_start FROM p),
t AS (SELECT n.job_id, n.task_index, n.machine_id, n.start_time, min(e.time) AS end_time
      FROM n JOIN e ON e.job_id = n.job_id AND e.task_index = n.task_index AND e.event_type BETWEEN 2 AND 6
        AND e.time >= n.start_time AND (n.next_start IS NULL OR e.time < n.next_start) GROUP BY ALL),
r AS (SELECT n.job_id, n.task_index, n.machine_id, n.start_time, n.priority, t.end_time,
             (SELECT CASE WHEN bool_or(e.event_type = 4) THEN 4 ELSE min(e.event_type) END FROM e
              WHERE e.job_id = n.job_id AND e.task_index = n.task_index AND e.time = t.end_time
                AND e.event_type BETWEEN 2 AND 6) AS end_type
      FROM n LEFT JOIN t ON t.job_id = n.job_id AND t.task_index = n.task_index
        AND t.machine_id IS NOT DISTINCT FROM n.machine_id AND t.start_time = n.start_time),
u AS (SELECT DISTINCT * FROM task_usage),
o AS (SELECT u.*, r.start_time AS run_start, r.end_time AS run_end
      FROM u ASOF JOIN r ON u.job_id = r.job_id AND u.task_index = r.task_index AND u.machine_id = r.machine_id
        AND u.start_time >= r.start_time),
s AS (SELECT job_id, task_index, machine_id, run_start, count(*) AS usage_rows,
             sum(cpu_rate * (end_time - start_time) / 1e6) AS cpu_seconds, max(maximum_memory_usage) AS peak_memory
      FROM o WHERE end_time >= start_time AND (run_end IS NULL OR start_time <= run_end) GROUP BY ALL)
SELECT r.*, coalesce(s.usage_rows, 0) AS usage_rows, s.cpu_seconds, s.peak_memory
FROM r LEFT JOIN s ON s.job_id = r.job_id AND s.task_index = r.task_index AND s.machine_id = r.machine_id
  AND s.run_start = r.start_time
"""


def wasted_cpu_by_outcome(ledger: DataFrame) -> DataFrame:
    """Per priority and way to end (NULL: no end in the log), the runs, their CPU seconds and share of the priority's."""
    total = F.sum("cpu_seconds").over(Window.partitionBy("priority"))
    return (ledger.groupBy("priority", "end_type")
            .agg(F.count("*").alias("runs"), F.sum("cpu_seconds").alias("cpu_seconds"))
            .withColumn("cpu_share", F.when(total != 0, 100 * F.col("cpu_seconds") / total)))


WASTED_CPU_BY_OUTCOME_SQL = """
WITH l AS (""" + TASK_RUN_LEDGER_SQL + """),
g AS (SELECT priority, end_type, count(*) AS runs, sum(cpu_seconds) AS cpu_seconds FROM l GROUP BY ALL)
SELECT *, 100 * cpu_seconds / nullif(sum(cpu_seconds) OVER (PARTITION BY priority), 0) AS cpu_share FROM g
"""


def machine_peak_allocation(task_events: DataFrame, machine_events: DataFrame) -> DataFrame:
    """Per machine, the most tasks and the most requested CPU it held at one moment, against its first capacity.

    A run holds its machine up to, not including, its end; without one until the task is placed again, or for
    ever. Starts and stops are added up per machine and moment, then summed in order of time.
    """
    runs = task_runs(task_events).where("machine_id IS NOT NULL").select(
        "machine_id", "start_time", F.coalesce("end_time", "next_start").alias("stop"),
        F.coalesce("cpu_request", F.lit(0.0)).cast(EXACT).alias("cpu"))
    occupies = F.col("stop").isNull() | (F.col("stop") > F.col("start_time"))
    change = [F.struct(F.col("start_time").alias("at"), F.lit(1).alias("runs"), occupies.cast("int").alias("tasks"),
                       F.when(occupies, F.col("cpu")).otherwise(0).cast(EXACT).alias("cpu")),
              F.struct(F.col("stop").alias("at"), F.lit(0).alias("runs"), (-occupies.cast("int")).alias("tasks"),
                       F.when(occupies, -F.col("cpu")).otherwise(0).cast(EXACT).alias("cpu"))]
    moments = (runs.select("machine_id", F.inline(F.array(*change))).where("at IS NOT NULL").groupBy("machine_id", "at")
               .agg(*[F.sum(c).alias(c) for c in ("runs", "tasks", "cpu")]))
    so_far = Window.partitionBy("machine_id").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    peaks = moments.select("machine_id", "runs", F.sum("tasks").over(so_far).alias("tasks"), F.sum("cpu").over(so_far).alias("cpu")) \
        .groupBy("machine_id").agg(F.sum("runs").alias("runs"), F.max("tasks").alias("peak_tasks"),
                                   F.max("cpu").cast("double").alias("peak_cpu_requested"))
    capacity = (machine_events.where(F.col("event_type") == MACHINE_ADD).groupBy("machine_id", "time")
                .agg(F.max("cpus").alias("cpus")).groupBy("machine_id").agg(F.min_by("cpus", "time").alias("capacity")))
    return peaks.join(capacity, "machine_id", "left").withColumn(
        "allocation_ratio", F.when(F.col("capacity") != 0, F.col("peak_cpu_requested") / F.col("capacity")))


MACHINE_PEAK_ALLOCATION_SQL = """
WITH p AS (SELECT job_id, task_index, machine_id, time AS start_time, coalesce(max(cpu_request), 0) AS cpu
           FROM task_events WHERE event_type = 1 GROUP BY ALL),
n AS (SELECT p.*, (SELECT min(x.time) FROM task_events x WHERE x.event_type = 1 AND x.job_id = p.job_id
                   AND x.task_index = p.task_index AND x.time > p.start_time) AS next_start FROM p),
r AS (SELECT n.machine_id, n.start_time, n.cpu, coalesce(least(
        (SELECT min(x.time) FROM task_events x WHERE x.event_type BETWEEN 2 AND 6 AND x.job_id = n.job_id
         AND x.task_index = n.task_index AND x.time >= n.start_time), n.next_start), NULL) AS stop
      FROM n WHERE n.machine_id IS NOT NULL),
m AS (SELECT DISTINCT machine_id, start_time AS at FROM r),
h AS (SELECT m.machine_id, m.at, count(r.cpu) AS tasks, coalesce(sum(r.cpu), 0) AS cpu
      FROM m LEFT JOIN r ON r.machine_id = m.machine_id AND r.start_time <= m.at AND (r.stop IS NULL OR r.stop > m.at)
      GROUP BY ALL),
k AS (SELECT machine_id, max(tasks) AS peak_tasks, max(cpu) AS peak_cpu_requested FROM h GROUP BY 1),
f AS (SELECT machine_id, min(time) AS time FROM machine_events WHERE event_type = 0 GROUP BY 1),
c AS (SELECT e.machine_id, max(e.cpus) AS capacity FROM machine_events e JOIN f USING (machine_id, time)
      WHERE e.event_type = 0 GROUP BY 1)
SELECT k.machine_id, (SELECT count(*) FROM r WHERE r.machine_id = k.machine_id) AS runs, k.peak_tasks,
       k.peak_cpu_requested, c.capacity, k.peak_cpu_requested / nullif(c.capacity, 0) AS allocation_ratio
FROM k LEFT JOIN c ON c.machine_id = k.machine_id
"""


def _place_in(kinds: list[int]) -> Column:
    """The place of a row's event type among tied ones, from 0; NULL for other types."""
    return F.nullif(F.array_position(F.array(*map(F.lit, kinds)), F.col("event_type")), F.lit(0)) - 1


def cluster_demand_timeline(task_events: DataFrame, machine_events: DataFrame) -> DataFrame:
    """Pending and running tasks at every hour of the trace, what the running ones request, and the capacity in service.

    A task's state holds from the hour it is set to the hour the next one is. It is added at the first and taken
    away at the last of these, and all changes are summed per hour before they are added up over time.
    """
    moments = task_events.groupBy(*TASK, "time").agg(
        F.max(_place_in(TIED_ORDER)).alias("last"), F.max("cpu_request").alias("cpu"), F.max("memory_request").alias("memory"))
    order = Window.partitionBy(*TASK).orderBy("time")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    kind = F.element_at(F.array(*map(F.lit, TIED_ORDER)), (F.col("last") + 1).cast("int"))
    first = F.least(F.greatest(_ceil_hour(F.col("time")), F.lit(0)), F.lit(LAST_HOUR + 1))
    states = moments.select(
        first.alias("first"), F.lead(first, 1, LAST_HOUR + 1).over(order).alias("end"),
        kind.isin(SUBMIT, UPDATE_PENDING).cast("long").alias("pending"), kind.isin(SCHEDULE, UPDATE_RUNNING).cast("long").alias("running"),
        *[F.coalesce(F.last(c, True).over(so_far), F.lit(0.0)).cast(EXACT).alias(c) for c in ("cpu", "memory")],
    ).where("first < end AND (pending > 0 OR running > 0)")
    values = [F.col("pending"), F.col("running"), *[(F.col(c) * F.col("running")).cast(EXACT).alias(c) for c in ("cpu", "memory")]]
    names = ["pending", "running", "cpu", "memory"]
    changes = states.select(F.inline(F.array(
        F.struct(F.col("first").alias("k"), *[value.alias(name) for value, name in zip(values, names)]),
        F.struct(F.col("end").alias("k"), *[(-value).alias(name) for value, name in zip(values, names)]))))
    per_hour = changes.groupBy("k").agg(*[F.sum(name).alias(name) for name in names])
    hours = cluster_capacity_timeline(machine_events).withColumn("k", (F.col("hour_start") / HOUR).cast("long"))
    running = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, 0)  # over the hours of the trace only
    total = {name: F.coalesce(F.sum(name).over(running), F.lit(0)) for name in names}
    return hours.join(per_hour, "k", "left").select(
        "hour_start", total["pending"].alias("pending_tasks"), total["running"].alias("running_tasks"),
        total["cpu"].cast("double").alias("cpu_requested"), total["memory"].cast("double").alias("memory_requested"),
        "total_cpus", "total_memory")


CLUSTER_DEMAND_TIMELINE_SQL = """
WITH c AS (""" + CLUSTER_CAPACITY_TIMELINE_SQL + """),
e AS (SELECT *, list_position([2, 3, 6, 0, 7, 1, 8, 4, 5], event_type) AS place FROM task_events),
s AS (SELECT c.hour_start, e.job_id, e.task_index, arg_max(e.event_type, (e.time, e.place)) AS last,
             arg_max(e.cpu_request, (e.time, e.cpu_request)) FILTER (WHERE e.cpu_request IS NOT NULL) AS cpu,
             arg_max(e.memory_request, (e.time, e.memory_request)) FILTER (WHERE e.memory_request IS NOT NULL) AS memory
      FROM c JOIN e ON e.time <= c.hour_start GROUP BY ALL)
SELECT c.hour_start, count(*) FILTER (WHERE s.last IN (0, 7)) AS pending_tasks,
       count(*) FILTER (WHERE s.last IN (1, 8)) AS running_tasks,
       coalesce(sum(s.cpu) FILTER (WHERE s.last IN (1, 8)), 0) AS cpu_requested,
       coalesce(sum(s.memory) FILTER (WHERE s.last IN (1, 8)), 0) AS memory_requested,
       any_value(c.total_cpus) AS total_cpus, any_value(c.total_memory) AS total_memory
FROM c LEFT JOIN s ON s.hour_start = c.hour_start GROUP BY c.hour_start
"""


def task_run_ledger_job(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the run ledger and the usage that fits no run below ``path``, and return the ledger.

    Reads the trace tables in ``folder``.
    """
    return write_run_ledger(spark, path or fresh_work_dir(spark, "run_ledger"), read_table(spark, folder, "task_events"),
                            read_table(spark, folder, "task_usage"))[0]


def wasted_cpu_by_outcome_job(spark: SparkSession, folder: str) -> DataFrame:
    """CPU time per priority and way in which runs ended.

    Reads the trace tables in ``folder``.
    """
    measured = measured_runs(read_table(spark, folder, "task_events"), read_table(spark, folder, "task_usage"))
    return wasted_cpu_by_outcome(measured.where("unfit IS NULL"))


def machine_peak_allocation_job(spark: SparkSession, folder: str) -> DataFrame:
    """The most tasks and requested CPU each machine held at one moment, against its capacity.

    Reads the trace tables in ``folder``.
    """
    return machine_peak_allocation(read_table(spark, folder, "task_events"), read_table(spark, folder, "machine_events"))


def cluster_demand_timeline_job(spark: SparkSession, folder: str) -> DataFrame:
    """Waiting and running tasks at every hour, and the capacity they reserve.

    Reads the trace tables in ``folder``.
    """
    return cluster_demand_timeline(read_table(spark, folder, "task_events"), read_table(spark, folder, "machine_events"))
