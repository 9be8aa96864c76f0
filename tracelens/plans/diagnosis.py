"""What slows tasks down or interrupts them: stragglers, removed machines and busy machines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelens.plans.capacity import initial_rows
from tracelens.plans.lifecycle import MACHINE_CURRENT_STATE_SQL, machine_current_state
from tracelens.plans.runs import EXACT, TASK, TASK_RUN_LEDGER_SQL, task_runs
from tracelens.plans.usage import usage_window
from tracelens.schemas import FINISH, MACHINE_REMOVE, TIME_AFTER_TRACE
from tracelens.session import ensure_rdd_checkpoint_dir
from tracelens.tables import read_table

#: A straggler ran longer than this many times its job's median.
FACTOR = 1.5
#: Leading binary digits by which run times are grouped in search of a median.
LEADING_BITS = 9


def job_medians(tasks: DataFrame) -> DataFrame:
    """Per job of (``job_id``, ``run_time``), ``finished_tasks`` and the lower median ``job_median``.

    Run times are first counted by their leading binary digits. That tells which of these few groups holds the
    median, and only its values are put in order, so that no task sorts a whole job.
    """
    dropped = F.expr(f"greatest(length(bin(run_time)) - {LEADING_BITS}, 0)")
    leading = F.call_function("shiftleft", F.call_function("shiftright", "run_time", dropped), dropped)
    counted = tasks.groupBy("job_id", "run_time", leading.alias("leading")).agg(F.count("*").alias("n"))
    so_far = Window.partitionBy("job_id").orderBy("leading").rowsBetween(Window.unboundedPreceding, 0)
    groups = (counted.groupBy("job_id", "leading").agg(F.sum("n").alias("size"))
              .withColumn("through", F.sum("size").over(so_far))
              .withColumn("finished_tasks", F.sum("size").over(Window.partitionBy("job_id"))))
    place = F.expr("(finished_tasks + 1) div 2") - (F.col("through") - F.col("size"))
    middle = groups.withColumn("place", place).where("place BETWEEN 1 AND size").select("job_id", "leading", "place", "finished_tasks")
    in_order = Window.partitionBy("job_id").orderBy("run_time").rowsBetween(Window.unboundedPreceding, 0)
    return (counted.join(middle, ["job_id", "leading"]).withColumn("through", F.sum("n").over(in_order))
            .where("through >= place").groupBy("job_id")
            .agg(F.min("run_time").alias("job_median"), F.first("finished_tasks").alias("finished_tasks")))


def straggler_tasks(task_events: DataFrame, factor: float = FACTOR) -> DataFrame:
    """Tasks whose longest finished run took more than ``factor`` times the median of their job's tasks.

    ``runs`` counts all runs of the task; ``slowdown`` is NULL where the median is 0.
    """
    ensure_rdd_checkpoint_dir(task_events.sparkSession)
    finished = (F.col("end_type") == FINISH) & (F.col("end_time") != TIME_AFTER_TRACE)
    tasks = (task_runs(task_events).groupBy(*TASK).agg(
        F.max(F.when(finished, F.col("end_time") - F.col("start_time"))).alias("run_time"), F.count("*").alias("runs"))
        .where("run_time IS NOT NULL").checkpoint())
    return tasks.join(job_medians(tasks), "job_id").where(F.col("run_time") > factor * F.col("job_median")).select(
        *TASK, "run_time", "job_median",
        F.when(F.col("job_median") != 0, F.col("run_time") / F.col("job_median")).alias("slowdown"), "finished_tasks", "runs")


STRAGGLER_TASKS_SQL = """
WITH l AS (""" + TASK_RUN_LEDGER_SQL + """),
t AS (SELECT job_id, task_index, count(*) AS runs,
             max(end_time - start_time) FILTER (WHERE end_type = 4 AND end_time <> 9223372036854775807) AS run_time
      FROM l GROUP BY ALL),
f AS (SELECT *, count(*) OVER (PARTITION BY job_id) AS finished_tasks,
             row_number() OVER (PARTITION BY job_id ORDER BY run_time) AS place FROM t WHERE run_time IS NOT NULL),
m AS (SELECT job_id, run_time AS job_median FROM f WHERE place = (finished_tasks + 1) // 2)
SELECT f.job_id, f.task_index, f.run_time, m.job_median, f.run_time / nullif(m.job_median, 0) AS slowdown,
       f.finished_tasks, f.runs
FROM f JOIN m USING (job_id) WHERE f.run_time > 1.5 * m.job_median
"""


def machine_removal_impact(task_events: DataFrame, machine_events: DataFrame) -> DataFrame:
    """Per removal of a machine, the runs it interrupted, their requested CPU, and how soon the tasks were placed again.

    A run is hit by the first removal after its start, if it lasts until then. Runs and removals of a machine are
    put in one order of time, from which each run reads the next removal; removals that hit nothing are kept.
    """
    runs = task_runs(task_events).where("machine_id IS NOT NULL").select(
        "machine_id", F.col("start_time").alias("at"), F.lit(None).cast("long").alias("removal"),
        F.struct(F.coalesce("end_time", "next_start").alias("stop"), "next_start", "end_type",
                 F.coalesce("cpu_request", F.lit(0.0)).cast(EXACT).alias("cpu")).alias("run"))
    removals = (machine_events.where(F.col("event_type") == MACHINE_REMOVE).select("machine_id", F.col("time").alias("at")).distinct()
                .select("machine_id", "at", F.col("at").alias("removal"), F.lit(None).cast(runs.schema["run"].dataType).alias("run")))
    # at equal times a run comes first: a removal at its start doesn't hit it
    later = Window.partitionBy("machine_id").orderBy(F.desc("at"), F.col("run").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    met = runs.unionByName(removals).withColumn("removal", F.last("removal", True).over(later))
    lasts = F.col("run.stop").isNull() | (F.col("run.stop") >= F.col("removal"))
    hits = met.where(F.col("run").isNull() | (F.col("removal").isNotNull() & lasts))
    # a removal without a time meets no run and stays without one
    own = F.when(F.col("run").isNull(), F.col("at")).otherwise(F.col("removal"))
    return hits.groupBy("machine_id", own.alias("removal_time")).agg(
        F.count("run").alias("hit_tasks"), F.coalesce(F.sum("run.cpu"), F.lit(0)).cast("double").alias("cpu_hit"),
        F.count_if(F.col("run.end_type") == FINISH).alias("finished_tasks"), F.count("run.next_start").alias("resumed_tasks"),
        F.avg(F.col("run.next_start") - F.col("removal")).alias("mean_resume_delay"))


MACHINE_REMOVAL_IMPACT_SQL = """
WITH d AS (SELECT DISTINCT machine_id, time AS removal_time FROM machine_events WHERE event_type = 1),
l AS (""" + TASK_RUN_LEDGER_SQL + """),
s AS (SELECT job_id, task_index, machine_id, time, coalesce(max(cpu_request), 0) AS cpu
      FROM task_events WHERE event_type = 1 GROUP BY ALL),
r AS (SELECT l.*, s.cpu, coalesce(l.end_time, (SELECT min(x.time) FROM s x WHERE x.job_id = l.job_id
                                               AND x.task_index = l.task_index AND x.time > l.start_time)) AS stop
      FROM l JOIN s ON s.job_id = l.job_id AND s.task_index = l.task_index AND s.machine_id = l.machine_id
        AND s.time = l.start_time),
h AS (SELECT r.job_id, r.task_index, r.machine_id, r.start_time, r.cpu, r.end_type, min(d.removal_time) AS removal_time
      FROM r JOIN d ON d.machine_id = r.machine_id AND r.start_time < d.removal_time
        AND (r.stop IS NULL OR r.stop >= d.removal_time) GROUP BY ALL),
n AS (SELECT h.*, (SELECT min(x.time) FROM s x WHERE x.job_id = h.job_id AND x.task_index = h.task_index
                   AND x.time >= h.removal_time) - h.removal_time AS delay FROM h)
SELECT d.machine_id, d.removal_time, count(n.job_id) AS hit_tasks, coalesce(sum(n.cpu), 0) AS cpu_hit,
       count(*) FILTER (WHERE n.end_type = 4) AS finished_tasks, count(n.delay) AS resumed_tasks,
       avg(n.delay) AS mean_resume_delay
FROM d LEFT JOIN n ON n.machine_id = d.machine_id AND n.removal_time = d.removal_time GROUP BY ALL
"""


def cpi_by_machine_load(task_usage: DataFrame, machine_events: DataFrame) -> DataFrame:
    """Cycles per instruction by how loaded the machine was, in tenths of its first CPU capacity.

    ``relative_cpi`` sets each measurement against the mean of its job on machines of the same platform. The
    measurements are shuffled once, by machine, which serves their load as well as the machine's capacity. After that
    only their sums per job, platform and band are needed.
    """
    usage = task_usage.select("machine_id", usage_window("start_time").alias("window_start"), "job_id", "cpu_rate",
                              F.col("cycles_per_instruction").alias("cpi"))
    machines = machine_current_state(machine_events).select("machine_id", "platform_id").join(
        initial_rows(machine_events).groupBy("machine_id").agg(F.max("cpus").alias("capacity")), "machine_id", "left")
    cpu = F.sum("cpu_rate").over(Window.partitionBy("machine_id", "window_start"))
    load = F.col("cpu") / F.nullif(F.col("capacity"), F.lit(0.0))
    placed = usage.repartition("machine_id").withColumn("cpu", cpu).join(machines, "machine_id", "left").withColumn(
        "load_band", F.floor(10 * F.round(load, 6)))
    sums = placed.groupBy("job_id", "platform_id", "load_band").agg(
        F.count("*").alias("usage_rows"), F.sum("cpi").alias("cpi"), F.count("cpi").alias("measured"))
    same = Window.partitionBy("job_id", "platform_id")
    usual = F.sum("cpi").over(same) / F.nullif(F.sum("measured").over(same), F.lit(0))
    compared = F.col("usual") != 0
    return sums.withColumn("usual", usual).groupBy("load_band").agg(
        F.sum("usage_rows").alias("usage_rows"), (F.sum("cpi") / F.nullif(F.sum("measured"), F.lit(0))).alias("mean_cpi"),
        (F.sum(F.when(compared, F.col("cpi") / F.col("usual")))
         / F.nullif(F.sum(F.when(compared, F.col("measured"))), F.lit(0))).alias("relative_cpi"))


CPI_BY_MACHINE_LOAD_SQL = """
WITH f AS (SELECT machine_id, min(time) AS t FROM machine_events WHERE event_type = 0 GROUP BY 1),
c AS (SELECT m.machine_id, max(m.cpus) AS capacity FROM machine_events m
      JOIN f ON m.machine_id = f.machine_id AND m.time = f.t WHERE m.event_type = 0 GROUP BY 1),
s AS (""" + MACHINE_CURRENT_STATE_SQL + """),
u AS (SELECT u.job_id, u.cycles_per_instruction AS cpi, s.platform_id, c.capacity,
             sum(u.cpu_rate) OVER (PARTITION BY u.machine_id, floor((u.start_time - 600000000) / 300000000.0)) AS cpu
      FROM task_usage u LEFT JOIN c ON c.machine_id = u.machine_id LEFT JOIN s ON s.machine_id = u.machine_id),
v AS (SELECT CAST(floor(10 * round(cpu / nullif(capacity, 0), 6)) AS BIGINT) AS load_band, cpi,
             avg(cpi) OVER (PARTITION BY job_id, platform_id) AS usual FROM u)
SELECT load_band, count(*) AS usage_rows, avg(cpi) AS mean_cpi, avg(cpi / nullif(usual, 0)) AS relative_cpi
FROM v GROUP BY 1
"""


def straggler_tasks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tasks that ran much longer than the other tasks of their job.

    Reads the trace tables in ``folder``.
    """
    return straggler_tasks(read_table(spark, folder, "task_events"))


def machine_removal_impact_job(spark: SparkSession, folder: str) -> DataFrame:
    """What every removal of a machine interrupted, and how soon it went on elsewhere.

    Reads the trace tables in ``folder``.
    """
    return machine_removal_impact(read_table(spark, folder, "task_events"), read_table(spark, folder, "machine_events"))


def cpi_by_machine_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whether tasks need more cycles per instruction on busy machines.

    Reads the trace tables in ``folder``.
    """
    return cpi_by_machine_load(read_table(spark, folder, "task_usage"), read_table(spark, folder, "machine_events"))
