"""Entity state and lifecycle: current machine and task state, attempts, run and wait times.

State merges ("latest value by time, ties broken by a rule") are written as
``max`` over structs whose first field is the time, so they are ordinary
aggregates: partial results combine map-side and a state table can be upserted
with the same reduction. Walks along one entity's timeline (runs, waits,
downtime) use windows partitioned by task or machine, whose rows are bounded by
the entity's own event count rather than by a job's size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelens.schemas import (
    EVICT, FAIL, FINISH, HOUR, KILL, LOST, MACHINE_ADD, MACHINE_REMOVE, MACHINE_UPDATE,
    SCHEDULE, SUBMIT, TIME_AFTER_TRACE, TRACE_END,
)
from tracelens.session import fresh_work_dir
from tracelens.sources.state_table import KeyedStateTable
from tracelens.tables import read_table

TASK = ["job_id", "task_index"]
# Hours of the trace timeline: 0 .. LAST_HOUR.
LAST_HOUR = 696


# ---------------------------------------------------------------- machine state

def _machine_rank() -> Column:
    """Tie order at one time: REMOVE over UPDATE over ADD."""
    t = F.col("event_type")
    return (F.when(t == MACHINE_REMOVE, 2).when(t == MACHINE_UPDATE, 1).when(t == MACHINE_ADD, 0)
            .otherwise(-1))


def _latest(value: str) -> Column:
    """Latest non-NULL value among ADD/UPDATE rows, as a (time, value) struct."""
    ok = F.col("event_type").isin(MACHINE_ADD, MACHINE_UPDATE) & F.col(value).isNotNull()
    return F.when(ok, F.struct(F.col("time").alias("t"), F.col(value).alias("v")))


def machine_state_partial(machine_events: DataFrame) -> DataFrame:
    """Mergeable per-machine state of a batch of machine events."""
    return machine_events.groupBy("machine_id").agg(*_machine_state_aggs(
        F.struct("time", _machine_rank().alias("rank"), "event_type"),
        _latest("cpus"), _latest("memory"), _latest("platform_id"), F.lit(1),
    ))


def _machine_state_aggs(last, cpus, memory, platform, events):
    return [
        F.max(last).alias("last"), F.max(cpus).alias("cpus_at"), F.max(memory).alias("memory_at"),
        F.max(platform).alias("platform_at"), F.sum(events).cast("long").alias("events"),
    ]


def merge_machine_state(df: DataFrame) -> DataFrame:
    return df.groupBy("machine_id").agg(*_machine_state_aggs(
        F.col("last"), F.col("cpus_at"), F.col("memory_at"), F.col("platform_at"), F.col("events")))


def machine_state_view(state: DataFrame) -> DataFrame:
    return state.select(
        "machine_id",
        F.col("last.time").alias("last_time"),
        F.col("last.event_type").alias("last_event_type"),
        (F.col("last.event_type") != MACHINE_REMOVE).alias("in_service"),
        F.col("cpus_at.v").alias("cpus"),
        F.col("memory_at.v").alias("memory"),
        F.col("platform_at.v").alias("platform_id"),
        "events",
    )


def machine_current_state(machine_events: DataFrame) -> DataFrame:
    """One row per machine: last event, whether in service, latest known capacity and platform."""
    return machine_state_view(machine_state_partial(machine_events))


def upsert_machine_state(spark: SparkSession, path: str, machine_events: DataFrame, batch_id=None) -> DataFrame:
    """Merge a batch of machine events into the machine state table at ``path``."""
    table = KeyedStateTable(spark, path, ["machine_id"], merge_machine_state)
    state = table.upsert(machine_state_partial(machine_events), batch_id)
    return machine_state_view(state)


MACHINE_CURRENT_STATE_SQL = """
WITH r AS (SELECT *, CASE event_type WHEN 1 THEN 2 WHEN 2 THEN 1 WHEN 0 THEN 0 ELSE -1 END AS rk
           FROM machine_events),
l AS (SELECT machine_id, max(time) AS last_time, count(*) AS events FROM r GROUP BY machine_id),
t AS (SELECT r.machine_id, arg_max(r.event_type, r.rk) AS last_event_type
      FROM r JOIN l ON r.machine_id = l.machine_id AND r.time = l.last_time GROUP BY r.machine_id),
c AS (SELECT machine_id, arg_max(cpus, (time, cpus)) AS cpus FROM r
      WHERE event_type IN (0, 2) AND cpus IS NOT NULL GROUP BY machine_id),
m AS (SELECT machine_id, arg_max(memory, (time, memory)) AS memory FROM r
      WHERE event_type IN (0, 2) AND memory IS NOT NULL GROUP BY machine_id),
p AS (SELECT machine_id, arg_max(platform_id, (time, platform_id)) AS platform_id FROM r
      WHERE event_type IN (0, 2) AND platform_id IS NOT NULL GROUP BY machine_id)
SELECT l.machine_id, l.last_time, t.last_event_type, t.last_event_type <> 1 AS in_service,
       c.cpus, m.memory, p.platform_id, l.events
FROM l JOIN t ON l.machine_id = t.machine_id LEFT JOIN c ON l.machine_id = c.machine_id
LEFT JOIN m ON l.machine_id = m.machine_id LEFT JOIN p ON l.machine_id = p.machine_id
"""


def machine_downtime(machine_events: DataFrame) -> DataFrame:
    """Per machine: distinct REMOVE times and total time removed within the trace.

    A down period starts at a REMOVE while the machine is up (it is up before
    its first row) and ends at the next ADD, or at the end of the trace.
    """
    ev = (machine_events.where(F.col("event_type").isin(MACHINE_ADD, MACHINE_REMOVE))
          .select("machine_id", "time", "event_type").distinct())
    order = F.when(F.col("event_type") == MACHINE_REMOVE, 0).otherwise(1)
    w = Window.partitionBy("machine_id").orderBy("time", "o")
    walked = ev.withColumn("o", order).select(
        "machine_id", "time", "event_type",
        F.lag("event_type").over(w).alias("prev"),
        F.min(F.when(F.col("event_type") == MACHINE_ADD, F.col("time"))).over(
            w.rowsBetween(1, Window.unboundedFollowing)
        ).alias("next_add"),
    )
    is_remove = F.col("event_type") == MACHINE_REMOVE
    starts_down = is_remove & (F.col("prev").isNull() | (F.col("prev") == MACHINE_ADD))
    length = F.greatest(F.coalesce("next_add", F.lit(TRACE_END)) - F.col("time"), F.lit(0))
    return walked.groupBy("machine_id").agg(
        F.count_if(is_remove).alias("removals"),
        F.coalesce(F.sum(F.when(starts_down, length)), F.lit(0)).cast("long").alias("downtime"),
    )


MACHINE_DOWNTIME_SQL = """
WITH e AS (SELECT DISTINCT machine_id, time, event_type FROM machine_events WHERE event_type IN (0, 1)),
o AS (SELECT *, CASE WHEN event_type = 1 THEN 0 ELSE 1 END AS o FROM e),
w AS (SELECT machine_id, time, event_type,
             lag(event_type) OVER (PARTITION BY machine_id ORDER BY time, o) AS prev,
             min(CASE WHEN event_type = 0 THEN time END) OVER (PARTITION BY machine_id ORDER BY time, o
                 ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_add
      FROM o)
SELECT machine_id, count(*) FILTER (WHERE event_type = 1) AS removals,
       CAST(coalesce(sum(CASE WHEN event_type = 1 AND (prev IS NULL OR prev = 0)
                         THEN greatest(coalesce(next_add, 2506200000000) - time, 0) END), 0) AS BIGINT)
         AS downtime
FROM w GROUP BY machine_id
"""


def _ceil_hour(t: Column) -> Column:
    """Index of the first hour boundary at or after ``t`` (exact integer arithmetic)."""
    whole = (t - F.pmod(t, F.lit(HOUR))) / F.lit(HOUR)
    return whole.cast("long") + F.when(F.pmod(t, F.lit(HOUR)) != 0, 1).otherwise(0)


def cluster_capacity_timeline(machine_events: DataFrame) -> DataFrame:
    """Machines in service and their summed CPU and memory at every trace hour.

    Each machine's state is computed at its own event times; a state holds for
    the hours up to the machine's next event time, so the exploded rows number
    at most machines x hours, independent of the job and task volume.
    """
    spark = machine_events.sparkSession
    per_time = machine_events.groupBy("machine_id", "time").agg(
        F.max(_machine_rank()).alias("rank"),
        F.max(_latest("cpus")).alias("c"),
        F.max(_latest("memory")).alias("m"),
    )
    upto = Window.partitionBy("machine_id").orderBy("time").rowsBetween(Window.unboundedPreceding, 0)
    nxt = Window.partitionBy("machine_id").orderBy("time")
    seg = per_time.select(
        "machine_id",
        (F.col("rank") != 2).alias("up"),
        F.max("c").over(upto)["v"].alias("cpus"),
        F.max("m").over(upto)["v"].alias("memory"),
        F.greatest(_ceil_hour(F.col("time")), F.lit(0)).alias("k0"),
        F.least(
            F.coalesce(_ceil_hour(F.lead("time").over(nxt)) - 1, F.lit(LAST_HOUR)), F.lit(LAST_HOUR)
        ).alias("k1"),
    )
    hours = seg.where(F.col("up") & (F.col("k0") <= F.col("k1"))).select(
        F.explode(F.sequence("k0", "k1")).alias("k"), "cpus", "memory"
    )
    per_hour = hours.groupBy("k").agg(
        F.count(F.lit(1)).alias("machines"),
        F.sum("cpus").alias("total_cpus"),
        F.sum("memory").alias("total_memory"),
    )
    spine = spark.range(0, LAST_HOUR + 1).withColumnRenamed("id", "k")
    return spine.join(per_hour, "k", "left").select(
        (F.col("k") * F.lit(HOUR)).alias("hour_start"),
        F.coalesce("machines", F.lit(0)).cast("long").alias("machines"),
        F.coalesce("total_cpus", F.lit(0.0)).alias("total_cpus"),
        F.coalesce("total_memory", F.lit(0.0)).alias("total_memory"),
    )


CLUSTER_CAPACITY_TIMELINE_SQL = """
WITH h AS (SELECT range * 3600000000 AS hour_start FROM range(0, 697)),
r AS (SELECT *, CASE event_type WHEN 1 THEN 2 WHEN 2 THEN 1 WHEN 0 THEN 0 ELSE -1 END AS rk FROM machine_events),
s AS (
  SELECT h.hour_start, r.machine_id,
         max(r.time) AS lt,
         arg_max(r.cpus, (r.time, r.cpus)) FILTER (WHERE r.event_type IN (0, 2) AND r.cpus IS NOT NULL) AS cpus,
         arg_max(r.memory, (r.time, r.memory)) FILTER (WHERE r.event_type IN (0, 2) AND r.memory IS NOT NULL)
           AS memory
  FROM h JOIN r ON r.time <= h.hour_start GROUP BY h.hour_start, r.machine_id
),
st AS (
  SELECT s.hour_start, s.machine_id, s.cpus, s.memory, max(r.rk) AS rk
  FROM s JOIN r ON r.machine_id = s.machine_id AND r.time = s.lt GROUP BY 1, 2, 3, 4
)
SELECT h.hour_start, count(st.machine_id) FILTER (WHERE st.rk <> 2) AS machines,
       coalesce(sum(st.cpus) FILTER (WHERE st.rk <> 2), 0) AS total_cpus,
       coalesce(sum(st.memory) FILTER (WHERE st.rk <> 2), 0) AS total_memory
FROM h LEFT JOIN st ON h.hour_start = st.hour_start GROUP BY h.hour_start
"""


# ---------------------------------------------------------------- task state

def _mask_types(mask: str) -> Column:
    """Ascending event types whose bit is set in an integer bitmask column."""
    return F.expr(f"filter(sequence(0, 30), i -> (({mask} >> i) & 1) = 1)")


def task_state_partial(task_events: DataFrame) -> DataFrame:
    """Mergeable per-task state: latest time, event-type bitmask at it, last placement, rows."""
    kind, placed = F.col("event_type"), F.col("event_type") == SCHEDULE
    rows = task_events.select(
        *TASK,
        F.col("time").alias("last_time"),
        F.when(kind.between(0, 30), F.expr("shiftleft(1, event_type)")).otherwise(
            F.raise_error(F.concat(F.lit("event type out of range: "), kind.cast("string")))).alias("mask"),
        F.when(placed, F.col("time")).alias("placed_time"),
        F.when(placed, F.col("machine_id")).alias("placed_machine"),
        F.lit(1).cast("long").alias("events"),
    )
    return merge_task_state(rows)


def merge_task_state(df: DataFrame) -> DataFrame:
    """Merge partial states. What holds at the latest time and at the last placement are rows of their own,
    grouped by time first, so that all columns are plain and hash aggregates do."""
    latest = F.struct(F.col("last_time").alias("at"), "mask", F.lit(False).alias("placed"),
                      F.lit(None).cast("long").alias("machine"), "events")
    placement = F.struct(F.col("placed_time").alias("at"), F.lit(None).cast("int").alias("mask"),
                         F.lit(True).alias("placed"), F.col("placed_machine").alias("machine"),
                         F.lit(0).cast("long").alias("events"))
    parts = df.select(*TASK, F.explode(F.when(F.col("placed_time").isNull(), F.array(latest))
                                       .otherwise(F.array(latest, placement))).alias("s")).select(*TASK, "s.*")
    per_time = parts.groupBy(*TASK, "at", "placed").agg(
        F.bit_or("mask").alias("mask"), F.max("machine").alias("machine"), F.sum("events").alias("events"))
    latest_at, placed_at = F.when(~F.col("placed"), F.col("at")), F.when(F.col("placed"), F.col("at"))
    return per_time.groupBy(*TASK).agg(
        F.max(latest_at).alias("last_time"),
        F.max_by("mask", latest_at).alias("mask"),
        F.max(placed_at).alias("placed_time"),
        F.max_by("machine", placed_at).alias("placed_machine"),
        F.sum("events").cast("long").alias("events"),
    )


def task_state_view(state: DataFrame) -> DataFrame:
    return state.select(
        *TASK, "last_time", _mask_types("mask").alias("last_event_types"),
        F.col("placed_machine").alias("last_machine_id"), "events",
    )


def task_final_state(task_events: DataFrame) -> DataFrame:
    """One row per task: latest time, event types at it, machine of the last placement, rows.

    The last placement is the latest SCHEDULE row (the largest machine id among tied rows); its
    machine may be NULL.
    """
    return task_state_view(task_state_partial(task_events))


def upsert_task_state(spark: SparkSession, path: str, task_events: DataFrame, batch_id=None) -> DataFrame:
    """Merge a batch of task events into the task state table at ``path``."""
    table = KeyedStateTable(spark, path, TASK, merge_task_state)
    return task_state_view(table.upsert(task_state_partial(task_events), batch_id))


TASK_FINAL_STATE_SQL = """
WITH l AS (SELECT job_id, task_index, max(time) AS last_time, count(*) AS events FROM task_events GROUP BY 1, 2),
t AS (SELECT e.job_id, e.task_index, list_sort(list_distinct(list(e.event_type))) AS last_event_types
      FROM task_events e JOIN l ON e.job_id = l.job_id AND e.task_index = l.task_index AND e.time = l.last_time
      GROUP BY 1, 2),
p AS (SELECT job_id, task_index, max(time) AS time FROM task_events WHERE event_type = 1 GROUP BY 1, 2),
s AS (SELECT e.job_id, e.task_index, max(e.machine_id) AS last_machine_id
      FROM task_events e JOIN p ON e.job_id = p.job_id AND e.task_index = p.task_index AND e.time = p.time
      WHERE e.event_type = 1 GROUP BY 1, 2)
SELECT l.job_id, l.task_index, l.last_time, t.last_event_types, s.last_machine_id, l.events
FROM l JOIN t ON l.job_id = t.job_id AND l.task_index = t.task_index
LEFT JOIN s ON l.job_id = s.job_id AND l.task_index = s.task_index
"""


def task_attempts(task_events: DataFrame) -> DataFrame:
    """Per task, distinct rows of each lifecycle event and distinct placement machines."""
    ev = task_events.distinct()
    t = F.col("event_type")
    names = [("submits", SUBMIT), ("schedules", SCHEDULE), ("evictions", EVICT), ("failures", FAIL),
             ("finishes", FINISH), ("kills", KILL), ("losses", LOST)]
    per = ev.groupBy(*TASK).agg(
        *[F.count_if(t == code).alias(n) for n, code in names],
        F.count_distinct(F.when(t == SCHEDULE, F.col("machine_id"))).alias("machines"),
    )
    return per.withColumn("resubmitted", F.col("submits") > 1)


TASK_ATTEMPTS_SQL = """
SELECT job_id, task_index,
       count(*) FILTER (WHERE event_type = 0) AS submits, count(*) FILTER (WHERE event_type = 1) AS schedules,
       count(*) FILTER (WHERE event_type = 2) AS evictions, count(*) FILTER (WHERE event_type = 3) AS failures,
       count(*) FILTER (WHERE event_type = 4) AS finishes, count(*) FILTER (WHERE event_type = 5) AS kills,
       count(*) FILTER (WHERE event_type = 6) AS losses,
       count(DISTINCT machine_id) FILTER (WHERE event_type = 1) AS machines,
       count(*) FILTER (WHERE event_type = 0) > 1 AS resubmitted
FROM (SELECT DISTINCT * FROM task_events) GROUP BY job_id, task_index
"""


def _owned_ends(starts: DataFrame, ends: DataFrame) -> DataFrame:
    """Attach each end row to the latest start at or before it (a start sorts before an end at one time).

    ``starts``: (job, task, time); ``ends``: (job, task, time, flag). Returns per
    (job, task, start): the earliest owned end time and the flag's max at that time.
    """
    timeline = starts.select(*TASK, "time", F.lit(0).alias("kind"), F.lit(False).alias("flag")).unionByName(
        ends.select(*TASK, "time", F.lit(1).alias("kind"), "flag")
    )
    w = Window.partitionBy(*TASK).orderBy("time", "kind").rowsBetween(Window.unboundedPreceding, 0)
    owned = timeline.withColumn("start", F.last(F.when(F.col("kind") == 0, F.col("time")), True).over(w))
    at = (owned.where((F.col("kind") == 1) & F.col("start").isNotNull())
          .groupBy(*TASK, "start", "time").agg(F.max("flag").alias("flag")))
    return at.groupBy(*TASK, "start").agg(
        F.min("time").alias("end"), F.min_by("flag", "time").alias("flag")
    )


def run_time_by_priority(task_events: DataFrame) -> DataFrame:
    """Per priority of the SCHEDULE row: runs, finished runs, mean and max run time.

    A run lasts from a SCHEDULE row to the task's first terminal row (EVICT to
    LOST) at or after it and before its next placement. Runs are the distinct
    SCHEDULE rows; the ends need only the distinct (task, time, kind) tuples.
    """
    runs = task_events.where(F.col("event_type") == SCHEDULE).distinct().select(*TASK, "time", "priority")
    starts = runs.select(*TASK, "time").distinct()
    ends = task_events.where(F.col("event_type").between(EVICT, LOST)).select(
        *TASK, "time", (F.col("event_type") == FINISH).alias("flag")).distinct()
    done = _owned_ends(starts, ends).where(F.col("end") != TIME_AFTER_TRACE)
    j = runs.join(done, [runs["job_id"] == done["job_id"], runs["task_index"] == done["task_index"],
                         runs["time"] == done["start"]])
    length = (done["end"] - runs["time"])
    return j.groupBy(runs["priority"]).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(done["flag"]).alias("finished_runs"),
        F.avg(length).alias("mean_run_time"),
        F.max(length).alias("max_run_time"),
    )


RUN_TIME_BY_PRIORITY_SQL = """
WITH e AS (SELECT DISTINCT * FROM task_events),
s AS (SELECT * FROM e WHERE event_type = 1),
st AS (SELECT DISTINCT job_id, task_index, time FROM s),
nx AS (SELECT job_id, task_index, time,
              lead(time) OVER (PARTITION BY job_id, task_index ORDER BY time) AS next_time FROM st),
en AS (SELECT nx.job_id, nx.task_index, nx.time AS start, min(t.time) AS "end"
       FROM nx JOIN e t ON t.job_id = nx.job_id AND t.task_index = nx.task_index
       WHERE t.event_type BETWEEN 2 AND 6 AND t.time >= nx.time AND (nx.next_time IS NULL OR t.time < nx.next_time)
       GROUP BY 1, 2, 3),
fl AS (SELECT en.*, bool_or(t.event_type = 4) AS fin
       FROM en JOIN e t ON t.job_id = en.job_id AND t.task_index = en.task_index AND t.time = en."end"
       WHERE t.event_type BETWEEN 2 AND 6 GROUP BY ALL)
SELECT s.priority, count(*) AS runs, count(*) FILTER (WHERE fl.fin) AS finished_runs,
       avg(fl."end" - s.time) AS mean_run_time, max(fl."end" - s.time) AS max_run_time
FROM s JOIN fl ON s.job_id = fl.job_id AND s.task_index = fl.task_index AND s.time = fl.start
WHERE fl."end" <> 9223372036854775807
GROUP BY s.priority
"""


def pending_time_by_class(task_events: DataFrame) -> DataFrame:
    """Per class of the SUBMIT row: placed and unplaced submits, mean and max wait to placement."""
    subs = task_events.where(F.col("event_type") == SUBMIT).distinct().select(*TASK, "time", "scheduling_class")
    starts = subs.select(*TASK, "time").distinct()
    ends = task_events.where(F.col("event_type") == SCHEDULE).select(
        *TASK, "time", F.lit(False).alias("flag")).distinct()
    placed = _owned_ends(starts, ends)
    j = subs.where(~F.col("time").isin(0, TIME_AFTER_TRACE)).join(
        placed, [subs["job_id"] == placed["job_id"], subs["task_index"] == placed["task_index"],
                 subs["time"] == placed["start"]], "left")
    wait = placed["end"] - subs["time"]
    return j.groupBy(subs["scheduling_class"]).agg(
        F.count(placed["end"]).alias("placed"),
        F.count_if(placed["end"].isNull()).alias("unplaced"),
        F.avg(wait).alias("mean_wait"),
        F.max(wait).alias("max_wait"),
    )


PENDING_TIME_BY_CLASS_SQL = """
WITH e AS (SELECT DISTINCT * FROM task_events),
s AS (SELECT * FROM e WHERE event_type = 0),
st AS (SELECT DISTINCT job_id, task_index, time FROM s),
nx AS (SELECT job_id, task_index, time,
              lead(time) OVER (PARTITION BY job_id, task_index ORDER BY time) AS next_time FROM st),
pl AS (SELECT nx.job_id, nx.task_index, nx.time AS start, min(t.time) AS placed_at
       FROM nx JOIN e t ON t.job_id = nx.job_id AND t.task_index = nx.task_index
       WHERE t.event_type = 1 AND t.time >= nx.time AND (nx.next_time IS NULL OR t.time < nx.next_time)
       GROUP BY 1, 2, 3)
SELECT s.scheduling_class, count(pl.placed_at) AS placed, count(*) FILTER (WHERE pl.placed_at IS NULL) AS unplaced,
       avg(pl.placed_at - s.time) AS mean_wait, max(pl.placed_at - s.time) AS max_wait
FROM s LEFT JOIN pl ON s.job_id = pl.job_id AND s.task_index = pl.task_index AND s.time = pl.start
WHERE s.time NOT IN (0, 9223372036854775807)
GROUP BY s.scheduling_class
"""


def machine_current_state_job(spark: SparkSession, folder: str, state_path: str | None = None) -> DataFrame:
    """Upsert the machine log into a machine state table and return the current state."""
    path = state_path or fresh_work_dir(spark, "machine_state")
    return upsert_machine_state(spark, path, read_table(spark, folder, "machine_events"))


def machine_downtime_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per machine: distinct REMOVE times and total time removed within the trace.

    Reads the trace tables in ``folder``.
    """
    return machine_downtime(read_table(spark, folder, "machine_events"))


def cluster_capacity_timeline_job(spark: SparkSession, folder: str) -> DataFrame:
    """Machines in service and their summed CPU and memory at every trace hour, over the trace tables in ``folder``."""
    return cluster_capacity_timeline(read_table(spark, folder, "machine_events"))


def task_final_state_job(spark: SparkSession, folder: str, state_path: str | None = None) -> DataFrame:
    """Upsert the task log into a task state table and return the current state."""
    path = state_path or fresh_work_dir(spark, "task_state")
    return upsert_task_state(spark, path, read_table(spark, folder, "task_events"))


def task_attempts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per task, distinct rows of each lifecycle event and distinct placement machines.

    Reads the trace tables in ``folder``.
    """
    return task_attempts(read_table(spark, folder, "task_events"))


def run_time_by_priority_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per priority of the SCHEDULE row: runs, finished runs, mean and max run time.

    Reads the trace tables in ``folder``.
    """
    return run_time_by_priority(read_table(spark, folder, "task_events"))


def pending_time_by_class_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per class of the SUBMIT row: placed and unplaced submits, mean and max wait to placement.

    Reads the trace tables in ``folder``.
    """
    return pending_time_by_class(read_table(spark, folder, "task_events"))


def task_resubmission_delay(task_events: DataFrame) -> DataFrame:
    """Per class and kind (EVICT or FAIL): events, those followed by a new SUBMIT, mean and max delay.

    Over distinct rows; a SUBMIT at the same time as the eviction or failure
    counts (delay 0). The walk is per task, ordered by time.
    """
    hits = (task_events.where(F.col("event_type").isin(EVICT, FAIL)).distinct()
            .select(*TASK, "time", "event_type", "scheduling_class", F.lit(0).alias("o")))
    submits = (task_events.where(F.col("event_type") == SUBMIT).select(*TASK, "time").distinct()
               .select(*TASK, "time", F.lit(SUBMIT).alias("event_type"),
                       F.lit(None).cast("int").alias("scheduling_class"), F.lit(1).alias("o")))
    w = Window.partitionBy(*TASK).orderBy("time", "o").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    walked = hits.unionByName(submits).withColumn(
        "next_submit", F.min(F.when(F.col("o") == 1, F.col("time"))).over(w))
    hit = walked.where(F.col("o") == 0)
    delay = F.col("next_submit") - F.col("time")
    return hit.groupBy("scheduling_class", "event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.count("next_submit").alias("resubmitted"),
        F.avg(delay).alias("mean_delay"),
        F.max(delay).alias("max_delay"),
    )


TASK_RESUBMISSION_DELAY_SQL = """
WITH e AS (SELECT DISTINCT * FROM task_events),
h AS (SELECT a.scheduling_class, a.event_type, a.job_id, a.task_index, a.time,
             (SELECT min(s.time) FROM e s WHERE s.job_id = a.job_id AND s.task_index = a.task_index
                AND s.event_type = 0 AND s.time >= a.time) AS next_submit
      FROM e a WHERE a.event_type IN (2, 3))
SELECT scheduling_class, event_type, count(*) AS events, count(next_submit) AS resubmitted,
       avg(next_submit - time) AS mean_delay, max(next_submit - time) AS max_delay
FROM h GROUP BY 1, 2
"""


def task_resubmission_delay_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per class and kind (EVICT or FAIL): events, those followed by a new SUBMIT, mean and max delay.

    Reads the trace tables in ``folder``.
    """
    return task_resubmission_delay(read_table(spark, folder, "task_events"))
