"""Resource peaks and the evictions that happen during them.

A peak is one task's usage row whose CPU rate or memory use reaches the 90th
percentile of that metric over all usage rows (not a machine total). An
eviction is "during a peak" when some peak row on the same machine covers its
time, both interval ends inclusive; the peak need not belong to the evicted
task. Simultaneous evictions on one machine count once among peak evictions
but separately in the total.

Thresholds are estimated (``percentile_approx``, a lazy scalar subquery) or
exact (``exact_quantiles``). The machine-level reading sums load per machine and
5-minute window instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.functions import percentage, usage_window
from tracelens.operators.breakdown import share_breakdown
from tracelens.operators.quantiles import approx_quantile, exact_quantiles
from tracelens.operators.range_join import points_in_intervals
from tracelens.plans.usage import machine_load_windows
from tracelens.schemas import EVICT, FIVE_MINUTES, TIME_AFTER_TRACE
from tracelens.session import ensure_rdd_checkpoint_dir
from tracelens.tables import read_table

CPU, MEM = "cpu_rate", "canonical_memory_usage"


def peak_thresholds(task_usage: DataFrame, p: float = 0.9, exact: bool = False):
    """(CPU threshold, memory threshold) as Columns: literals when exact, scalar subqueries otherwise."""
    if exact:
        q = exact_quantiles(task_usage, [CPU, MEM], [p])
        return F.lit(q[(CPU, p)]).cast("double"), F.lit(q[(MEM, p)]).cast("double")
    return (
        task_usage.select(approx_quantile(CPU, p)).scalar(),
        task_usage.select(approx_quantile(MEM, p)).scalar(),
    )


def peak_rows(task_usage: DataFrame, p: float = 0.9, exact: bool = False) -> DataFrame:
    """Usage rows (all columns) reaching either threshold; a NULL metric fails only its own test."""
    t_cpu, t_mem = peak_thresholds(task_usage, p, exact)
    return task_usage.where((F.col(CPU) >= t_cpu) | (F.col(MEM) >= t_mem))


def resource_peaks(task_usage: DataFrame, p: float = 0.9, exact: bool = False) -> DataFrame:
    """Machine and interval of every peak usage row (repeats kept)."""
    return peak_rows(task_usage, p, exact).select("machine_id", "start_time", "end_time")


RESOURCE_PEAKS_EXACT_SQL = """
WITH c AS (SELECT cpu_rate AS x, row_number() OVER (ORDER BY cpu_rate) AS rn, count(*) OVER () AS n
           FROM task_usage WHERE cpu_rate IS NOT NULL),
m AS (SELECT canonical_memory_usage AS x, row_number() OVER (ORDER BY canonical_memory_usage) AS rn,
             count(*) OVER () AS n FROM task_usage WHERE canonical_memory_usage IS NOT NULL),
t AS (SELECT (SELECT x FROM c WHERE rn = ceil(0.9 * n)) AS tc, (SELECT x FROM m WHERE rn = ceil(0.9 * n)) AS tm)
SELECT u.machine_id, u.start_time, u.end_time FROM task_usage u, t
WHERE u.cpu_rate >= t.tc OR u.canonical_memory_usage >= t.tm
"""


def _eviction_points(task_events: DataFrame) -> DataFrame:
    """EVICT rows grouped by (machine, time): row count and distinct evicted tasks."""
    ev = task_events.where(F.col("event_type") == EVICT)
    per_task = ev.groupBy("machine_id", "time", "job_id", "task_index").agg(F.count(F.lit(1)).alias("rows"))
    return per_task.groupBy("machine_id", "time").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("evicted_tasks")
    )


def _peak_intervals(task_usage: DataFrame, p: float, exact: bool) -> DataFrame:
    """Distinct peak intervals per machine with how many peak rows share them."""
    return resource_peaks(task_usage, p, exact).groupBy("machine_id", "start_time", "end_time").agg(
        F.count(F.lit(1)).alias("peak_rows")
    )


def _matches(points: DataFrame, intervals: DataFrame) -> DataFrame:
    """Per covered (machine, time) point: covering peak rows and evicted tasks."""
    pairs = points_in_intervals(
        points.where(F.col("machine_id").isNotNull()), intervals,
        ["machine_id"], "time", "start_time", "end_time", FIVE_MINUTES,
    )
    return pairs.groupBy("machine_id", "time").agg(
        F.sum("peak_rows").alias("covering_peaks"), F.max("evicted_tasks").alias("evicted_tasks")
    )


def peak_eviction_matches(task_events: DataFrame, task_usage: DataFrame, p: float = 0.9,
                          exact: bool = True) -> DataFrame:
    """Each (machine, time) eviction covered by a peak: covering peak rows and evicted tasks."""
    return _matches(_eviction_points(task_events), _peak_intervals(task_usage, p, exact))


PEAK_EVICTION_MATCHES_SQL = """
WITH c AS (SELECT cpu_rate AS x, row_number() OVER (ORDER BY cpu_rate) AS rn, count(*) OVER () AS n
           FROM task_usage WHERE cpu_rate IS NOT NULL),
m AS (SELECT canonical_memory_usage AS x, row_number() OVER (ORDER BY canonical_memory_usage) AS rn,
             count(*) OVER () AS n FROM task_usage WHERE canonical_memory_usage IS NOT NULL),
t AS (SELECT (SELECT x FROM c WHERE rn = ceil(0.9 * n)) AS tc, (SELECT x FROM m WHERE rn = ceil(0.9 * n)) AS tm),
p AS (SELECT u.machine_id, u.start_time, u.end_time FROM task_usage u, t
      WHERE u.cpu_rate >= t.tc OR u.canonical_memory_usage >= t.tm),
e AS (SELECT machine_id, time, count(DISTINCT (job_id, task_index)) AS evicted_tasks
      FROM task_events WHERE event_type = 2 AND machine_id IS NOT NULL GROUP BY machine_id, time)
SELECT e.machine_id, e.time, count(*) AS covering_peaks, max(e.evicted_tasks) AS evicted_tasks
FROM e JOIN p ON e.machine_id = p.machine_id AND e.time BETWEEN p.start_time AND p.end_time
GROUP BY e.machine_id, e.time
"""


PEAK_EVICTION_PAIRS_SQL = """
WITH p AS (SELECT machine_id, start_time, end_time, count(*) AS peak_rows FROM (""" + RESOURCE_PEAKS_EXACT_SQL + """)
           GROUP BY 1, 2, 3),
e AS (SELECT DISTINCT machine_id, time FROM task_events WHERE event_type = 2 AND machine_id IS NOT NULL)
SELECT e.machine_id, e.time, p.start_time, p.end_time, p.peak_rows
FROM e JOIN p ON e.machine_id = p.machine_id AND e.time BETWEEN p.start_time AND p.end_time
"""


def peak_evictions(task_events: DataFrame, task_usage: DataFrame, p: float = 0.9,
                   exact: bool = False) -> DataFrame:
    """One row: all EVICT rows, distinct (machine, time) evictions inside a peak, and their share."""
    points = _eviction_points(task_events).select("machine_id", "time", "rows")
    pairs = points_in_intervals(points, _peak_intervals(task_usage, p, exact), ["machine_id"], "time", "start_time",
                                "end_time", FIVE_MINUTES, how="left")
    flagged = pairs.groupBy("machine_id", "time").agg(
        F.max("rows").alias("rows"), F.max(F.col("peak_rows").isNotNull()).alias("hit"))
    agg = flagged.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("total_evictions"),
        F.count_if(F.col("hit") & F.col("machine_id").isNotNull()).alias("peak_evictions"),
    )
    return agg.withColumn("correlation_percentage", percentage("peak_evictions", "total_evictions"))


PEAK_EVICTIONS_EXACT_SQL = """
WITH c AS (SELECT cpu_rate AS x, row_number() OVER (ORDER BY cpu_rate) AS rn, count(*) OVER () AS n
           FROM task_usage WHERE cpu_rate IS NOT NULL),
m AS (SELECT canonical_memory_usage AS x, row_number() OVER (ORDER BY canonical_memory_usage) AS rn,
             count(*) OVER () AS n FROM task_usage WHERE canonical_memory_usage IS NOT NULL),
t AS (SELECT (SELECT x FROM c WHERE rn = ceil(0.9 * n)) AS tc, (SELECT x FROM m WHERE rn = ceil(0.9 * n)) AS tm),
p AS (SELECT u.machine_id, u.start_time, u.end_time FROM task_usage u, t
      WHERE u.cpu_rate >= t.tc OR u.canonical_memory_usage >= t.tm),
hit AS (SELECT DISTINCT e.machine_id, e.time FROM task_events e JOIN p
          ON e.machine_id = p.machine_id AND e.time BETWEEN p.start_time AND p.end_time
        WHERE e.event_type = 2),
tot AS (SELECT count(*) AS total_evictions FROM task_events WHERE event_type = 2)
SELECT tot.total_evictions, (SELECT count(*) FROM hit) AS peak_evictions,
       CASE WHEN tot.total_evictions > 0 THEN 100 * (SELECT count(*) FROM hit) / tot.total_evictions END
         AS correlation_percentage
FROM tot
"""


def peak_eviction_breakdown(task_events: DataFrame, task_usage: DataFrame, p: float = 0.9) -> DataFrame:
    """Two rows behind the peak-eviction chart: evictions during peaks and the others."""
    pe = peak_evictions(task_events, task_usage, p, exact=True)
    e, hit = F.col("total_evictions"), F.col("peak_evictions")
    return share_breakdown(pe, [("Evictions During Peaks", hit), ("Other Evictions", e - hit)], e)


PEAK_EVICTION_BREAKDOWN_SQL = """
WITH pe AS (""" + PEAK_EVICTIONS_EXACT_SQL + """),
s AS (SELECT 'Evictions During Peaks' AS label, peak_evictions AS value, total_evictions AS e FROM pe
      UNION ALL SELECT 'Other Evictions', total_evictions - peak_evictions, total_evictions FROM pe),
v AS (SELECT label, CAST(value AS BIGINT) AS value, CASE WHEN e <> 0 THEN 100 * value / e END AS share FROM s)
SELECT label, value, share, CASE WHEN share IS NOT NULL THEN printf('%.2f%%', round(share, 2)) END AS share_text
FROM v
"""


def machine_peak_evictions(task_events: DataFrame, task_usage: DataFrame, p: float = 0.9) -> DataFrame:
    """Evictions while their machine's 5-minute summed CPU load is in the top tenth of windows.

    The window table is checkpointed once: the exact threshold search and the
    final join both read it.
    """
    ensure_rdd_checkpoint_dir(task_usage.sparkSession)
    windows = machine_load_windows(task_usage).select("machine_id", "window_start", "cpu_rate_sum").checkpoint()
    t = exact_quantiles(windows, ["cpu_rate_sum"], [p])[("cpu_rate_sum", p)]
    peaks = windows.where(F.col("cpu_rate_sum") >= F.lit(t).cast("double")).select(
        "machine_id", "window_start", F.lit(True).alias("hit")
    )
    pts = _eviction_points(task_events).withColumn(
        "window_start",
        F.when(F.col("machine_id").isNotNull() & (F.col("time") != TIME_AFTER_TRACE), usage_window("time")),
    )
    flagged = pts.join(peaks, ["machine_id", "window_start"], "left")
    agg = flagged.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("total_evictions"),
        F.count_if(F.col("hit")).alias("peak_evictions"),
    )
    return agg.withColumn("percentage", percentage("peak_evictions", "total_evictions"))


MACHINE_PEAK_EVICTIONS_SQL = """
WITH w AS (
  SELECT machine_id,
         CAST(600000000 + floor((start_time - 600000000) / 300000000.0) * 300000000 AS BIGINT) AS window_start,
         sum(cpu_rate) AS s
  FROM task_usage GROUP BY 1, 2
), r AS (SELECT s, row_number() OVER (ORDER BY s) AS rn, count(*) OVER () AS n FROM w WHERE s IS NOT NULL),
t AS (SELECT (SELECT s FROM r WHERE rn = ceil(0.9 * n)) AS th),
pk AS (SELECT w.machine_id, w.window_start FROM w, t WHERE w.s >= t.th),
e AS (SELECT DISTINCT machine_id, time FROM task_events
      WHERE event_type = 2 AND machine_id IS NOT NULL AND time <> 9223372036854775807),
hit AS (SELECT e.* FROM e JOIN pk ON e.machine_id = pk.machine_id
          AND pk.window_start = CAST(600000000 + floor((e.time - 600000000) / 300000000.0) * 300000000 AS BIGINT)),
tot AS (SELECT count(*) AS total_evictions FROM task_events WHERE event_type = 2)
SELECT tot.total_evictions, (SELECT count(*) FROM hit) AS peak_evictions,
       CASE WHEN tot.total_evictions > 0 THEN 100 * (SELECT count(*) FROM hit) / tot.total_evictions END
         AS percentage
FROM tot
"""


def _ev(spark, folder):
    return read_table(spark, folder, "task_events")


def _us(spark, folder):
    return read_table(spark, folder, "task_usage")


def resource_peaks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Machine and interval of every peak usage row (repeats kept), over the trace tables in ``folder``."""
    return resource_peaks(_us(spark, folder))


def resource_peaks_exact_job(spark: SparkSession, folder: str) -> DataFrame:
    """Peak usage rows by the exact 90th percentiles of CPU rate and memory use."""
    return resource_peaks(_us(spark, folder), exact=True)


def peak_evictions_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row: all EVICT rows, distinct (machine, time) evictions inside a peak, and their share.

    Reads the trace tables in ``folder``.
    """
    return peak_evictions(_ev(spark, folder), _us(spark, folder))


def peak_evictions_exact_job(spark: SparkSession, folder: str) -> DataFrame:
    """Evictions inside a peak on their machine, peaks by exact thresholds."""
    return peak_evictions(_ev(spark, folder), _us(spark, folder), exact=True)


def peak_eviction_matches_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each (machine, time) eviction covered by a peak: covering peak rows and evicted tasks.

    Reads the trace tables in ``folder``.
    """
    return peak_eviction_matches(_ev(spark, folder), _us(spark, folder))


def peak_eviction_breakdown_job(spark: SparkSession, folder: str) -> DataFrame:
    """Two rows behind the peak-eviction chart: evictions during peaks and the others.

    Reads the trace tables in ``folder``.
    """
    return peak_eviction_breakdown(_ev(spark, folder), _us(spark, folder))


def machine_peak_evictions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Evictions while their machine's 5-minute summed CPU load is in the top tenth of windows.

    Reads the trace tables in ``folder``.
    """
    return machine_peak_evictions(_ev(spark, folder), _us(spark, folder))
