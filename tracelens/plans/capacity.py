"""Machine capacity: CPU distribution, lost capacity and initial machine rows.

"Machines" in the distribution are machine event rows: nothing is deduplicated
(``machine_count_by_cpus`` counts machines). The lost-capacity analysis sums the CPUs at each
machine's first REMOVE against those at its first ADD, ignoring downtime,
re-adds and later removals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.functions import percentage
from tracelens.operators.breakdown import share_breakdown
from tracelens.operators.first_rows import earliest_per_key, sum_at_earliest
from tracelens.schemas import MACHINE_ADD, MACHINE_REMOVE
from tracelens.session import fresh_work_dir
from tracelens.sources.sinks import write_result
from tracelens.tables import read_table


def cpu_distribution(machine_events: DataFrame) -> DataFrame:
    """Event rows per CPU capacity value; NULL cpus is its own row."""
    return machine_events.groupBy("cpus").count()


CPU_DISTRIBUTION_SQL = """
SELECT cpus, count(*) AS count FROM machine_events GROUP BY cpus
"""


def cpu_distribution_preview(machine_events: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of the distribution by capacity, NULL first."""
    return cpu_distribution(machine_events).orderBy(F.col("cpus").asc_nulls_first()).limit(n)


CPU_DISTRIBUTION_PREVIEW_SQL = """
SELECT cpus, count(*) AS count FROM machine_events GROUP BY cpus
ORDER BY cpus ASC NULLS FIRST LIMIT 20
"""


def lost_capacity(machine_events: DataFrame) -> DataFrame:
    """One row: CPUs at first ADD, CPUs at first REMOVE, and the lost percentage.

    Per machine and event type, every row at the earliest time of that type is
    summed (ties and repeats included). A sum over no value is NULL.
    """
    firsts = sum_at_earliest(
        machine_events.where(F.col("event_type").isin(MACHINE_ADD, MACHINE_REMOVE)),
        ["machine_id", "event_type"],
        "cpus",
    )
    totals = firsts.agg(
        F.sum(F.when(F.col("event_type") == MACHINE_ADD, F.col("cpus"))).alias("total_cpu_capacity"),
        F.sum(F.when(F.col("event_type") == MACHINE_REMOVE, F.col("cpus"))).alias("lost_cpu_capacity"),
    )
    return totals.select(
        "total_cpu_capacity",
        "lost_cpu_capacity",
        percentage("lost_cpu_capacity", "total_cpu_capacity").alias("percentage_lost"),
    )


LOST_CAPACITY_SQL = """
WITH first_time AS (
  SELECT machine_id, event_type, min(time) AS t FROM machine_events
  WHERE event_type IN (0, 1) GROUP BY machine_id, event_type
), totals AS (
  SELECT sum(CASE WHEN e.event_type = 0 THEN e.cpus END) AS total_cpu_capacity,
         sum(CASE WHEN e.event_type = 1 THEN e.cpus END) AS lost_cpu_capacity
  FROM machine_events e JOIN first_time f
    ON e.machine_id = f.machine_id AND e.event_type = f.event_type AND e.time = f.t
)
SELECT total_cpu_capacity, lost_cpu_capacity,
       CASE WHEN total_cpu_capacity <> 0 THEN 100 * lost_cpu_capacity / total_cpu_capacity END
         AS percentage_lost
FROM totals
"""


def lost_capacity_breakdown(machine_events: DataFrame) -> DataFrame:
    """Two rows behind the lost-capacity chart: available and lost CPU, with shares."""
    lc = lost_capacity(machine_events)
    t, lost = F.col("total_cpu_capacity"), F.col("lost_cpu_capacity")
    known = t.isNotNull() & lost.isNotNull()
    return share_breakdown(
        lc,
        [
            ("Computation at 100% Availability", F.when(known, t - lost)),
            ("Lost CPU Capacity", F.when(known, lost)),
        ],
        t,
    )


LOST_CAPACITY_BREAKDOWN_SQL = """
WITH lc AS (""" + LOST_CAPACITY_SQL + """),
s AS (
  SELECT 'Computation at 100% Availability' AS label,
         CASE WHEN lost_cpu_capacity IS NOT NULL THEN total_cpu_capacity - lost_cpu_capacity END AS value,
         total_cpu_capacity AS t FROM lc
  UNION ALL
  SELECT 'Lost CPU Capacity',
         CASE WHEN total_cpu_capacity IS NOT NULL THEN lost_cpu_capacity END, total_cpu_capacity FROM lc
), v AS (SELECT label, value, CASE WHEN t <> 0 THEN 100 * value / t END AS share FROM s)
SELECT label, value, share, printf('%.2f%%', round(share, 2)) AS share_text FROM v
"""


def initial_rows(machine_events: DataFrame) -> DataFrame:
    """Every ADD row at its machine's earliest ADD time (ties and repeats kept)."""
    return earliest_per_key(machine_events.where(F.col("event_type") == MACHINE_ADD), ["machine_id"])


MACHINE_INITIAL_ROWS_SQL = """
SELECT m.* FROM machine_events m
JOIN (SELECT machine_id, min(time) AS t FROM machine_events WHERE event_type = 0 GROUP BY machine_id) f
  ON m.machine_id = f.machine_id AND m.time = f.t
WHERE m.event_type = 0
"""


def machine_count_by_cpus(machine_events: DataFrame) -> DataFrame:
    """Distinct machines per CPU capacity at their first ADD."""
    firsts = initial_rows(machine_events).select("cpus", "machine_id").distinct()
    return firsts.groupBy("cpus").agg(F.count(F.lit(1)).alias("machines"))


MACHINE_COUNT_BY_CPUS_SQL = """
WITH f AS (SELECT machine_id, min(time) AS t FROM machine_events WHERE event_type = 0 GROUP BY machine_id)
SELECT m.cpus, count(DISTINCT m.machine_id) AS machines
FROM machine_events m JOIN f ON m.machine_id = f.machine_id AND m.time = f.t
WHERE m.event_type = 0 GROUP BY m.cpus
"""


def capacity_by_platform(machine_events: DataFrame) -> DataFrame:
    """Machines and initial CPU and memory per platform, over distinct initial rows."""
    firsts = initial_rows(machine_events).distinct()
    return firsts.groupBy("platform_id").agg(
        F.count_distinct("machine_id").alias("machines"),
        F.sum("cpus").alias("total_cpus"),
        F.sum("memory").alias("total_memory"),
    )


CAPACITY_BY_PLATFORM_SQL = """
WITH f AS (SELECT machine_id, min(time) AS t FROM machine_events WHERE event_type = 0 GROUP BY machine_id),
r AS (SELECT DISTINCT m.* FROM machine_events m JOIN f ON m.machine_id = f.machine_id AND m.time = f.t
      WHERE m.event_type = 0)
SELECT platform_id, count(DISTINCT machine_id) AS machines, sum(cpus) AS total_cpus,
       sum(memory) AS total_memory
FROM r GROUP BY platform_id
"""


def cpu_distribution_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Compute the CPU distribution and store it as a Parquet result table."""
    out = out or fresh_work_dir(spark, "cpu_distribution")
    return write_result(cpu_distribution(read_table(spark, folder, "machine_events")), out)


def cpu_distribution_preview_job(spark: SparkSession, folder: str) -> DataFrame:
    """The first ``n`` rows of the distribution by capacity, NULL first, over the trace tables in ``folder``."""
    return cpu_distribution_preview(read_table(spark, folder, "machine_events"))


def lost_capacity_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row: CPUs at first ADD, CPUs at first REMOVE, and the lost percentage.

    Reads the trace tables in ``folder``.
    """
    return lost_capacity(read_table(spark, folder, "machine_events"))


def lost_capacity_breakdown_job(spark: SparkSession, folder: str) -> DataFrame:
    """Two rows behind the lost-capacity chart: available and lost CPU, with shares.

    Reads the trace tables in ``folder``.
    """
    return lost_capacity_breakdown(read_table(spark, folder, "machine_events"))


def machine_initial_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every ADD row at its machine's earliest ADD time, over the trace tables in ``folder``."""
    return initial_rows(read_table(spark, folder, "machine_events"))


def machine_count_by_cpus_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct machines per CPU capacity at their first ADD, over the trace tables in ``folder``."""
    return machine_count_by_cpus(read_table(spark, folder, "machine_events"))


def capacity_by_platform_job(spark: SparkSession, folder: str) -> DataFrame:
    """Machines and initial CPU and memory per platform, over distinct initial rows.

    Reads the trace tables in ``folder``.
    """
    return capacity_by_platform(read_table(spark, folder, "machine_events"))
