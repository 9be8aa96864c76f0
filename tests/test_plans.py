"""Plan shape and laws on the small trace tables: no Python in the hot path, no pair blow-ups, pruned scans."""

import contextlib
import io
import os
import re

import pytest
from pyspark.sql import functions as F

from tracelens.plans import capacity, diagnosis, peaks, placement, usage, workload
from tracelens.sources import lines
from tracelens.sources.state_table import KeyedStateTable
from tracelens.tables import read_table


def plan(df):
    """The physical plan text as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_core_plans_have_no_python_udf_or_cartesian(spark, folder):
    ev, us = read_table(spark, folder, "task_events"), read_table(spark, folder, "task_usage")
    me = read_table(spark, folder, "machine_events")
    for df in (workload.eviction_rate(ev), workload.failure_rate(ev), capacity.lost_capacity(me),
               usage.request_usage_correlation(ev, us), usage.completion_time_by_priority(ev, us),
               peaks.peak_evictions(ev, us), placement.job_machine_spread(ev)):
        p = plan(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in p


def test_scans_read_only_needed_columns(spark, folder):
    ev = read_table(spark, folder, "task_events")
    p = plan(workload.eviction_rate(ev))
    assert "ReadSchema: struct<job_id:bigint,task_index:int,event_type:int,scheduling_class:int>" in p
    assert p.count("FileScan parquet") == 1


def test_rates_and_lost_capacity_scan_once(spark, folder):
    ev, me = read_table(spark, folder, "task_events"), read_table(spark, folder, "machine_events")
    assert plan(workload.failure_rate(ev)).count("FileScan parquet") == 1
    p = plan(capacity.lost_capacity(me))
    assert p.count("FileScan parquet") == 1 and "Window" not in p


def test_cpi_by_load_reads_measurements_once_and_shuffles_them_by_machine(spark, folder):
    us, me = read_table(spark, folder, "task_usage"), read_table(spark, folder, "machine_events")
    p = plan(diagnosis.cpi_by_machine_load(us, me))
    assert len(re.findall("ReadSchema: struct<.*cpu_rate", p)) == 1
    assert "window_start" not in "".join(re.findall("Exchange .*", p))


def test_state_versions_of_one_schema_share_a_scan_and_a_join(spark, scratch):
    """The last version has a wider type and is read by itself."""
    table, touched = KeyedStateTable(spark, f"{scratch}/v=9/s", ["k"]), spark.createDataFrame([(1,), (2,), (None,)], "k int")
    for batch in range(3):
        state = table.upsert(spark.createDataFrame([(1, batch), (None, batch), (7, batch)], "k int, v int"), batch)
    p = plan(state.join(touched, "k", "left_semi"))
    assert p.count("FileScan parquet") == 1 and p.count("LeftSemi") == 1
    state = table.upsert(spark.createDataFrame([(1, 1 << 40)], "k int, v long"))
    assert plan(state).count("FileScan parquet") == 2
    assert {tuple(r) for r in state.collect()} == {(1, 1 << 40), (None, 2), (7, 2)}


def test_filters_reach_the_scan(spark, folder):
    ev = read_table(spark, folder, "task_events")
    p = plan(ev.where(F.col("event_type") == 2).select("machine_id"))
    assert "PushedFilters: [IsNotNull(event_type), EqualTo(event_type,2)]" in p


def test_class_counts_sum_to_rows_and_rates_are_percentages(spark, folder):
    ev = read_table(spark, folder, "task_events")
    n = ev.count()
    r = workload.class_rates(ev).collect()
    assert sum(x["total_tasks"] for x in r) == n
    for x in r:
        assert 0 <= x["eviction_rate"] <= 100 and 0 <= x["failure_rate"] <= 100
        assert x["evicted_tasks"] <= x["total_tasks"]


def test_exact_results_do_not_depend_on_partitioning(spark, folder):
    ev, us = read_table(spark, folder, "task_events"), read_table(spark, folder, "task_usage")
    base = sorted(tuple(r) for r in peaks.peak_evictions(ev, us, exact=True).collect())
    spread = sorted(tuple(r) for r in placement.single_machine_jobs(ev, exact=True).collect())
    for n in (1, 5):
        assert sorted(tuple(r) for r in peaks.peak_evictions(ev.repartition(n), us.repartition(n),
                                                             exact=True).collect()) == base
        assert sorted(tuple(r) for r in placement.single_machine_jobs(ev.repartition(n), exact=True)
                      .collect()) == spread


def test_estimates_within_their_bounds(spark, folder):
    ev, us = read_table(spark, folder, "task_events"), read_table(spark, folder, "task_usage")
    est = {r["job_id"]: r["unique_machines"] for r in placement.job_machine_spread(ev).collect()}
    exact = {r["job_id"]: r["unique_machines"] for r in placement.job_machine_spread(ev, exact=True).collect()}
    for j, e in exact.items():
        assert (est[j] == 0) == (e == 0)
        assert abs(est[j] - e) <= 0.15 * e + 1
    approx = {r["metric"]: r for r in usage.usage_quantiles_approx(us).collect()}
    ex = {r["metric"]: r for r in usage.usage_quantiles_exact(us).collect()}
    for m, r in ex.items():
        vals = sorted(x[0] for x in us.select(m).where(F.col(m).isNotNull()).collect())
        n = len(vals)
        assert approx[m]["n"] == r["n"] == n
        for col, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = approx[m][col]
            lo = sum(1 for x in vals if x < v) + 1
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1


def test_hot_job_is_spread_by_its_tasks_before_grouping(spark, folder):
    ev, us = read_table(spark, folder, "task_events"), read_table(spark, folder, "task_usage")
    assert re.search(r"hashpartitioning\(scheduling_class#\d+, job_id#\d+L, task_index#\d+",
                     plan(workload.eviction_rate(ev)))
    spread = plan(placement.job_machine_spread(ev, exact=True))
    assert re.search(r"hashpartitioning\(job_id#\d+L, machine_id#\d+L", spread)
    p = plan(usage.completion_time_by_priority(ev, us))
    assert re.search(r"partial_count", p) and "job_id" in p


def test_a_third_of_rows_in_one_job_gives_the_same_answer(spark):
    rows = [(0, 7, t, 1 + t % 5, 2 if t % 9 == 0 else 1, t % 3) for t in range(600)]
    rows += [(0, j, 0, 1, 2 if j % 4 == 0 else 1, j % 3) for j in range(1200)]
    ev = spark.createDataFrame(rows, "time long, job_id long, task_index int, machine_id long, "
                                     "event_type int, scheduling_class int")
    got = {r[0]: r[1:] for r in workload.eviction_rate(ev).collect()}
    for c in range(3):
        mine = [r for r in rows if r[5] == c]
        evicted = {(r[1], r[2]) for r in mine if r[4] == 2}
        assert got[c][0] == len(mine) and got[c][1] == len(evicted)


def test_quarantine_splits_each_line_once(spark):
    shard_lines = spark.createDataFrame([("task_events/part-00000-of-00500.csv.gz", 1, "1,,x")], "file string, line_no long, line string")
    rejected = lines.quarantine(lines.classify(shard_lines))
    assert rejected._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
    assert [r.reason for r in rejected.collect()] == ["field_count"]
