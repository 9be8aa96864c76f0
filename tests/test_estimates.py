"""Estimating queries against their exact counterparts and stated error bounds, on the sf0.01 tables."""

import math
import os

import pytest
from pyspark.sql import functions as F

from tracelens.plans import peaks, placement, usage
from tracelens.tables import read_table


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    return read_table(spark, folder, "task_events"), read_table(spark, folder, "task_usage")


def within(est, exact, rel=0.15):
    return math.floor(exact * (1 - rel)) <= est <= math.ceil(exact * (1 + rel))


def test_job_machine_spread_and_single_machine_jobs(tables):
    ev, _ = tables
    est = {r[0]: r for r in placement.job_machine_spread(ev).collect()}
    exact = {r[0]: r for r in placement.job_machine_spread(ev, exact=True).collect()}
    assert est.keys() == exact.keys()
    for j, (_, total, m) in exact.items():
        assert est[j][1] == total
        assert (est[j][2] == 0) if m == 0 else within(est[j][2], m)
    (s_est, n_est, _), = placement.single_machine_jobs(ev).collect()
    (s_ex, n_ex, _), = placement.single_machine_jobs(ev, exact=True).collect()
    assert n_est == n_ex and abs(s_est - s_ex) <= 0.01 * n_ex + 1


def _rank_ok(values, v, p):
    n = len(values)
    lo = sum(1 for x in values if x < v) + 1
    hi = sum(1 for x in values if x <= v)
    return lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_estimated_peak_thresholds_are_allowed(spark, tables):
    ev, us = tables
    t_cpu, t_mem = (us.select(c).first()[0] for c in peaks.peak_thresholds(us))
    cpu = [r[0] for r in us.select("cpu_rate").where("cpu_rate IS NOT NULL").collect()]
    mem = [r[0] for r in us.select("canonical_memory_usage").where("canonical_memory_usage IS NOT NULL").collect()]
    assert t_cpu in set(cpu) and t_mem in set(mem)
    assert _rank_ok(cpu, t_cpu, 0.9) and _rank_ok(mem, t_mem, 0.9)
    got = peaks.resource_peaks(us).count()
    assert got == us.where((F.col("cpu_rate") >= t_cpu) | (F.col("canonical_memory_usage") >= t_mem)).count()
    (total, hit, _), = peaks.peak_evictions(ev, us).collect()
    (total_x, _, _), = peaks.peak_evictions(ev, us, exact=True).collect()
    assert total == total_x and 0 <= hit <= total


def test_per_machine_estimates(tables):
    _, us = tables
    exact = {r[0]: (r[1], r[2], r[3]) for r in us.groupBy("machine_id").agg(
        F.count(F.lit(1)), F.count_distinct("job_id"), F.count_distinct("job_id", "task_index")).collect()}
    for m, rows, j, t in usage.machine_job_diversity_approx(us).collect():
        assert rows == exact[m][0] and within(j, exact[m][1]) and within(t, exact[m][2]) and t <= rows
    vals = {}
    for m, v in us.select("machine_id", "cpu_rate").where("cpu_rate IS NOT NULL").collect():
        vals.setdefault(m, []).append(v)
    for m, n, p50, p90 in usage.machine_cpu_quantiles_approx(us).collect():
        if n == 0:
            assert p50 is None and p90 is None
            continue
        assert n == len(vals[m]) and p50 <= p90
        for v, p in ((p50, 0.5), (p90, 0.9)):
            lo = sum(1 for x in vals[m] if x < v) + 1
            hi = sum(1 for x in vals[m] if x <= v)
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1


def test_heavy_jobs_and_hourly_users(tables):
    ev, us = tables
    n = us.count()
    counts = sorted((r[1] for r in us.groupBy("job_id").count().collect()), reverse=True)
    kth = counts[min(9, len(counts) - 1)]
    exact = {r[0]: r[1] for r in us.groupBy("job_id").count().collect()}
    got = usage.heavy_jobs_approx(us).collect()
    assert len(got) == min(10, len(counts))
    for j, est in got:
        assert abs(est - exact[j]) <= 0.001 * n and exact[j] >= kth - 0.002 * n
    listed = {j for j, _ in got}
    assert all(j in listed for j, c in exact.items() if c > kth + 0.002 * n)
    users = {r[0]: r[1] for r in ev.where("user IS NOT NULL AND time <> 9223372036854775807").groupBy(
        (F.col("time") - F.pmod("time", F.lit(3600000000))).alias("w")).agg(F.count_distinct("user")).collect()}
    for w, events, est in usage.distinct_users_per_hour_approx(ev).collect():
        assert within(est, users[w])
