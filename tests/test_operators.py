"""Operators against brute-force versions on small inputs the tests build, odd rows included."""

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import assert_same_rows
from tracelens import schemas
from tracelens.operators.correlation import paired_correlations
from tracelens.operators.first_rows import earliest_per_key, sum_at_earliest
from tracelens.operators.quantiles import exact_quantiles, rank_of
from tracelens.operators.range_join import points_in_intervals
from tracelens.operators.topk import top_k
from tracelens.plans import blocks


def brute_quantile(values, p):
    vals = sorted(v for v in values if v is not None)
    if not vals:
        return None
    return vals[rank_of(p, len(vals)) - 1]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-50, 50).map(lambda i: i / 4.0),
                          st.floats(-1e6, 1e6, allow_nan=False)), min_size=0, max_size=60),
       st.sampled_from([3, 50, 10000, 10 ** 7]))
def test_exact_quantiles_equal_sorted_position(spark, values, accuracy):
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(3)
    probs = [0.01, 0.5, 0.9, 0.99, 1.0]
    got = exact_quantiles(df, ["x"], probs, buckets=4, accuracy=accuracy)
    for p in probs:
        assert got[("x", p)] == brute_quantile(values, p)


def test_exact_quantiles_many_repeats_and_narrow_ranges(spark):
    rng = random.Random(3)
    values = [0.5] * 500 + [0.5 + 1e-12 * i for i in range(50)] + [rng.random() for _ in range(300)] + [None] * 20
    df = spark.createDataFrame([(v, -v if v is not None else None) for v in values], "a double, b double")
    got = exact_quantiles(df, ["a", "b"], [0.5, 0.9], buckets=8)
    for p in (0.5, 0.9):
        assert got[("a", p)] == brute_quantile(values, p)
        assert got[("b", p)] == brute_quantile([-v if v is not None else None for v in values], p)


def test_exact_quantiles_independent_of_partitioning(spark):
    rows = [(float(i % 97),) for i in range(2000)]
    base = exact_quantiles(spark.createDataFrame(rows, "x double"), ["x"], [0.9])
    for n in (1, 4, 16):
        df = spark.createDataFrame(rows, "x double").repartition(n)
        assert exact_quantiles(df, ["x"], [0.9]) == base


def brute_pairs(points, intervals):
    return sorted(
        (k, t, s, e) for k, t in points for k2, s, e in intervals if k == k2 and s <= t <= e
    )


def test_points_in_intervals_equals_brute_force(spark):
    rng = random.Random(5)
    points = [(rng.randint(1, 3), rng.randint(0, 5000)) for _ in range(150)] + [(None, 10), (1, 300), (1, 600)]
    intervals = []
    for _ in range(120):
        s = rng.randint(0, 5000)
        intervals.append((rng.randint(1, 3), s, s + rng.choice([0, 1, 299, 300, 301, 900, 4000])))
    intervals += [(1, 0, 300), (1, 300, 600), (2, 500, 100), (None, 0, 10)]  # swapped and NULL-keyed rows
    p = spark.createDataFrame(points, "k long, t long")
    iv = spark.createDataFrame(intervals, "k long, s long, e long")
    got = sorted(tuple(r) for r in points_in_intervals(p, iv, ["k"], "t", "s", "e", 300)
                 .select("k", "t", "s", "e").collect())
    assert got == brute_pairs([x for x in points if x[0] is not None], intervals)


def test_paired_correlation_equals_correlation_over_the_join(spark):
    rng = random.Random(9)
    left = [(rng.randint(1, 20), rng.random() * 10) for _ in range(300)] + [(7, 5.0)] * 40
    right = [(rng.randint(1, 25), rng.random() + k / 3) for k in range(200)]
    a = spark.createDataFrame(left, "k int, x double")
    b = spark.createDataFrame(right, "k int, y double")
    got = paired_correlations(a, b, ["k"], [("x", "y", "c")]).first()["c"]
    want = a.join(b, "k").agg(F.corr("x", "y")).first()[0]
    assert got == pytest.approx(want, rel=1e-9, abs=1e-12)


def test_paired_correlation_undefined_cases(spark):
    a = spark.createDataFrame([(1, 2.0), (2, 2.0)], "k int, x double")
    b = spark.createDataFrame([(1, 1.0), (2, 3.0)], "k int, y double")
    assert paired_correlations(a, b, ["k"], [("x", "y", "c")]).first()["c"] is None
    one = spark.createDataFrame([(1, 1.0)], "k int, x double")
    assert paired_correlations(one, b, ["k"], [("x", "y", "c")]).first()["c"] is None


def test_paired_correlation_is_stable_on_near_constant_data(spark):
    base = 1e9
    left = [(i % 10, base + (i % 3) * 1e-3) for i in range(200)]
    right = [(i % 10, base + (i % 7) * 1e-3) for i in range(150)]
    a = spark.createDataFrame(left, "k int, x double")
    b = spark.createDataFrame(right, "k int, y double")
    got = paired_correlations(a, b, ["k"], [("x", "y", "c")]).first()["c"]
    xs = [(x, y) for k, x in left for k2, y in right if k == k2]
    mx = sum(x for x, _ in xs) / len(xs)
    my = sum(y for _, y in xs) / len(xs)
    sxy = sum((x - mx) * (y - my) for x, y in xs)
    sxx = sum((x - mx) ** 2 for x, _ in xs)
    syy = sum((y - my) ** 2 for _, y in xs)
    assert got == pytest.approx(sxy / math.sqrt(sxx * syy), abs=1e-6)


def test_earliest_per_key_keeps_ties_and_repeats(spark):
    df = spark.createDataFrame(
        [(1, 5, 1.0), (1, 5, 1.0), (1, 5, 2.0), (1, 9, 4.0), (2, 3, None), (2, 3, 1.0), (3, None, 1.0)],
        "k int, time long, v double")
    got = sorted((tuple(r) for r in earliest_per_key(df, ["k"]).collect()), key=str)
    assert got == sorted([(1, 5, 1.0), (1, 5, 1.0), (1, 5, 2.0), (2, 3, None), (2, 3, 1.0)], key=str)
    sums = sorted(tuple(r) for r in sum_at_earliest(df, ["k"], "v").collect())
    assert sums == [(1, 4.0), (2, 1.0)]


def test_top_k_ranks_by_order(spark):
    df = spark.createDataFrame([(i, i % 5) for i in range(50)], "id int, v int")
    got = [tuple(r) for r in top_k(df, [F.col("v").desc(), F.col("id").asc()], 3).orderBy("rank").collect()]
    assert got == [(1, 4, 4), (2, 9, 4), (3, 14, 4)]


def test_estimated_quantile_is_ranked_without_a_shuffle_of_values(spark, scratch):
    usage = spark.range(1000).select(*[
        (F.col("id").cast("double") if name in ("cpu_rate", "canonical_memory_usage") else F.lit(None)).cast(kind).alias(name)
        for name, kind, _ in schemas.COLUMNS["task_usage"]])
    usage.write.parquet(f"{scratch}/task_usage.parquet")
    ranked = blocks.approx_quantile_job(spark, scratch)
    assert "Join" not in ranked._jdf.queryExecution().optimizedPlan().toString()
    assert_same_rows([tuple(r) for r in ranked.collect()],
                     [(m, 1000, 899.0, 899.0, True) for m in ("cpu_rate", "canonical_memory_usage")])
