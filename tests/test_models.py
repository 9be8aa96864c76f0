"""Models on made-up tasks whose structure is known: two resource groups, and a clear eviction rule."""

import random

from pyspark.sql import functions as F

from tracelens.plans.models import eviction_risk_model, held_out_auc, task_usage_clusters


def test_clusters_separate_distinct_resource_profiles(spark):
    rng = random.Random(1)
    rows = []
    for task in range(60):
        heavy = task % 2 == 0
        for k in range(5):
            cpu = (0.8 if heavy else 0.05) + rng.random() * 0.01
            cpi = None if k == 0 and task % 7 == 0 else (3.0 if heavy else 1.0)
            rows.append((task * 300, task * 300 + 300, 1, task, 1, cpu, 0.5 if heavy else 0.1, cpi))
    usage = spark.createDataFrame(rows, "start_time long, end_time long, job_id long, task_index int, "
                                        "machine_id long, cpu_rate double, canonical_memory_usage double, "
                                        "cycles_per_instruction double")
    got = task_usage_clusters(usage, k=2).collect()
    assert len(got) == 60
    by_group = {}
    for r in got:
        by_group.setdefault(r["task_index"] % 2, set()).add(r["cluster"])
    assert len(by_group[0]) == 1 and len(by_group[1]) == 1 and by_group[0] != by_group[1]


def test_eviction_risk_learns_a_priority_rule(spark):
    rng = random.Random(2)
    rows = []
    for task in range(600):
        prio = rng.randint(0, 11)
        evicted = prio < 4
        rows.append((0, task, 0, prio, 1, 0.1 * rng.random(), 0.1 * rng.random()))
        rows.append((5, task, 2 if evicted else 4, prio, 1, 0.1, 0.1))
    ev = spark.createDataFrame(rows, "time long, task_index int, event_type int, priority int, "
                                     "scheduling_class int, cpu_request double, memory_request double")
    ev = ev.withColumn("job_id", (F.col("task_index") % 30).cast("long"))
    scored = eviction_risk_model(ev)
    assert scored.count() == 600
    assert held_out_auc(scored) > 0.95
