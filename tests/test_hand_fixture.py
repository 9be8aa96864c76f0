"""The core analyses on the hand-made trace, against answers worked out by hand."""

import pytest

import hand_fixture
from helpers import assert_same_rows
from tracelens.plans import capacity, peaks, placement, usage, workload


@pytest.fixture(scope="module")
def t(spark):
    return hand_fixture.tables(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_cpu_distribution_counts_event_rows(t):
    assert_same_rows(rows(capacity.cpu_distribution(t["machine_events"])),
                     [(None, 1), (0.25, 2), (0.5, 5), (1.0, 1)])


def test_lost_capacity_sums_tied_first_rows(t):
    assert_same_rows(rows(capacity.lost_capacity(t["machine_events"])), [(2.0, 0.5, 25.0)])


def test_jobs_and_tasks_by_class(t):
    assert_same_rows(rows(workload.jobs_by_class(t["job_events"])), [(None, 1), (0, 2), (1, 1), (2, 1)])
    assert_same_rows(rows(workload.tasks_by_class(t["task_events"])), [(None, 1), (0, 6), (1, 4), (2, 1)])


def test_eviction_rate_counts_distinct_tasks_and_guards_null_class(t):
    assert_same_rows(rows(workload.eviction_rate(t["task_events"])),
                     [(None, 1, 0, 0.0), (0, 6, 2, 100 * 2 / 6), (1, 4, 0, 0.0), (2, 1, 0, 0.0)])


def test_job_machine_spread_and_single_machine_jobs(t):
    for exact in (False, True):
        assert_same_rows(rows(placement.job_machine_spread(t["task_events"], exact)),
                         [(2, 4, 1), (3, 1, 0), (4, 1, 0), (6000000001, 6, 3)])
        assert_same_rows(rows(placement.single_machine_jobs(t["task_events"], exact)), [(1, 4, 25.0)])


def test_request_usage_correlation_reads_null_as_zero(t):
    (cpu, mem), = rows(usage.request_usage_correlation(t["task_events"], t["task_usage"]))
    assert cpu == pytest.approx(-0.163093, abs=1e-6)
    assert mem == pytest.approx(0.422701, abs=1e-6)


def test_resource_peaks_inclusive_thresholds(t):
    for exact in (False, True):
        assert_same_rows(rows(peaks.resource_peaks(t["task_usage"], exact=exact)),
                         [(1, 0, 300), (1, 300, 600), (2, 300, 450)])


def test_peak_evictions_counts_simultaneous_evictions_once(t):
    for exact in (False, True):
        assert_same_rows(rows(peaks.peak_evictions(t["task_events"], t["task_usage"], exact=exact)),
                         [(4, 1, 25.0)])


def test_completion_time_by_priority_matches_machine(t):
    assert_same_rows(rows(usage.completion_time_by_priority(t["task_events"], t["task_usage"])),
                     [(0, 100.0), (9, 225.0)])


def test_failure_rate_counts_rows(t):
    assert_same_rows(rows(workload.failure_rate(t["task_events"])),
                     [(None, 1, 0, 0.0), (0, 6, 0, 0.0), (1, 4, 2, 50.0), (2, 1, 0, 0.0)])


def test_breakdowns_and_labels(t):
    assert_same_rows(rows(capacity.lost_capacity_breakdown(t["machine_events"])),
                     [("Computation at 100% Availability", 1.5, 75.0, "75.00%"),
                      ("Lost CPU Capacity", 0.5, 25.0, "25.00%")])
    assert_same_rows(rows(peaks.peak_eviction_breakdown(t["task_events"], t["task_usage"])),
                     [("Evictions During Peaks", 1, 25.0, "25.00%"), ("Other Evictions", 3, 75.0, "75.00%")])
    report = {r["scheduling_class"]: r for r in workload.class_rate_report(t["task_events"]).collect()}
    assert report[0]["eviction_text"] == "33.33%"
    assert report[1]["failure_text"] == "50.00%"
    assert report[None]["eviction_text"] == "0.00%"


def test_empty_inputs_give_null_answers(spark, t):
    empty = t["machine_events"].limit(0)
    assert rows(capacity.lost_capacity(empty)) == [(None, None, None)]
    no_evict = t["task_events"].where("event_type <> 2")
    (total, hit, pct), = rows(peaks.peak_evictions(no_evict, t["task_usage"], exact=True))
    assert (total, hit, pct) == (0, 0, None)


def test_no_remove_gives_null_loss(t):
    adds = t["machine_events"].where("event_type <> 1")
    assert rows(capacity.lost_capacity(adds)) == [(2.0, None, None)]


def test_constant_column_gives_null_correlation(t):
    from pyspark.sql import functions as F

    # means of 0.1 differ in the last digit between tasks of different sizes
    ev = t["task_events"].withColumn("cpu_request", F.lit(0.1))
    (cpu, mem), = rows(usage.request_usage_correlation(ev, t["task_usage"]))
    assert cpu is None and mem == pytest.approx(0.422701, abs=1e-6)


def test_fail_in_null_class_is_not_counted(spark, t):
    from helpers import table_from_csv

    extra = table_from_csv(spark, "task_events", "50,,4,0,,3,uC,,1,,,,")  # made-up FAIL with no class
    got = {r[0]: r for r in rows(workload.failure_rate(t["task_events"].union(extra)))}
    assert got[None] == (None, 2, 0, 0.0)


@pytest.mark.parametrize("keep", [(0, 300), (300, 600)])
def test_each_interval_end_is_inclusive(spark, t, keep):
    from pyspark.sql import functions as F

    usage_rows = t["task_usage"].where(
        ((F.col("start_time") == keep[0]) & (F.col("end_time") == keep[1])) | (F.col("machine_id") != 1))
    got = rows(peaks.peak_eviction_matches(t["task_events"], usage_rows, exact=True))
    assert (1, 300) in [(r[0], r[1]) for r in got]


def test_label_of_an_exact_half_rounds_up(spark):
    from tracelens.functions import format_percent, percentage

    row = spark.createDataFrame([(23, 160)], "part int, total int")
    assert rows(row.select(format_percent(percentage("part", "total")))) == [("14.38%",)]


def test_latest_placement_may_lack_a_machine(spark):
    from helpers import table_from_csv

    from tracelens.plans import lifecycle

    # made-up events: placed on 7, then placed again without a machine; another task tied on 5 and 9
    events = table_from_csv(spark, "task_events", """
10,,1,0,7,1,u,0,1,,,,
20,,1,0,,1,u,0,1,,,,
30,,1,0,,4,u,0,1,,,,
10,,1,1,5,1,u,0,1,,,,
10,,1,1,9,1,u,0,1,,,,
10,,1,1,,0,u,0,1,,,,""")
    got = sorted(rows(lifecycle.task_final_state(events)))
    assert got == [(1, 0, 30, [4], None, 3), (1, 1, 10, [0, 1], 9, 3)]
    assert "SortAggregate" not in lifecycle.task_final_state(events)._jdf.queryExecution().toString()


def test_eligible_machines_for_every_operator(spark):
    from helpers import table_from_csv

    from tracelens.plans import constraints

    machines = table_from_csv(spark, "machine_events", "\n".join(f"0,{m},0,p,1,1" for m in (1, 2, 3, 4)) + "\n5,4,1,p,1,1")
    attributes = table_from_csv(spark, "machine_attributes", """
0,1,a,5,0
0,2,a,17,0
0,3,b,x,0
0,4,a,5,0""")
    cases = {  # (operator, name, value): in-service machines
        (0, "a", "5"): 1, (0, "a", ""): 2, (1, "a", "5"): 2, (1, "a", ""): 1, (2, "a", "17"): 1, (3, "a", "4"): 2,
        (3, "b", "1"): 0, (0, "none", ""): 0, (1, "none", "5"): 3, (7, "a", "5"): 0}
    text = "\n".join(f"0,{i},0,{op},{name},{value}" for i, (op, name, value) in enumerate(cases))
    text += "\n0,99,0,1,a,5\n0,99,0,1,b,x"  # neither: machine 2 alone
    got = {r[0]: r[2:] for r in rows(constraints.constraint_eligible_machines(
        table_from_csv(spark, "task_constraints", text), attributes, machines))}
    assert got == {**{i: (1, n) for i, n in enumerate(cases.values())}, 99: (2, 1)}
