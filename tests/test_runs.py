"""Runs, what machines hold and how attributes change, on made-up events with answers worked out by hand."""

import pytest

from helpers import assert_same_rows, table_from_csv
from tracelens.plans import constraints, integrity, runs

# Task 0 is placed twice at 10 (machines 1 and 2, the latter with two priorities), evicted and finished at 30, and
# placed again at 40 without an end. Task 1 is placed without a machine and ends at once. Task 2 is placed at 20 and,
# before any end, at 50 again, where a kill and a failure are tied. Task 3 is placed when task 2 leaves.
EVENTS = """
0,,7,0,,0,u,0,1,0.5,0.5,0,0
10,,7,0,1,1,u,0,1,0.5,0.5,0,0
10,,7,0,2,1,u,0,1,0.25,0.5,0,0
10,,7,0,2,1,u,0,4,,0.5,0,0
30,,7,0,1,2,u,0,1,0.5,0.5,0,0
30,,7,0,1,4,u,0,1,0.5,0.5,0,0
40,,7,0,1,1,u,0,1,0.5,0.5,0,0
5,,7,1,,1,u,0,2,0.5,0.5,0,0
5,,7,1,,3,u,0,2,0.5,0.5,0,0
20,,7,2,1,1,u,0,2,0.125,0.5,0,0
50,,7,2,1,1,u,0,2,0.125,0.5,0,0
60,,7,2,1,5,u,0,2,0.125,0.5,0,0
60,,7,2,1,3,u,0,2,0.125,0.5,0,0
60,,7,3,1,1,u,0,2,0.375,0.5,0,0
"""


@pytest.fixture(scope="module")
def events(spark):
    return table_from_csv(spark, "task_events", EVENTS)


def usage_row(start, end, task, machine, cpu="0.5", memory="0.25"):
    return f"{start},{end},7,{task},{machine},{cpu},,,,,{memory}" + "," * 9


def test_runs_end_before_the_next_placement(spark, events):
    got = runs.task_runs(events).select("task_index", "machine_id", "start_time", "priority", "end_time", "end_type").collect()
    assert_same_rows([tuple(r) for r in got], [
        (0, 1, 10, 1, 30, 4), (0, 2, 10, 4, 30, 4), (0, 1, 40, 1, None, None), (1, None, 5, 2, 5, 3),
        (2, 1, 20, 2, None, None), (2, 1, 50, 2, 60, 3), (3, 1, 60, 2, None, None)])


def test_usage_goes_to_the_latest_run_begun(spark, events, scratch):
    lines = [usage_row(10, 30, 0, 1), usage_row(10, 30, 0, 1), usage_row(30, 35, 0, 1, "", "0.5"),  # first run; one repeats
             usage_row(40, 41, 0, 1, "", ""),                       # second run, nothing measured
             usage_row(31, 35, 0, 2), usage_row(9, 35, 0, 1), usage_row(20, 19, 0, 1), usage_row(20, 21, 0, 3)]  # fit no run
    ledger, unfit = runs.write_run_ledger(spark, f"{scratch}/ledger", events, table_from_csv(spark, "task_usage", "\n".join(lines)))
    used = ledger.where("usage_rows > 0").select("task_index", "machine_id", "start_time", "usage_rows", "cpu_seconds", "peak_memory")
    assert_same_rows([tuple(r) for r in used.collect()], [(0, 1, 10, 2, 0.5 * 20 / 1e6, 0.5), (0, 1, 40, 1, None, None)])
    assert ledger.count() == 7
    assert sorted((r["start_time"], r["machine_id"]) for r in unfit.collect()) == [(9, 1), (20, 1), (20, 3), (31, 2)]


def test_peak_allocation_counts_touching_runs_once(spark, events):
    """Machine 1 holds 0.5 from 10 to 30 and from 40, 0.125 from 20 to 60, and 0.375 from 60: 0.625, then 0.875."""
    machines = table_from_csv(spark, "machine_events", "0,1,0,p,0.5,1\n0,2,0,p,0,1")
    got = [tuple(r) for r in runs.machine_peak_allocation(events, machines).collect()]
    assert_same_rows(got, [(1, 5, 2, 0.875, 0.5, 1.75), (2, 1, 1, 0.25, 0.0, None)])
    # a run of length zero holds nothing
    short = table_from_csv(spark, "task_events", "5,,7,1,3,1,u,0,2,0.5,0.5,0,0\n5,,7,1,3,3,u,0,2,0.5,0.5,0,0")
    assert [tuple(r) for r in runs.machine_peak_allocation(short, machines).collect()] == [(3, 1, 0, 0.0, None, None)]


def test_demand_follows_the_last_of_tied_events(spark):
    hour = 3_600_000_000
    events = table_from_csv(spark, "task_events", f"""
0,,7,0,,0,u,0,1,0.5,0.25,0,0
{hour},,7,0,1,1,u,0,1,,0.25,0,0
{hour},,7,0,,0,u,0,1,0.5,0.25,0,0
{2 * hour + 1},,7,0,1,8,u,0,1,0.75,,0,0
{4 * hour},,7,0,1,4,u,0,1,0.75,,0,0""")
    got = runs.cluster_demand_timeline(events, table_from_csv(spark, "machine_events", "0,1,0,p,0.5,1")).orderBy("hour_start").collect()
    assert [tuple(r)[1:5] for r in got[:5]] == [(1, 0, 0, 0), (0, 1, 0.5, 0.25), (0, 1, 0.5, 0.25), (0, 1, 0.75, 0.25), (0, 0, 0, 0)]
    assert len(got) == 697 and {tuple(r)[1:] for r in got[4:]} == {(0, 0, 0.0, 0.0, 0.5, 1.0)}


def test_attribute_stretches(spark):
    """Set twice, changed, set to nothing twice, deleted, and set again."""
    rows = table_from_csv(spark, "machine_attributes", "0,1,a,x,0\n5,1,a,x,0\n7,1,a,y,0\n8,1,a,,0\n9,1,a,,0\n11,1,a,,1\n11,1,a,z,0\n12,1,a,y,0")
    history = constraints.machine_attribute_history(rows)
    assert_same_rows([tuple(r)[2:] for r in history.collect()], [("x", 0, 7), ("y", 7, 8), (None, 8, 11), ("y", 12, None)])


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_last_stretches_are_the_current_state(spark, data_dir, scale):
    rows = spark.read.parquet(f"{data_dir}/{scale}/machine_attributes.parquet")
    last = constraints.machine_attribute_history(rows).where("valid_to IS NULL").select("machine_id", "attribute_name", "attribute_value")
    state = constraints.machine_attribute_state(rows).select("machine_id", "attribute_name", "attribute_value")
    assert last.count() == state.count() and last.exceptAll(state).isEmpty()


def test_failing_rows_are_quarantined(spark, events, scratch):
    tables = {"task_events": events, "task_usage": table_from_csv(spark, "task_usage", "\n".join(
                  [usage_row(10, 30, 0, 1), usage_row(30, 10, 0, 9), usage_row(30, 10, 0, 9)])),
              "job_events": table_from_csv(spark, "job_events", "0,,8,0,u,0,j,l"),
              "machine_events": table_from_csv(spark, "machine_events", "0,1,0,p,0.5,1"),
              "machine_attributes": table_from_csv(spark, "machine_attributes", "0,1,a,x,0"),
              "task_constraints": table_from_csv(spark, "task_constraints", "0,7,5,0,a,x")}
    found, failing = integrity.write_integrity_audit(spark, f"{scratch}/audit", tables)
    assert {tuple(r) for r in found.collect()} == {
        ("event_job", 14, 14), ("event_machine", 14, 2), ("usage_task", 3, 0), ("usage_placement", 3, 2), ("usage_machine", 3, 2),
        ("usage_interval", 3, 2), ("constraint_task", 1, 1), ("attribute_machine", 1, 0)}
    doubled = failing.where("table_name = 'task_usage'").collect()
    assert {r["check_name"] for r in doubled} == {"usage_placement", "usage_machine", "usage_interval"}
    assert {r["n"] for r in doubled} == {2} and len(doubled) == 3
