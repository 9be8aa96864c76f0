"""Stragglers, removed machines and sampled traces, on made-up events with answers worked out by hand."""

from helpers import assert_same_rows, table_from_csv
from tracelens.plans import diagnosis, sample


def event(time, task, machine, kind, cpu="0.5", job=7):
    return f"{time},,{job},{task},{machine},{kind},u,0,1,{cpu},0.5,0,0"


def test_median_of_many_run_times(spark):
    """Values that share their leading digits, ties, zeros and an even number of tasks."""
    times = {1: [5], 2: [0, 0, 0, 9], 3: [100_000 + i for i in range(101)], 4: [1, 2, 1 << 40, 1 << 41, (1 << 41) + 1], 5: [3, 3, 4, 4]}
    tasks = spark.createDataFrame([(job, t) for job, own in times.items() for t in own], "job_id long, run_time long")
    got = {r.job_id: (r.job_median, r.finished_tasks) for r in diagnosis.job_medians(tasks).collect()}
    assert got == {job: (sorted(own)[(len(own) - 1) // 2], len(own)) for job, own in times.items()}


def test_stragglers(spark):
    """Tasks 0 to 2 run for 10, 10 and 16; task 1's killed run of 90 doesn't count, but is one of its runs."""
    lines = [event(0, 0, 1, 1), event(10, 0, 1, 4), event(0, 1, 1, 1), event(90, 1, 1, 5), event(100, 1, 1, 1), event(110, 1, 1, 4),
             event(0, 2, 1, 1), event(4, 2, 1, 2), event(5, 2, 1, 1), event(21, 2, 1, 4), event(0, 3, 1, 1),
             event(0, 0, 1, 1, job=8), event(900, 0, 1, 4, job=8)]
    got = diagnosis.straggler_tasks(table_from_csv(spark, "task_events", "\n".join(lines))).collect()
    assert_same_rows([tuple(r) for r in got], [(7, 2, 16, 10, 1.6, 3, 2)])


def test_a_run_is_hit_by_the_first_removal_after_its_start(spark):
    """Machine 1 goes at 20 and 50. Task 0 runs from 10 to 20 and again from 30; task 1 starts at 20 and finishes at 50;
    task 2 never ends; task 3 ends before 20. Machine 2 has no tasks."""
    lines = [event(10, 0, 1, 1), event(20, 0, 1, 2), event(30, 0, 3, 1), event(20, 1, 1, 1, "0.25"), event(50, 1, 1, 4),
             event(5, 2, 1, 1, ""), event(5, 3, 1, 1), event(19, 3, 1, 4)]
    machines = table_from_csv(spark, "machine_events", "0,1,0,p,1,1\n20,1,1,p,1,1\n20,1,1,p,1,1\n50,1,1,p,1,1\n7,2,1,p,1,1")
    got = diagnosis.machine_removal_impact(table_from_csv(spark, "task_events", "\n".join(lines)), machines).collect()
    assert_same_rows([tuple(r) for r in got], [(1, 20, 2, 0.5, 0, 1, 10.0), (1, 50, 1, 0.25, 1, 0, None), (2, 7, 0, 0.0, 0, 0, None)])


def test_cpi_by_load_with_repeats_nulls_and_unknown_machines(spark):
    """Job 7 usually needs 2 on machine 1 and 3 elsewhere, job 8 needs 4, job 9 nothing. Machine 2 has no events."""
    usage = spark.createDataFrame(
        [(600000000, 7, 1, 0.25, 1.0), (600000000, 7, 1, 0.25, 1.0), (600000000, 8, 1, None, 4.0), (900000000, 7, 1, 0.125, 4.0),
         (900000000, 7, None, 0.125, 3.0), (900000000, 7, 2, 0.25, None), (900000000, 9, 2, 0.25, 0.0)],
        "start_time long, job_id long, machine_id long, cpu_rate double, cycles_per_instruction double")
    got = diagnosis.cpi_by_machine_load(usage, table_from_csv(spark, "machine_events", "0,1,0,p,1,1")).collect()
    assert_same_rows([tuple(r) for r in got], [(5, 3, 2.0, 2 / 3), (1, 1, 4.0, 2.0), (None, 3, 1.5, 1.0)])


def test_larger_samples_keep_what_smaller_ones_keep(spark):
    jobs = spark.range(2000).withColumnRenamed("id", "job_id")
    small, large = ({r.job_id for r in jobs.where(sample.is_chosen(jobs.job_id, percent)).collect()} for percent in (10, 30))
    assert small < large and 140 < len(small) < 260
