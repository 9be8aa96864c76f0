"""Streaming jobs over files the tests write, stopped and restarted between arrivals."""

from helpers import assert_same_rows, table_from_csv
from tracelens import schemas
from tracelens.streaming import jobs

# Made-up job events: job 1 gets a late row with an older time after its newer ones.
JOBS_A = """
10,,1,0,uA,0,n,l
20,,1,1,uA,0,n,l
5,,2,0,,1,n,l
5,,2,0,uB,,n,l
"""
JOBS_B = """
15,,1,4,uZ,3,n,l
9223372036854775807,,2,5,,2,n,l
5,,2,0,uB,,n,l
"""


def _stream(spark, path, table):
    return spark.readStream.schema(schemas.schema(table)).option("maxFilesPerTrigger", 1).parquet(path)


def test_job_status_keeps_latest_and_counts_late_rows(spark, scratch):
    inbox = f"{scratch}/in"
    table_from_csv(spark, "job_events", JOBS_A).write.mode("append").parquet(inbox)
    jobs.job_status(_stream(spark, inbox, "job_events"), f"{scratch}/t", f"{scratch}/ck")
    table_from_csv(spark, "job_events", JOBS_B).write.mode("append").parquet(inbox)
    got = jobs.job_status(_stream(spark, inbox, "job_events"), f"{scratch}/t", f"{scratch}/ck")
    assert_same_rows([tuple(r) for r in got.collect()],
                     [(1, 20, 1, 3, "uA", 0), (2, 9223372036854775807, 5, 4, None, 2)])


def test_dedup_emits_each_row_once_across_restarts(spark, scratch):
    inbox = f"{scratch}/in"
    te = table_from_csv(spark, "task_events", """
1,,1,0,,0,u,0,0,0.5,0.5,0,0
2,,1,0,5,1,u,0,0,0.5,0.5,0,
2,,1,0,5,1,u,0,0,0.5,0.5,0,
""")
    te.write.mode("append").parquet(inbox)
    jobs.dedup_task_events(_stream(spark, inbox, "task_events"), f"{scratch}/out", f"{scratch}/ck")
    te.union(te.limit(1)).write.mode("append").parquet(inbox)
    got = jobs.dedup_task_events(_stream(spark, inbox, "task_events"), f"{scratch}/out", f"{scratch}/ck")
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in te.distinct().collect()])


def test_dedup_keeps_its_state_on_disk_and_the_session_as_it_was(spark, scratch):
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    table_from_csv(spark, "task_events", "1,,1,0,,0,u,0,0,0.5,0.5,0,0").write.parquet(f"{scratch}/in")
    jobs.dedup_task_events(_stream(spark, f"{scratch}/in", "task_events"), f"{scratch}/out", f"{scratch}/ck")
    offsets = spark.read.text(f"{scratch}/ck/offsets/0").collect()
    assert any("RocksDBStateStoreProvider" in r["value"] for r in offsets)
    assert spark.conf.get(name) == before


def test_dedup_looks_each_row_up_once(spark, scratch, monkeypatch):
    started, start = [], jobs._start_with_state_on_disk
    monkeypatch.setattr(jobs, "_start_with_state_on_disk", lambda *given: started.append(start(*given)) or started[-1])
    te = table_from_csv(spark, "task_events", "\n".join(["1,,1,0,,0,,,0,,,,"] * 2 + [f"2,,1,{i},5,1,u,0,0,0.5,0.5,0," for i in range(5)]))
    te.write.parquet(f"{scratch}/in")
    got = jobs.dedup_task_events(_stream(spark, f"{scratch}/in", "task_events"), f"{scratch}/out", f"{scratch}/ck")
    assert got.count() == 6
    lookups = [op["customMetrics"]["rocksdbGetCount"] for p in started[0].recentProgress for op in p["stateOperators"]]
    assert sum(lookups) == 7


def test_hourly_counts_and_bursts(spark, scratch):
    inbox = f"{scratch}/in"
    rows = "\n".join(f"{t},,1,{i},7,2,u,{c},0,,,," for i, (t, c) in enumerate(
        [(10, 0), (20, 0), (30, ""), (3600000000, 1), (9223372036854775807, 0)]))
    table_from_csv(spark, "task_events", rows).write.mode("append").parquet(inbox)
    hourly = jobs.eviction_counts_hourly(_stream(spark, inbox, "task_events"), f"{scratch}/h", f"{scratch}/ck1")
    assert_same_rows([tuple(r) for r in hourly.collect()], [(0, 0, 2), (0, None, 1), (3600000000, 1, 1)])
    bursts = jobs.eviction_bursts(_stream(spark, inbox, "task_events"), f"{scratch}/b", f"{scratch}/ck2")
    assert_same_rows([tuple(r) for r in bursts.collect()], [(7, 0, 3, 3)])
