"""Readers, the line parser, state tables and incremental ingest, on inputs the tests build."""

import gzip
import os

import pytest

from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

import hand_fixture
from helpers import assert_same_rows
from tracelens import schemas
from tracelens.plans import ingest
from tracelens.sources import lines as L
from tracelens.sources.csv_shards import scan_csv_inferred, scan_shards, write_shards
from tracelens.sources.incremental import IncrementalShardIngest
from tracelens.sources.sinks import write_result
from tracelens.sources.state_table import KeyedStateTable


def test_csv_shards_round_trip_in_both_layouts(spark, scratch):
    te = hand_fixture.tables(spark)["task_events"]
    write_shards(te, scratch, "task_events", 3)
    # the second layout: files named <table>-part-NNNNN-of-MMMMM beside the folder (a made-up row)
    with gzip.open(os.path.join(scratch, "task_events-part-00007-of-00500.csv.gz"), "wt") as f:
        f.write("5,,9000000000001,3,,0,uZ,,1,,,,\n")
    got = scan_shards(spark, scratch, "task_events")
    assert got.dtypes == [(n, t.simpleString()) for n, t, _ in schemas.COLUMNS["task_events"]]
    want = [tuple(r) for r in te.collect()] + [(5, None, 9000000000001, 3, None, 0, "uZ", None, 1, None, None,
                                                None, None)]
    assert_same_rows([tuple(r) for r in got.collect()], want)


def test_csv_shard_selection_reads_only_chosen_files(spark, scratch):
    for shard, job in ((0, 1), (1, 2), (12, 3)):  # made-up one-row shards
        with gzip.open(os.path.join(scratch, f"job_events-part-{shard:05d}-of-00500.csv.gz"), "wt") as f:
            f.write(f"0,,{job},0,u,1,n,l\n")
    got = scan_shards(spark, scratch, "job_events", shards=[0, 12, 99])
    assert sorted(r["job_id"] for r in got.collect()) == [1, 3]
    files = {os.path.basename(p) for p in got.inputFiles()}
    assert files == {"job_events-part-00000-of-00500.csv.gz", "job_events-part-00012-of-00500.csv.gz"}


def test_inferred_read_names_columns_by_position(spark, scratch):
    with gzip.open(os.path.join(scratch, "m.csv.gz"), "wt") as f:
        f.write("0,1,0,pA,0.5,0.5\n100,2,1,pB,,\n")
    df = scan_csv_inferred(spark, os.path.join(scratch, "m.csv.gz"), schemas.column_names("machine_events"))
    assert df.columns == schemas.column_names("machine_events")
    assert dict(df.dtypes)["cpus"] == "double"


# Made-up shard lines, several of them deliberately broken.
LINES = [
    ("task_events/part-00000-of-00500.csv.gz", 1, "10,,6000000001,0,5,1,uA,0,2,0.5,1e-3,0,1"),
    ("task_events/part-00000-of-00500.csv.gz", 2, "10,,6000000001,0,5,1,uA,0,2,0.5,1e-3,0,1\r"),
    ("task_events/part-00000-of-00500.csv.gz", 3, ""),
    ("task_events/part-00000-of-00500.csv.gz", 4, "\r"),
    ("task_events/part-00000-of-00500.csv.gz", 5, "10,,6000000001,0,5,1,uA,0,2,0.5,1e-3,0"),
    ("task_events/part-00000-of-00500.csv.gz", 6, ",,6000000001,0,5,1,uA,0,2,0.5,1e-3,0,1"),
    ("task_events/part-00000-of-00500.csv.gz", 7, " 10 ,,6000000001,0,5,1,uA,0,2,0.5,1e-3,0,1"),
    ("task_events/part-00000-of-00500.csv.gz", 8, "10,,6000000001,１２,5,1,uA,0,2,0.5,1e-3,0,1"),
    ("task_events/part-00000-of-00500.csv.gz", 9, "10,,6000000001,0,5,1,uA,0,2,NaN,1e-3,0,1"),
    ("task_events/part-00000-of-00500.csv.gz", 10, "10,,6000000001,99999999999,5,1,uA,0,2,0.5,,0,2"),
    ("task_events/part-00000-of-00500.csv.gz", 11, "10,,6000000001,0,5,1,uA,0,2,0.5,,0,2"),
    ("task_events/part-00000-of-00500.csv.gz", 12, "10,,6000000001,0,5,1,uA,0,2,0.5,1e-3,0,1\r\r"),
    ("task_events/part-00000-of-00500.csv.gz", 13, "10\r,,6000000001,0,5,1,uA,0,2,0.5,1e-3,0,1"),
    ("task_events/part-00000-of-00500.csv.gz", 14, "10,,6000000001,0,5,1,uA,0,2,0.5\r,1e-3,0,1"),
    ("task_events/part-00000-of-00500.csv.gz", 15, "10,,6000000001,0,5,1,uA,0,2,.5,1e-3,0,1"),
    ("task_constraints/part-00000-of-00500.csv.gz", 1, "0,7,0,1,name,v\r\r"),
    ("machine_events/part-00000-of-00001.csv.gz", 1, "0,7,0,p,1,0.5\r\r"),
    ("other_table/part-00000-of-00001.csv.gz", 1, "1,2,3"),
    ("machine_attributes/part-00000-of-00001.csv.gz", 1, "0,7,name,17,0"),
    ("machine_attributes/part-00000-of-00001.csv.gz", 2, "0,7,name,,1"),
    ("machine_attributes/part-00000-of-00001.csv.gz", 3, "0,7,name,v,"),
]


def test_line_rules_and_reasons(spark):
    df = spark.createDataFrame(LINES, "file string, line_no long, line string")
    got = {(r["file"].split("/")[0], r["line_no"]): r["status"] for r in L.classify(df).collect()}
    assert got[("task_events", 1)] == "valid"
    assert got[("task_events", 2)] == "valid"
    assert got[("task_events", 3)] == "blank"
    assert got[("task_events", 4)] == "blank"
    assert got[("task_events", 5)] == "field_count"
    assert got[("task_events", 6)] == "missing_mandatory"
    assert got[("task_events", 7)] == "bad_value"
    assert got[("task_events", 8)] == "bad_value"
    assert got[("task_events", 9)] == "bad_value"
    assert got[("task_events", 10)] == "bad_value"
    assert got[("task_events", 11)] == "bad_value"
    assert got[("task_events", 12)] == "bad_value"
    assert {got[("task_events", i)] for i in (13, 14, 15)} == {"bad_value"}
    assert got[("machine_events", 1)] == "bad_value"
    assert got[("other_table", 1)] == "unknown_table"
    assert got[("machine_attributes", 1)] == "valid"
    assert got[("machine_attributes", 2)] == "valid"
    assert got[("machine_attributes", 3)] == "missing_mandatory"
    typed = L.typed_rows(L.classify(df), "task_events").orderBy("line_no").collect()
    assert [r["line_no"] for r in typed] == [1, 2]
    assert typed[0]["memory_request"] == 0.001 and typed[0]["different_machines_restriction"] is True
    attrs = L.typed_rows(L.classify(df), "machine_attributes").orderBy("line_no").collect()
    assert attrs[0]["attribute_value"] == "17" and attrs[1]["attribute_value"] is None


def test_trace_ingest_partitions_the_lines(spark, scratch):
    df = spark.createDataFrame(LINES, "file string, line_no long, line string")
    summary = {r["table_name"]: r for r in ingest.trace_ingest(df, scratch).collect()}
    for r in summary.values():
        assert r["lines"] == r["blank_lines"] + r["parsed_lines"] + r["rejected_lines"]
    assert summary["task_events"]["parsed_lines"] == spark.read.parquet(f"{scratch}/tables/task_events").count()
    assert summary["other_table"]["rejected_lines"] == 1
    q = spark.read.parquet(f"{scratch}/quarantine")
    assert q.count() == sum(r["rejected_lines"] for r in summary.values())


def test_write_result_round_trip(spark, scratch):
    df = hand_fixture.tables(spark)["task_usage"].select("job_id", "cpu_rate")
    back = write_result(df, f"{scratch}/p")
    assert_same_rows([tuple(r) for r in back.collect()], [tuple(r) for r in df.collect()])
    again = write_result(df.limit(2), f"{scratch}/p")
    assert again.count() == 2
    csv = write_result(df, f"{scratch}/c", "csv")
    assert_same_rows([tuple(r) for r in csv.collect()], [tuple(r) for r in df.collect()])


def test_state_table_upsert_is_idempotent_per_batch(spark, scratch):
    t = KeyedStateTable(spark, f"{scratch}/s", ["k"])
    t.upsert(spark.createDataFrame([(1, 10), (None, 5)], "k int, v int"), batch_id=0)
    t.upsert(spark.createDataFrame([(1, 11), (2, 7), (None, 6)], "k int, v int"), batch_id=1)
    t.upsert(spark.createDataFrame([(3, 99)], "k int, v int"), batch_id=1)  # replayed id: skipped
    assert sorted((tuple(r) for r in t.read().collect()), key=str) == sorted([(1, 11), (2, 7), (None, 6)], key=str)


def test_state_table_compacts_and_keeps_merging(spark, scratch):
    from pyspark.sql import functions as F

    def total(df):
        return df.groupBy("k").agg(F.sum("n").alias("n"))

    t = KeyedStateTable(spark, f"{scratch}/c", ["k"], merge=total, compact_every=2)
    for b in range(7):
        t.upsert(spark.createDataFrame([(b % 3, 1), (9, 2)], "k int, n long"), batch_id=b)
    t.upsert(spark.createDataFrame([(0, 100)], "k int, n long"), batch_id=3)  # replay: skipped
    got = sorted(tuple(r) for r in t.read().collect())
    assert got == [(0, 3), (1, 2), (2, 2), (9, 14)]
    kinds = [r["kind"] for r in t._log()]
    assert "snapshot" in kinds


def test_incremental_ingest_restarts_without_loss_or_repeats(spark, scratch):
    rows = [(f"task_events/part-{s:05d}-of-00500.csv.gz", i, f"{i},,{s},0,5,1,u,0,2,0.5,0.5,0,1")
            for s in range(5) for i in range(1, 4)]
    rows.append(("task_events/part-00002-of-00500.csv.gz", 3, "3,,2,0,5,1,u,0,2,0.5,0.5,0,1"))  # repeated line
    rows.append(("task_events/part-00004-of-00500.csv.gz", 9, "broken"))
    lines = spark.createDataFrame(rows, "file string, line_no long, line string")
    ing = IncrementalShardIngest(spark, f"{scratch}/inc")
    first = lines.where(F.col("file") < "task_events/part-00002")
    assert ing.run(first, files_per_batch=1, max_batches=1) == 1
    ing.write_batch(first, ing.pending_files(first), "stopped")  # written, never committed
    assert ing.rows().count() == 3
    ing.run(lines, files_per_batch=2)
    ing.run(lines, files_per_batch=2)
    expected = L.typed_rows(L.classify(lines), "task_events")
    assert_same_rows([tuple(r) for r in ing.rows().collect()], [tuple(r) for r in expected.collect()])
    assert ing.quarantined().count() == 1


def test_state_table_ignores_an_unlogged_version(spark, scratch):
    t = KeyedStateTable(spark, f"{scratch}/s", ["k"])
    t.upsert(spark.createDataFrame([(1, 10)], "k int, v int"), batch_id=0)
    # a write that stopped before its log entry: the folder exists, the log does not name it
    spark.createDataFrame([(1, 99), (5, 5)], "k int, v int").write.parquet(f"{scratch}/s/v=1")
    assert [tuple(r) for r in t.read().collect()] == [(1, 10)]
    t.upsert(spark.createDataFrame([(2, 20)], "k int, v int"), batch_id=1)
    assert sorted(tuple(r) for r in t.read().collect()) == [(1, 10), (2, 20)]


def test_a_wrong_root_raises_and_a_missing_chosen_shard_adds_nothing(spark, scratch):
    with pytest.raises(AnalysisException):
        scan_shards(spark, f"{scratch}/nowhere", "task_events")
    assert scan_shards(spark, f"{scratch}/nowhere", "task_events", shards=[3]).count() == 0


def test_single_output_ingest_jobs_store_only_their_result(spark, scratch):
    df = spark.createDataFrame(LINES, "file string, line_no long, line string")
    ingest.ingest_audit(df, f"{scratch}/a")
    assert os.listdir(f"{scratch}/a") == ["audit"]
