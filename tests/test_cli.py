"""The command-line runner lists the analyses and stores one result."""

import os
import tempfile

from tracelens import cli


def test_lists_core_analyses():
    names = set(cli.analyses())
    assert {"eviction_rate", "lost_capacity", "peak_evictions_exact", "ingest_task_events", "trace_report"} <= names


def test_runs_one_analysis(spark, data_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "result")
    cli.main(["failure_rate", os.path.join(data_dir, "sf0.001"), out])
    assert spark.read.parquet(out).columns == ["scheduling_class", "total_tasks", "failed_tasks", "failure_rate"]
