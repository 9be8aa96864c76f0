"""Every job over empty trace tables: no error, and one-row answers are NULL or 0."""

import inspect

import pytest

from tracelens import schemas
from tracelens.plans import (
    blocks, capacity, constraints, export, ingest, integrity, lifecycle, peaks, placement, programs, report, runs, usage,
    workload,
)

MODULES = [blocks, capacity, constraints, export, ingest, integrity, lifecycle, peaks, placement, programs, report, runs,
           usage, workload]
JOBS = sorted(
    (f"{m.__name__.rsplit('.', 1)[1]}.{n}", f)
    for m in MODULES for n, f in inspect.getmembers(m, inspect.isfunction)
    if n.endswith("_job") and f.__module__ == m.__name__
)


@pytest.fixture(scope="module")
def empty_folder(spark):
    import tempfile

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for t in schemas.TABLES:
        spark.createDataFrame([], schemas.schema(t)).write.parquet(f"{folder}/{t}.parquet")
    spark.createDataFrame([], "file string, line_no bigint, line string").write.parquet(
        f"{folder}/shard_lines.parquet")
    return folder


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_job_runs_on_empty_tables(spark, empty_folder, name, job):
    rows = job(spark, empty_folder).collect()
    if name.endswith(("lost_capacity_job", "request_usage_correlation_job")):
        assert len(rows) == 1 and all(v is None for v in rows[0])
    if name.endswith("peak_evictions_exact_job"):
        assert [tuple(r) for r in rows] == [(0, 0, None)]
    if name.endswith("trace_integrity_audit_job"):
        assert len(rows) == 8 and all(tuple(r)[1:] == (0, 0) for r in rows)
    if name.endswith("cluster_demand_timeline_job"):
        assert len(rows) == 697 and all(tuple(r)[1:] == (0,) * 6 for r in rows)
    if name.endswith("cluster_capacity_timeline_job"):
        assert len(rows) == 697 and all(r["machines"] == 0 for r in rows)
