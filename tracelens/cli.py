"""Run one analysis over a folder of trace tables and store its result.

    spark-submit --py-files tracelens.zip -m tracelens.cli eviction_rate /data/trace /data/out/eviction_rate
    python -m tracelens.cli --list

The session comes from the environment (``spark-submit`` or the default builder).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tracelens.plans import (
    blocks, capacity, constraints, diagnosis, export, ingest, integrity, lifecycle, models, peaks, placement, programs,
    report, runs, sample, usage, workload,
)

_MODULES = [capacity, workload, placement, usage, peaks, lifecycle, runs, diagnosis, sample, programs, constraints, integrity,
            ingest, export, report, models, blocks]


def analyses() -> dict:
    """Every ``<name>_job(spark, folder)`` of the analysis modules, by name."""
    out = {}
    for m in _MODULES:
        for n, f in inspect.getmembers(m, inspect.isfunction):
            if n.endswith("_job") and f.__module__ == m.__name__:
                out.setdefault(n[: -len("_job")], f)
    for n in ("task_events", "job_events", "task_usage", "machine_events", "machine_attributes", "task_constraints"):
        out[f"ingest_{n}"] = getattr(ingest, f"ingest_{n}_job")
    return out


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="tracelens", description=__doc__.splitlines()[0])
    parser.add_argument("analysis", nargs="?")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet trace tables")
    parser.add_argument("out", nargs="?", help="where to store the result (Parquet, overwritten)")
    parser.add_argument("--list", action="store_true", help="list the analyses")
    args = parser.parse_args(argv)
    jobs = analyses()
    if args.list or not args.analysis:
        print("\n".join(sorted(jobs)))
        return
    if args.analysis not in jobs or not args.folder or not args.out:
        parser.error("need a known analysis, a folder and an output path (see --list)")
    spark = SparkSession.builder.appName(f"tracelens {args.analysis}").getOrCreate()
    jobs[args.analysis](spark, args.folder).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
