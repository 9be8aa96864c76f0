"""Spark analytics over compute-cluster traces.

Typed readers for the trace's machine, job, task and usage logs, ingestion of raw
CSV shard lines, batch and streaming analyses built from Spark DataFrame
operators, and small report tables behind the usual charts.
"""

__version__ = "0.1.0"
