"""Ingest jobs: raw shard lines to typed Parquet tables, a quarantine table and a per-file audit.

The raw lines are read and classified once; the classified lines are written
to the job's folder, partitioned by table folder, and every output (typed
tables, quarantine, audit) is derived from that stored copy: the input is
scanned a single time however many tables come out of it, and each typed table
reads only its own partition. Jobs with one output write no such copy. Every shard of a table is read, not just the first.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracelens import schemas
from tracelens.session import fresh_work_dir
from tracelens.sources import lines as L
from tracelens.tables import read_table


def _lines_of(shard_lines: DataFrame, tables: Iterable[str] | None) -> DataFrame:
    if tables is None:
        return shard_lines
    cond = F.lit(False)
    for t in tables:
        cond = cond | F.col("file").startswith(f"{t}/")
    return shard_lines.where(cond)


def classify_and_store(shard_lines: DataFrame, out: str, tables: Iterable[str] | None = None) -> DataFrame:
    """Classify lines (optionally only the given tables' files) and store them under ``out``."""
    spark = shard_lines.sparkSession
    classified = L.classify(_lines_of(shard_lines, tables))
    classified.write.mode("overwrite").partitionBy("table_name").parquet(f"{out}/classified")
    # the declared schema keeps folder names as strings (no partition type inference)
    return spark.read.schema(classified.schema).parquet(f"{out}/classified")


def ingest_table(shard_lines: DataFrame, table: str, out: str) -> DataFrame:
    """Typed rows of one table's shard lines, written as Parquet with its quarantine table."""
    spark = shard_lines.sparkSession
    classified = classify_and_store(shard_lines, out, [table])
    L.quarantine(classified).write.mode("overwrite").parquet(f"{out}/quarantine")
    L.typed_rows(classified, table).write.mode("overwrite").parquet(f"{out}/{table}")
    return spark.read.parquet(f"{out}/{table}")


def ingest_selected_shards(shard_lines: DataFrame, out: str, shards: Iterable[int] = (0,),
                           table: str = "task_events") -> DataFrame:
    """Typed rows of only the chosen shard numbers of a table."""
    wanted = sorted(set(shards))
    chosen = shard_lines.where(
        F.col("file").startswith(f"{table}/") & L.shard_of(F.col("file")).isin(*wanted)
    )
    return ingest_table(chosen, table, out)


def quarantine_lines(shard_lines: DataFrame, out: str) -> DataFrame:
    """Every non-blank line failing its table's schema, with the first failing reason."""
    spark = shard_lines.sparkSession
    L.quarantine(L.classify(shard_lines)).write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def ingest_audit(shard_lines: DataFrame, out: str) -> DataFrame:
    """Per shard file: lines read, blank, parsed and rejected."""
    spark = shard_lines.sparkSession
    L.audit(L.classify(shard_lines)).write.mode("overwrite").parquet(f"{out}/audit")
    return spark.read.parquet(f"{out}/audit")


def trace_ingest(shard_lines: DataFrame, out: str) -> DataFrame:
    """Parse every shard of all six tables: typed tables, quarantine and audit; counts per table."""
    spark = shard_lines.sparkSession
    classified = classify_and_store(shard_lines, out)
    for t in schemas.TABLES:
        L.typed_rows(classified, t).write.mode("overwrite").parquet(f"{out}/tables/{t}")
    L.quarantine(classified).write.mode("overwrite").parquet(f"{out}/quarantine")
    L.audit(classified).write.mode("overwrite").parquet(f"{out}/audit")
    audit = spark.read.parquet(f"{out}/audit")
    return audit.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("lines").alias("lines"),
        F.sum("blank_lines").alias("blank_lines"),
        F.sum("parsed_lines").alias("parsed_lines"),
        F.sum("rejected_lines").alias("rejected_lines"),
    )


def _ingest_job_for(table: str):
    def job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
        lines = read_table(spark, folder, "shard_lines")
        return ingest_table(lines, table, out or fresh_work_dir(spark, f"ingest_{table}"))

    job.__name__ = f"ingest_{table}_job"
    job.__doc__ = f"Ingest the {table} shard lines of a folder's shard_lines table."
    return job


ingest_task_events_job = _ingest_job_for("task_events")
ingest_job_events_job = _ingest_job_for("job_events")
ingest_task_usage_job = _ingest_job_for("task_usage")
ingest_machine_events_job = _ingest_job_for("machine_events")
ingest_machine_attributes_job = _ingest_job_for("machine_attributes")
ingest_task_constraints_job = _ingest_job_for("task_constraints")


def ingest_selected_shards_job(spark: SparkSession, folder: str, shards: Iterable[int] = (0,)) -> DataFrame:
    """Typed task_events rows of the chosen shard numbers only (shard 0 by default)."""
    return ingest_selected_shards(read_table(spark, folder, "shard_lines"), fresh_work_dir(spark, "ingest_shards"),
                                  shards)


def quarantine_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-blank shard line failing its table's rules, with its first reason, stored."""
    return quarantine_lines(read_table(spark, folder, "shard_lines"), fresh_work_dir(spark, "quarantine"))


def ingest_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per shard file: lines read, blank, parsed and rejected, stored as an audit table."""
    return ingest_audit(read_table(spark, folder, "shard_lines"), fresh_work_dir(spark, "ingest_audit"))


def trace_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all shard lines into six typed tables, quarantine and audit; counts per table."""
    return trace_ingest(read_table(spark, folder, "shard_lines"), fresh_work_dir(spark, "trace_ingest"))


# Reference SQL for the ingest rules (DuckDB). Each names the checks in the same order.
def _duck_line_checks(table: str) -> tuple[str, str, str]:
    cols = schemas.COLUMNS[table]
    mand = " AND ".join(f"f[{i + 1}] <> ''" for i, (_, _, m) in enumerate(cols) if m) or "true"
    vals = []
    for i, (_, t, _) in enumerate(cols):
        f = f"f[{i + 1}]"
        if isinstance(t, T.LongType):
            vals.append(f"({f} = '' OR (regexp_full_match({f}, '-?[0-9]+') AND TRY_CAST({f} AS BIGINT) IS NOT NULL))")
        elif isinstance(t, T.IntegerType):
            vals.append(f"({f} = '' OR (regexp_full_match({f}, '-?[0-9]+') AND TRY_CAST({f} AS INTEGER) IS NOT NULL))")
        elif isinstance(t, T.DoubleType):
            decimal = "[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?"
            vals.append(f"({f} = '' OR regexp_full_match({f}, '{decimal}'))")
        elif isinstance(t, T.BooleanType):
            vals.append(f"{f} IN ('', '0', '1')")
    return f"len(f) = {len(cols)}", mand, " AND ".join(vals) or "true"


def _duck_status() -> str:
    parts = ["CASE WHEN text = '' THEN 'blank'"]
    for t in schemas.TABLES:
        c, m, v = _duck_line_checks(t)
        parts.append(f" WHEN tn = '{t}' AND NOT ({c}) THEN 'field_count'"
                     f" WHEN tn = '{t}' AND NOT ({m}) THEN 'missing_mandatory'"
                     f" WHEN tn = '{t}' AND NOT ({v}) THEN 'bad_value'")
    known = ", ".join(f"'{t}'" for t in schemas.TABLES)
    parts.append(f" WHEN tn NOT IN ({known}) THEN 'unknown_table' ELSE 'valid' END")
    return "".join(parts)


CLASSIFIED_LINES_SQL = (
    "WITH b AS (SELECT file, line_no, line, split_part(file, '/', 1) AS tn,"
    " CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text FROM shard_lines),"
    " s AS (SELECT *, string_split(text, ',') AS f FROM b)"
    f" SELECT file, line_no, line, tn, text, f, {_duck_status()} AS status FROM s"
)


def _duck_typed(table: str) -> str:
    cols = []
    for i, (n, t, _) in enumerate(schemas.COLUMNS[table]):
        f = f"f[{i + 1}]"
        if isinstance(t, T.BooleanType):
            v = f"CAST(CAST({f} AS INTEGER) AS BOOLEAN)"
        elif isinstance(t, T.StringType):
            v = f
        else:
            ty = {T.LongType: "BIGINT", T.IntegerType: "INTEGER", T.DoubleType: "DOUBLE"}[type(t)]
            v = f"CAST({f} AS {ty})"
        cols.append(f"CASE WHEN {f} = '' THEN NULL ELSE {v} END AS \"{n}\"")
    return (f"WITH c AS ({CLASSIFIED_LINES_SQL}) SELECT {', '.join(cols)}, file, line_no FROM c"
            f" WHERE tn = '{table}' AND status = 'valid'")


INGEST_SQL = {t: _duck_typed(t) for t in schemas.TABLES}

QUARANTINE_LINES_SQL = (
    f"WITH c AS ({CLASSIFIED_LINES_SQL}) SELECT file, line_no, line, tn AS table_name, status AS reason FROM c"
    " WHERE status NOT IN ('blank', 'valid')"
)

INGEST_AUDIT_SQL = (
    f"WITH c AS ({CLASSIFIED_LINES_SQL}) SELECT file, min(tn) AS table_name,"
    " TRY_CAST(regexp_extract(file, 'part-([0-9]+)', 1) AS INTEGER) AS shard, count(*) AS lines,"
    " count(*) FILTER (WHERE status = 'blank') AS blank_lines,"
    " count(*) FILTER (WHERE status = 'valid') AS parsed_lines,"
    " count(*) FILTER (WHERE status NOT IN ('blank', 'valid')) AS rejected_lines FROM c GROUP BY file"
)

TRACE_INGEST_SQL = (
    f"WITH a AS ({INGEST_AUDIT_SQL}) SELECT table_name, count(*) AS files, CAST(sum(lines) AS BIGINT) AS lines,"
    " CAST(sum(blank_lines) AS BIGINT) AS blank_lines, CAST(sum(parsed_lines) AS BIGINT) AS parsed_lines,"
    " CAST(sum(rejected_lines) AS BIGINT) AS rejected_lines FROM a GROUP BY table_name"
)

INGEST_SELECTED_SHARDS_SQL = (
    f"SELECT * FROM ({INGEST_SQL['task_events']}) WHERE"
    " TRY_CAST(regexp_extract(file, 'part-([0-9]+)', 1) AS INTEGER) IN (0)"
)
