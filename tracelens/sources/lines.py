"""Parsing raw CSV shard lines against the declared schemas.

Input rows are ``(file, line_no, line)``: one raw line of a headerless shard whose
folder (the part of ``file`` before the first '/') names the table. Rules:

* one trailing carriage return is removed; a line then empty is blank and skipped;
* fields are split on every comma (no quoting, nothing trimmed); an empty field is NULL;
* a line is valid when it has the table's field count, every mandatory field is
  non-empty, integers are an optional '-' and ASCII digits within the type's
  range, doubles are plain or exponent-form decimals, and flags are '0' or '1'.

An invalid line gets the first failing reason, in the order ``unknown_table``,
``field_count``, ``missing_mandatory``, ``bad_value``. Typed values use
``try_cast`` so no row can fail the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracelens import schemas
from tracelens.functions import is_decimal_text, is_integer_text

BLANK = "blank"
VALID = "valid"


def body(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def table_of(file: Column) -> Column:
    return F.substring_index(file, "/", 1)


def shard_of(file: Column) -> Column:
    """The integer after 'part-' in a shard file name."""
    return F.regexp_extract(file, r"part-([0-9]+)", 1).try_cast("int")


def _field_ok(f: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return (f == "") | (is_integer_text(f) & f.try_cast(dtype).isNotNull())
    if isinstance(dtype, T.DoubleType):
        return (f == "") | is_decimal_text(f)
    if isinstance(dtype, T.BooleanType):
        return f.isin("", "0", "1")
    return F.lit(True)


def _line_checks(table: str, fields: Column) -> tuple[Column, Column, Column]:
    cols = schemas.COLUMNS[table]
    count_ok = F.size(fields) == len(cols)
    mandatory_ok = F.lit(True)
    values_ok = F.lit(True)
    for i, (_, dtype, mandatory) in enumerate(cols):
        f = F.try_element_at(fields, F.lit(i + 1))
        if mandatory:
            mandatory_ok = mandatory_ok & (f != "")
        values_ok = values_ok & _field_ok(f, dtype)
    return count_ok, mandatory_ok, values_ok


def status(table_name: Column, text: Column, fields: Column, tables=schemas.TABLES) -> Column:
    """'blank', 'valid', or the first failing reason of one line with the given ``fields``."""
    s = F.when(text == "", F.lit(BLANK))
    known = F.lit(False)
    for t in tables:
        count_ok, mandatory_ok, values_ok = _line_checks(t, fields)
        here = table_name == t
        known = known | here
        s = (s.when(here & ~count_ok, F.lit("field_count"))
             .when(here & ~mandatory_ok, F.lit("missing_mandatory"))
             .when(here & ~values_ok, F.lit("bad_value")))
    return s.when(~known, F.lit("unknown_table")).otherwise(F.lit(VALID))


def classify(lines: DataFrame, tables=schemas.TABLES) -> DataFrame:
    """Add ``table_name`` and ``status`` to raw lines.

    Each line is split once: the fields leave a generator, below which no filter on ``status`` can be moved.
    """
    with_text = lines.select(
        "file", "line_no", "line", table_of(F.col("file")).alias("table_name"), body(F.col("line")).alias("text")
    )
    split = with_text.select("*", F.explode(F.array(F.split("text", ",", -1))).alias("fields"))
    return split.withColumn("status", status(F.col("table_name"), F.col("text"), F.col("fields"), tables)).drop(
        "text", "fields")


def typed_rows(classified: DataFrame, table: str) -> DataFrame:
    """The valid lines of one table as typed rows in declared column order, plus file and line_no."""
    fields = F.col("fields")
    cols = []
    for i, (name, dtype, _) in enumerate(schemas.COLUMNS[table]):
        f = F.try_element_at(fields, F.lit(i + 1))
        if isinstance(dtype, T.BooleanType):
            v = f.try_cast("int").cast("boolean")
        elif isinstance(dtype, T.StringType):
            v = f
        else:
            v = f.try_cast(dtype)
        cols.append(F.when(f == "", F.lit(None).cast(dtype)).otherwise(v).alias(name))
    valid = classified.where((F.col("table_name") == table) & (F.col("status") == VALID)).select(
        "file", "line_no", F.split(body(F.col("line")), ",", -1).alias("fields"))
    return valid.select(*cols, "file", "line_no")


def quarantine(classified: DataFrame) -> DataFrame:
    """Every non-blank invalid line with its table folder and reason."""
    bad = classified.where(~F.col("status").isin(BLANK, VALID))
    return bad.select("file", "line_no", "line", "table_name", F.col("status").alias("reason"))


def audit(classified: DataFrame) -> DataFrame:
    """Per file: lines, blank, parsed and rejected line counts."""
    st = F.col("status")
    return classified.groupBy("file").agg(
        F.first("table_name").alias("table_name"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(st == BLANK).alias("blank_lines"),
        F.count_if(st == VALID).alias("parsed_lines"),
        F.count_if(~st.isin(BLANK, VALID)).alias("rejected_lines"),
    ).select("file", "table_name", shard_of(F.col("file")).alias("shard"),
             "lines", "blank_lines", "parsed_lines", "rejected_lines")
