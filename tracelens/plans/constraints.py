"""Machine attributes and task placement constraints.

A constraint ``(comparison_operator, attribute_name, attribute_value)`` holds on
a machine whose current value of the attribute is A when: 0 (equal) A exists
and equals the value (a NULL value: A exists); 1 (not equal) A is absent or
differs (a NULL value: A absent); 2 / 3 A and the value are both integers and
A < value / A > value. Other operators never hold.

Eligibility is counted without pairing constraints with machines. Machines are
numbered, and every attribute value has a bitmap of the machines that hold it.
The bitmaps of smaller and of greater values are running unions along the sorted
values. A task's constraints are grouped into sets; a set's eligible machines are
in all bitmaps of its positive constraints and in none of its negative ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelens.functions import is_integer_text
from tracelens.plans.lifecycle import machine_current_state
from tracelens.schemas import SCHEDULE
from tracelens.session import ensure_rdd_checkpoint_dir, fresh_work_dir
from tracelens.sources.state_table import KeyedStateTable
from tracelens.tables import read_table

TASK = ["job_id", "task_index"]
ATTR_KEY = ["machine_id", "attribute_name"]


def attribute_state_partial(machine_attributes: DataFrame) -> DataFrame:
    """Mergeable latest attribute rows per (machine, name), deletions kept as flags."""
    rows = machine_attributes.select(
        *ATTR_KEY, F.col("time").alias("set_time"),
        F.coalesce("attribute_deleted", F.lit(False)).alias("deleted"), "attribute_value",
    )
    return merge_attribute_state(rows)


def merge_attribute_state(df: DataFrame) -> DataFrame:
    per_time = df.groupBy(*ATTR_KEY, "set_time").agg(
        F.bool_or("deleted").alias("deleted"), F.max("attribute_value").alias("attribute_value")
    )
    best = per_time.groupBy(*ATTR_KEY).agg(
        F.max_by(F.struct("set_time", "deleted", "attribute_value"), "set_time").alias("b")
    )
    return best.select(*ATTR_KEY, "b.set_time", "b.deleted", "b.attribute_value")


def attribute_state_view(state: DataFrame) -> DataFrame:
    return state.where(~F.col("deleted")).select(*ATTR_KEY, "attribute_value", "set_time")


def machine_attribute_state(machine_attributes: DataFrame) -> DataFrame:
    """Latest value of every attribute per machine; deleted attributes are absent."""
    return attribute_state_view(attribute_state_partial(machine_attributes))


def upsert_attribute_state(spark: SparkSession, path: str, machine_attributes: DataFrame, batch_id=None) -> DataFrame:
    """Merge attribute events into the attribute state table at ``path``."""
    table = KeyedStateTable(spark, path, ATTR_KEY, merge_attribute_state)
    return attribute_state_view(table.upsert(attribute_state_partial(machine_attributes), batch_id))


MACHINE_ATTRIBUTE_STATE_SQL = """
WITH l AS (SELECT machine_id, attribute_name, max(time) AS set_time FROM machine_attributes GROUP BY 1, 2),
r AS (SELECT a.machine_id, a.attribute_name, l.set_time, bool_or(a.attribute_deleted) AS deleted,
             max(a.attribute_value) AS attribute_value
      FROM machine_attributes a JOIN l ON a.machine_id = l.machine_id AND a.attribute_name = l.attribute_name
        AND a.time = l.set_time GROUP BY 1, 2, 3)
SELECT machine_id, attribute_name, attribute_value, set_time FROM r WHERE NOT deleted
"""


def attribute_coverage(machine_attributes: DataFrame) -> DataFrame:
    """Per attribute: machines having it, distinct values, and whether all values are integers."""
    st = machine_attribute_state(machine_attributes)
    v = F.col("attribute_value")
    return st.groupBy("attribute_name").agg(
        F.count(F.lit(1)).alias("machines"),
        F.count_distinct(v).alias("distinct_values"),
        F.bool_and(F.when(v.isNotNull(), is_integer_text(v))).alias("integer_valued"),
    )


ATTRIBUTE_COVERAGE_SQL = """
WITH s AS (""" + MACHINE_ATTRIBUTE_STATE_SQL + """)
SELECT attribute_name, count(*) AS machines, count(DISTINCT attribute_value) AS distinct_values,
       bool_and(regexp_full_match(attribute_value, '-?[0-9]+')) AS integer_valued
FROM s GROUP BY attribute_name
"""


def _as_int(text: Column) -> Column:
    return F.when(is_integer_text(text), text.try_cast("decimal(38,0)"))


def _holds(op: Column, cval: Column, has: Column, a: Column) -> Column:
    """Whether a constraint holds given whether the machine has the attribute and its value."""
    ai, ci = _as_int(a), _as_int(cval)
    return (
        F.when(op == 0, F.when(cval.isNull(), has).otherwise(has & F.coalesce(a == cval, F.lit(False))))
        .when(op == 1, F.when(cval.isNull(), ~has).otherwise(~has | F.coalesce(a != cval, F.lit(True))))
        .when(op == 2, F.coalesce(has & (ai < ci), F.lit(False)))
        .when(op == 3, F.coalesce(has & (ai > ci), F.lit(False)))
        .otherwise(F.lit(False))
    )


def _task_constraints(task_constraints: DataFrame) -> DataFrame:
    return task_constraints.select(*TASK, "comparison_operator", "attribute_name", "attribute_value").distinct()


def placement_constraint_violations(
    task_events: DataFrame, task_constraints: DataFrame, machine_attributes: DataFrame
) -> DataFrame:
    """SCHEDULE placements on machines failing at least one of the task's constraints."""
    place = (task_events.where((F.col("event_type") == SCHEDULE) & F.col("machine_id").isNotNull())
             .select(*TASK, "machine_id", "time").distinct())
    attrs = machine_attribute_state(machine_attributes).select(
        *ATTR_KEY, F.col("attribute_value").alias("a"), F.lit(True).alias("has"))
    pc = place.join(_task_constraints(task_constraints), TASK).join(attrs, ATTR_KEY, "left")
    holds = _holds(F.col("comparison_operator"), F.col("attribute_value"),
                   F.coalesce("has", F.lit(False)), F.col("a"))
    per = pc.groupBy(*TASK, "machine_id", "time").agg(F.count_if(~holds).alias("violated"))
    return per.where(F.col("violated") > 0)


_HOLDS_SQL = """
  CASE c.comparison_operator
    WHEN 0 THEN CASE WHEN c.attribute_value IS NULL THEN a.machine_id IS NOT NULL
                     ELSE a.machine_id IS NOT NULL AND coalesce(a.attribute_value = c.attribute_value, false) END
    WHEN 1 THEN CASE WHEN c.attribute_value IS NULL THEN a.machine_id IS NULL
                     ELSE a.machine_id IS NULL OR coalesce(a.attribute_value <> c.attribute_value, true) END
    WHEN 2 THEN coalesce(regexp_full_match(a.attribute_value, '-?[0-9]+') AND
                         regexp_full_match(c.attribute_value, '-?[0-9]+') AND
                         TRY_CAST(a.attribute_value AS DECIMAL(38,0)) < TRY_CAST(c.attribute_value AS DECIMAL(38,0)),
                         false)
    WHEN 3 THEN coalesce(regexp_full_match(a.attribute_value, '-?[0-9]+') AND
                         regexp_full_match(c.attribute_value, '-?[0-9]+') AND
                         TRY_CAST(a.attribute_value AS DECIMAL(38,0)) > TRY_CAST(c.attribute_value AS DECIMAL(38,0)),
                         false)
    ELSE false END
"""

PLACEMENT_CONSTRAINT_VIOLATIONS_SQL = """
WITH s AS (""" + MACHINE_ATTRIBUTE_STATE_SQL + """),
p AS (SELECT DISTINCT job_id, task_index, machine_id, time FROM task_events
      WHERE event_type = 1 AND machine_id IS NOT NULL),
c AS (SELECT DISTINCT job_id, task_index, comparison_operator, attribute_name, attribute_value FROM task_constraints),
x AS (SELECT p.job_id, p.task_index, p.machine_id, p.time, """ + _HOLDS_SQL + """ AS holds
      FROM p JOIN c ON p.job_id = c.job_id AND p.task_index = c.task_index
      LEFT JOIN s a ON a.machine_id = p.machine_id AND a.attribute_name = c.attribute_name)
SELECT job_id, task_index, machine_id, time, count(*) FILTER (WHERE NOT holds) AS violated
FROM x GROUP BY 1, 2, 3, 4 HAVING count(*) FILTER (WHERE NOT holds) > 0
"""


def machine_attribute_history(machine_attributes: DataFrame) -> DataFrame:
    """Per machine and attribute, the stretches of time over which a value held; ``valid_to`` is NULL for the last.

    A NULL value equals another one, and setting a value again starts no new stretch. While an attribute is
    deleted it has no row.
    """
    moments = machine_attributes.groupBy(*ATTR_KEY, "time").agg(
        F.struct(F.bool_or(F.coalesce("attribute_deleted", F.lit(False))).alias("deleted"),
                 F.max("attribute_value").alias("value")).alias("state"))
    state = F.when(F.col("state.deleted"), F.struct(F.lit(True).alias("deleted"), F.lit(None).cast("string").alias("value"))
                   ).otherwise(F.col("state"))
    order = Window.partitionBy(*ATTR_KEY).orderBy("time")
    changes = (moments.select(*ATTR_KEY, "time", state.alias("state"))
               .withColumn("before", F.lag("state").over(order)).where(~F.col("state").eqNullSafe(F.col("before"))))
    return (changes.withColumn("valid_to", F.lead("time").over(order)).where("NOT state.deleted")
            .select(*ATTR_KEY, F.col("state.value").alias("attribute_value"), F.col("time").alias("valid_from"), "valid_to"))


MACHINE_ATTRIBUTE_HISTORY_SQL = """
WITH t AS (SELECT machine_id, attribute_name, time, bool_or(coalesce(attribute_deleted, false)) AS deleted,
                  max(attribute_value) AS value FROM machine_attributes GROUP BY ALL),
v AS (SELECT machine_id, attribute_name, time,
             CASE WHEN deleted THEN 'deleted' WHEN value IS NULL THEN 'null' ELSE 'value ' || value END AS state FROM t),
c AS (SELECT *, lag(state) OVER w AS before FROM v WINDOW w AS (PARTITION BY machine_id, attribute_name ORDER BY time)),
s AS (SELECT *, lead(time) OVER (PARTITION BY machine_id, attribute_name ORDER BY time) AS valid_to
      FROM c WHERE state IS DISTINCT FROM before)
SELECT machine_id, attribute_name, CASE WHEN state <> 'null' THEN substr(state, 7) END AS attribute_value,
       time AS valid_from, valid_to
FROM s WHERE state <> 'deleted'
"""


def _in_service(machine_attributes: DataFrame, machine_events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The machines in service, and their current attributes (``machine_id``, ``attribute_name``, ``value``)."""
    up = machine_current_state(machine_events).where("in_service").select("machine_id")
    held = machine_attribute_state(machine_attributes).join(up, "machine_id", "left_semi")
    return up, held.select(*ATTR_KEY, F.col("attribute_value").alias("value"))


def constraint_coverage_by_attribute(
    task_constraints: DataFrame, machine_attributes: DataFrame, machine_events: DataFrame
) -> DataFrame:
    """Per constraint, the tasks that ask for it, those with any constraint on its attribute, and the machines that satisfy it.

    Machines are counted per attribute value. How many have a smaller or a greater number is a running sum along
    the sorted numbers of machines and constraints, so that neither is joined with the other.
    """
    up, held = _in_service(machine_attributes, machine_events)
    machines = up.select(F.count("*").alias("machines"))
    asked = _task_constraints(task_constraints)
    tasks = asked.select("attribute_name", *TASK).distinct().groupBy("attribute_name").agg(F.count("*").alias("attribute_tasks"))
    constraints = asked.groupBy("attribute_name", "comparison_operator", "attribute_value").agg(F.count("*").alias("constrained_tasks"))

    values = held.groupBy("attribute_name", "value").agg(F.count("*").alias("equal"))
    having = values.groupBy("attribute_name").agg(F.sum("equal").alias("having"))
    numbers = (values.select("attribute_name", _as_int(F.col("value")).alias("number"), "equal")
               .unionByName(constraints.select("attribute_name", _as_int(F.col("attribute_value")).alias("number"), F.lit(0).alias("equal")))
               .where("number IS NOT NULL").groupBy("attribute_name", "number").agg(F.sum("equal").alias("own")))
    name = Window.partitionBy("attribute_name")
    ranks = (numbers.withColumn("through", F.sum("own").over(name.orderBy("number")))
             .select("attribute_name", "number", (F.col("through") - F.col("own")).alias("less"),
                     (F.sum("own").over(name) - F.col("through")).alias("greater")))

    op, no_value = F.col("comparison_operator"), F.col("attribute_value").isNull()
    n = {c: F.coalesce(c, F.lit(0)) for c in ("having", "equal", "less", "greater")}
    matching = F.when(no_value, n["having"]).otherwise(n["equal"])
    return (constraints.withColumn("number", _as_int(F.col("attribute_value")))
            .join(tasks, "attribute_name").join(having, "attribute_name", "left")
            .join(values.withColumnRenamed("value", "attribute_value"), ["attribute_name", "attribute_value"], "left")
            .join(ranks, ["attribute_name", "number"], "left").join(F.broadcast(machines))
            .select("attribute_name", "comparison_operator", "attribute_value", "constrained_tasks", "attribute_tasks",
                    F.when(op == 0, matching).when(op == 1, F.col("machines") - matching)
                    .when(op == 2, n["less"]).when(op == 3, n["greater"]).otherwise(0).alias("satisfying_machines")))


CONSTRAINT_COVERAGE_BY_ATTRIBUTE_SQL = """
WITH s AS (""" + MACHINE_ATTRIBUTE_STATE_SQL + """),
r AS (SELECT *, CASE event_type WHEN 1 THEN 2 WHEN 2 THEN 1 WHEN 0 THEN 0 ELSE -1 END AS rk FROM machine_events),
l AS (SELECT machine_id, max(time) AS lt FROM r GROUP BY machine_id),
up AS (SELECT r.machine_id FROM r JOIN l ON r.machine_id = l.machine_id AND r.time = l.lt
       GROUP BY r.machine_id HAVING max(r.rk) <> 2),
c AS (SELECT attribute_name, comparison_operator, attribute_value, count(DISTINCT (job_id, task_index)) AS constrained_tasks
      FROM task_constraints GROUP BY ALL),
n AS (SELECT attribute_name, count(DISTINCT (job_id, task_index)) AS attribute_tasks FROM task_constraints GROUP BY 1),
x AS (SELECT c.attribute_name, c.comparison_operator, c.attribute_value, """ + _HOLDS_SQL + """ AS holds
      FROM c CROSS JOIN up LEFT JOIN s a ON a.machine_id = up.machine_id AND a.attribute_name = c.attribute_name),
k AS (SELECT attribute_name, comparison_operator, attribute_value, count(*) FILTER (WHERE holds) AS satisfying_machines
      FROM x GROUP BY ALL)
SELECT c.*, n.attribute_tasks, coalesce(k.satisfying_machines, 0) AS satisfying_machines
FROM c JOIN n USING (attribute_name) LEFT JOIN k ON k.attribute_name = c.attribute_name
  AND k.comparison_operator = c.comparison_operator AND k.attribute_value IS NOT DISTINCT FROM c.attribute_value
"""


def machine_bitmaps(machine_attributes: DataFrame, machine_events: DataFrame) -> tuple[DataFrame, int]:
    """(``attribute_name``, ``value``, ``bucket``, ``bits``) of the machines in service, and how many these are.

    Bit i of bucket b stands for one machine. A bitmap is kept for each value of an attribute.
    """
    up, held = _in_service(machine_attributes, machine_events)
    numbered = up.withColumn("place", F.row_number().over(Window.orderBy("machine_id")))  # one fixed cluster's machines
    bits = (held.join(numbered, "machine_id").groupBy("attribute_name", "value", F.bitmap_bucket_number("place").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")))
    return bits, up.count()


def constraint_eligible_machines(
    task_constraints: DataFrame, machine_attributes: DataFrame, machine_events: DataFrame
) -> DataFrame:
    """Per constrained task: its distinct constraints and the in-service machines meeting all of them."""
    ensure_rdd_checkpoint_dir(task_constraints.sparkSession)
    bits, n_up = machine_bitmaps(machine_attributes, machine_events)
    bits = bits.checkpoint()
    constraint = ["comparison_operator", "attribute_name", "attribute_value"]
    asked = _task_constraints(task_constraints)
    tasks = (asked.groupBy(*TASK).agg(F.array_sort(F.collect_list(F.struct(*constraint))).alias("wanted"))
             .withColumn("set_id", F.sha2(F.to_json("wanted"), 256)))
    sets = tasks.groupBy("set_id").agg(F.any_value("wanted").alias("wanted"))
    members = sets.select("set_id", F.inline("wanted")).checkpoint()
    distinct = members.select(*constraint).distinct()

    # the machines that hold the value, or any value
    of_name = bits.groupBy("attribute_name", "bucket").agg(F.bitmap_or_agg("bits").alias("bits"))
    op = F.col("comparison_operator")
    equal = distinct.where(op.isin(0, 1) & F.col("attribute_value").isNotNull()).join(
        bits.withColumnRenamed("value", "attribute_value"), ["attribute_name", "attribute_value"])
    holding = distinct.where(op.isin(0, 1) & F.col("attribute_value").isNull()).join(of_name, "attribute_name")
    # the machines whose number is beyond the constraint's: running unions from either end
    numbers = bits.select("attribute_name", "bucket", _as_int(F.col("value")).alias("number"), "bits").where("number IS NOT NULL")
    limits = (distinct.where(op.isin(2, 3)).withColumn("number", _as_int(F.col("attribute_value"))).where("number IS NOT NULL")
              .join(numbers.select("attribute_name", "bucket").distinct(), "attribute_name"))
    line = numbers.unionByName(limits, allowMissingColumns=True)
    along = Window.partitionBy("attribute_name", "bucket")
    beyond = [F.bitmap_or_agg("bits").over(along.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)) for order in
              ((F.asc("number"), F.col("bits").isNotNull()), (F.desc("number"), F.col("bits").isNotNull()))]
    compared = line.withColumn("below", beyond[0]).withColumn("above", beyond[1]).where("bits IS NULL").select(
        *constraint, "bucket", F.when(op == 2, F.col("below")).otherwise(F.col("above")).alias("bits"))
    columns = [*constraint, "bucket", "bits"]
    found = (equal.select(*columns).unionByName(holding.select(*columns)).unionByName(compared)
             .select(*[F.col(c).alias(f"found_{c}") for c in constraint], "bucket", "bits"))

    same = [F.col(c).eqNullSafe(F.col(f"found_{c}")) for c in constraint]
    positive = op != 1
    per_bucket = (members.join(found, same).select("set_id", "bucket", "comparison_operator", "bits")
                  .groupBy("set_id", "bucket").agg(
                      F.count_if(positive).alias("positive"), F.bitmap_and_agg(F.when(positive, F.col("bits"))).alias("meeting"),
                      F.bitmap_or_agg(F.when(~positive, F.col("bits"))).alias("failing")))
    joined = (per_bucket.select("set_id", "bucket", "positive", F.bitmap_count("failing").alias("failing"), F.explode(F.array("meeting", "failing")).alias("bits"))
              .groupBy("set_id", "bucket", "positive", "failing").agg(F.bitmap_count(F.bitmap_or_agg("bits")).alias("either")))
    kinds = members.groupBy("set_id").agg(F.count("*").alias("constraints"), F.count_if(positive).alias("n_positive"))
    # machines that meet the positive constraints and fail no negative one: those in either bitmap less the failing ones
    whole = F.col("positive") == F.col("n_positive")
    per_set = kinds.join(joined, "set_id", "left").groupBy("set_id", "constraints", "n_positive").agg(
        F.sum(F.when(whole, F.col("either") - F.col("failing"))).alias("meeting"), F.sum("failing").alias("failing")).select(
        "set_id", "constraints", F.when(F.col("n_positive") > 0, F.coalesce("meeting", F.lit(0)))
        .otherwise(n_up - F.coalesce("failing", F.lit(0))).cast("long").alias("eligible_machines"))
    return tasks.join(per_set, "set_id").select(*TASK, "constraints", "eligible_machines")


# Brute force over every (constrained task, in-service machine) pair: a check for small tables only.
CONSTRAINT_ELIGIBLE_MACHINES_SQL = """
WITH s AS (""" + MACHINE_ATTRIBUTE_STATE_SQL + """),
r AS (SELECT *, CASE event_type WHEN 1 THEN 2 WHEN 2 THEN 1 WHEN 0 THEN 0 ELSE -1 END AS rk FROM machine_events),
l AS (SELECT machine_id, max(time) AS lt FROM r GROUP BY machine_id),
up AS (SELECT r.machine_id FROM r JOIN l ON r.machine_id = l.machine_id AND r.time = l.lt
       GROUP BY r.machine_id HAVING max(r.rk) <> 2),
c AS (SELECT DISTINCT job_id, task_index, comparison_operator, attribute_name, attribute_value FROM task_constraints),
n AS (SELECT job_id, task_index, count(*) AS constraints FROM c GROUP BY 1, 2),
x AS (SELECT c.job_id, c.task_index, up.machine_id, """ + _HOLDS_SQL + """ AS holds
      FROM c CROSS JOIN up LEFT JOIN s a ON a.machine_id = up.machine_id AND a.attribute_name = c.attribute_name),
ok AS (SELECT job_id, task_index, machine_id FROM x GROUP BY 1, 2, 3 HAVING bool_and(holds))
SELECT n.job_id, n.task_index, n.constraints, count(ok.machine_id) AS eligible_machines
FROM n LEFT JOIN ok ON n.job_id = ok.job_id AND n.task_index = ok.task_index GROUP BY 1, 2, 3
"""


def machine_attribute_state_job(spark: SparkSession, folder: str, state_path: str | None = None) -> DataFrame:
    """Upsert the attribute log into an attribute state table and return the current state."""
    path = state_path or fresh_work_dir(spark, "attribute_state")
    return upsert_attribute_state(spark, path, read_table(spark, folder, "machine_attributes"))


def attribute_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per attribute: machines having it, distinct values, and whether all values are integers.

    Reads the trace tables in ``folder``.
    """
    return attribute_coverage(read_table(spark, folder, "machine_attributes"))


def placement_constraint_violations_job(spark: SparkSession, folder: str) -> DataFrame:
    """SCHEDULE placements on machines failing at least one of the task's constraints.

    Reads the trace tables in ``folder``.
    """
    return placement_constraint_violations(
        read_table(spark, folder, "task_events"), read_table(spark, folder, "task_constraints"),
        read_table(spark, folder, "machine_attributes"))


def constraint_eligible_machines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per constrained task: its distinct constraints and the in-service machines meeting all of them.

    Reads the trace tables in ``folder``.
    """
    return constraint_eligible_machines(
        read_table(spark, folder, "task_constraints"), read_table(spark, folder, "machine_attributes"),
        read_table(spark, folder, "machine_events"))


def machine_attribute_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """The stretches of time over which each machine held each attribute value.

    Reads the trace tables in ``folder``.
    """
    return machine_attribute_history(read_table(spark, folder, "machine_attributes"))


def constraint_coverage_by_attribute_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per constraint, the tasks that ask for it and the machines in service that satisfy it.

    Reads the trace tables in ``folder``.
    """
    return constraint_coverage_by_attribute(
        read_table(spark, folder, "task_constraints"), read_table(spark, folder, "machine_attributes"),
        read_table(spark, folder, "machine_events"))
