"""Mixing sources to target weights under a token budget.

The budget runs down a tree of domain, language and source. At every node it is shared among the
children by weight, and no child gets more than its documents can give in the allowed epochs. What
one child can't take goes to its siblings; only what a whole family can't take reaches the families
beside it. Each source then gives whole epochs and the first part of one more, in seeded order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelens.session import ensure_rdd_checkpoint_dir
from tracelens.tables import read_table

LEVELS = ["domain", "lang", "source"]
#: Target weights of the languages; a value without a weight of its own weighs ``tokens ** TEMPERATURE``
#: in proportion to its siblings without one.
LANGUAGE_WEIGHTS = {"en": 0.6, "de": 0.15, "fr": 0.15, "es": 0.1}
TEMPERATURE = 0.7
#: Budget as a share of the tokens there are, and how often a document may be used.
BUDGET_SHARE, EPOCHS = 1.0, 4
SEED = 17
#: Ranges of the seeded order over which tokens are summed before single documents are looked at.
RANGE_BITS = 12


def source_family(source: str) -> Column:
    """The domain of a source: its name without the number at its end (``web12`` belongs to ``web``)."""
    return F.regexp_replace(source, "[0-9]+$", "")


def _same(left: DataFrame, right: DataFrame, columns: list[str]) -> DataFrame:
    """Inner join on equal columns, nulls included, keeping the left side's copies of them."""
    renamed = right.withColumnsRenamed({c: f"other_{c}" for c in columns})
    joined = left.join(renamed, [left[c].eqNullSafe(renamed[f"other_{c}"]) for c in columns])
    return joined.drop(*[f"other_{c}" for c in columns])


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], *, share: float,
                 epochs: int, temperature: float) -> DataFrame:
    """``budget`` in tokens per leaf of ``leaves`` (the levels and ``tokens``, each above 0)."""
    above = None
    for depth in range(1, len(levels) + 1):
        own, family = levels[:depth], levels[:depth - 1]
        nodes = leaves.groupBy(*own).agg(F.sum("tokens").cast("double").alias("tokens"))
        if above is None:
            total = nodes.agg((F.sum("tokens") * share).alias("given"))
            nodes = nodes.crossJoin(F.broadcast(total))
        else:
            nodes = _same(nodes, above, family)
        siblings = Window.partitionBy(*[F.col(c) for c in family] or [F.lit(0)])
        fixed = F.lit(None).cast("double")
        for value, weight in weights.get(levels[depth - 1], {}).items():
            fixed = F.when(F.col(levels[depth - 1]) == value, F.lit(float(weight))).otherwise(fixed)
        free = F.pow("tokens", F.lit(temperature))
        # siblings without a weight share what the given weights leave of 1, or a tenth of their sum
        nodes = (nodes.withColumn("fixed", fixed)
                 .withColumn("free", F.when(F.col("fixed").isNull(), free))
                 .withColumn("left", F.greatest(1 - F.coalesce(F.sum("fixed").over(siblings), F.lit(0.0)),
                                                0.1 * F.coalesce(F.sum("fixed").over(siblings), F.lit(1.0))))
                 .withColumn("weight", F.coalesce("fixed", F.col("left") * F.col("free") / F.sum("free").over(siblings)))
                 .withColumn("most", F.col("tokens") * epochs))
        # filled in the order in which children reach their limit, the last even level is the right one
        order = siblings.orderBy(F.col("most") / F.col("weight"), *own)
        before = order.rowsBetween(Window.unboundedPreceding, -1)
        onwards = order.rowsBetween(0, Window.unboundedFollowing)
        level = (F.col("given") - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(onwards)
        nodes = nodes.withColumn("level", level)
        even = F.max(F.when(F.col("level") <= F.col("most") / F.col("weight"), F.col("level"))).over(siblings)
        above = nodes.withColumn("even", even).select(
            *own, F.coalesce(F.least("most", F.greatest(F.col("even"), F.lit(0.0)) * F.col("weight")), "most").alias("given"))
    return above.withColumnRenamed("given", "budget")


def mix(docs: DataFrame, *, key: str = "doc_id", text: str = "text", domain: Column | None = None,
        weights: dict[str, dict[str, float]] | None = None, share: float = BUDGET_SHARE, epochs: int = EPOCHS,
        temperature: float = TEMPERATURE, seed: int = SEED) -> DataFrame:
    """(key, ``domain``, ``lang``, ``source``, ``tokens``, ``copies``) for every document that is used.

    ``weights`` maps a level's name to its values' positive weights. ``tokens`` counts words.
    ``copies`` is how many epochs use the document; the document in which a source's budget ends is
    used whole. Null domains, languages and sources are values of their own. Null and empty texts
    have no tokens and are left out. Repeated rows count each for itself.
    """
    ensure_rdd_checkpoint_dir(docs.sparkSession)
    weights = {"lang": LANGUAGE_WEIGHTS} if weights is None else weights
    place = F.xxhash64(F.lit(seed), key)
    rows = docs.select(
        F.col(key).alias("key"), (source_family("source") if domain is None else domain).alias("domain"), "lang", "source",
        F.regexp_count(F.coalesce(F.col(text).cast("string"), F.lit("")), F.lit(r"\S+")).cast("long").alias("tokens"),
        F.shiftrightunsigned(place, 64 - RANGE_BITS).alias("range"), place.alias("place"),
    ).where("tokens > 0").checkpoint()
    ranges = rows.groupBy(*LEVELS, "range").agg(F.sum("tokens").alias("tokens")).checkpoint()
    leaves = ranges.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens"))
    budgets = leaf_budgets(leaves, LEVELS, weights, share=share, epochs=epochs, temperature=temperature)
    plan = (_same(leaves.withColumnRenamed("tokens", "all"), budgets, LEVELS)
            .withColumn("whole", F.floor(F.col("budget") / F.col("all")))
            .withColumn("rest", F.col("budget") - F.col("whole") * F.col("all")))
    # the range of the last, partly used epoch in which the budget ends
    running = F.sum("tokens").over(Window.partitionBy(*LEVELS).orderBy("range"))
    ends = (_same(ranges.withColumn("through", running), plan, LEVELS)
            .where(F.col("through") >= F.col("rest"))
            .groupBy(*LEVELS, "whole", "rest")
            .agg(F.min("range").alias("end"), F.min(F.col("through") - F.col("tokens")).alias("before")))
    placed = _same(rows, ends, LEVELS)
    common = [F.col("key").alias(key), *LEVELS, "tokens"]
    outside = placed.where("range <> end").select(
        *common, (F.col("whole") + (F.col("range") < F.col("end")).cast("long")).cast("int").alias("copies"))
    earlier = (Window.partitionBy(*LEVELS).orderBy("place", "key")
               .rowsBetween(Window.unboundedPreceding, -1))
    within = (placed.where("range = end")
              .withColumn("start", F.col("before") + F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))
              .select(*common, (F.col("whole") + (F.col("start") < F.col("rest")).cast("long")).cast("int").alias("copies")))
    return outside.unionByName(within).where("copies > 0")


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents in their mixed amounts: each row as often as its epochs use it, with all its columns.

    Rows that share an id, or have none, are used alike: as often as the one of them that is used most.
    """
    used = mix(docs).groupBy(F.col("doc_id").alias("used_id")).agg(F.max("copies").alias("used_copies"))
    return (docs.join(used, docs["doc_id"].eqNullSafe(used["used_id"]))
            .withColumn("used_copies", F.explode(F.sequence(F.lit(1), "used_copies")))
            .select(*[docs[c] for c in docs.columns]))


def mixed_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the target mix uses, and how often."""
    return mix(read_table(spark, folder, "documents"))
