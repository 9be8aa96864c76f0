"""Rule-based quality filtering with a ledger of what failed.

Every rule is evaluated once per document and leaves its measurement and one bit. Policies are
versioned sets of rules over those bits, so changing a policy, or asking what a rule costs, never
reads the texts again.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.llm.expressions import WHITE, let, words
from tracelens.tables import read_table

#: Characters that count as symbols.
SYMBOLS = "[#*$%&|<>]"
#: Words looked at together for repetition.
WINDOW = 3


class Rule(NamedTuple):
    """A rule's name and, from the measurements, whether a document fails it."""

    name: str
    fails: Callable[[Callable[[str], Column]], Column]


#: In the order of their bits. New rules go to the end, so that stored ledgers keep their meaning.
RULES = [
    Rule("few_words", lambda m: m("n_words") < 50),
    Rule("repeated_words", lambda m: 100 * m("n_repeat_words") > 50 * m("n_words")),
    Rule("symbols", lambda m: 10 * m("n_symbols") > m("n_words")),
    Rule("repeated_lines", lambda m: 2 * m("n_dup_lines") > m("n_lines")),
    Rule("short_words", lambda m: m("word_chars") < 2 * m("n_words")),
    Rule("long_words", lambda m: m("word_chars") > 20 * m("n_words")),
    Rule("capitals", lambda m: 2 * m("n_capitals") > m("word_chars")),
]
#: The rules of each policy version. ``base`` is what every later version contains.
POLICIES = {
    "base": ["few_words", "repeated_words"],
    "1": ["few_words", "repeated_words", "symbols", "repeated_lines", "capitals"],
    "2": [rule.name for rule in RULES],
}
CURRENT = "2"


def policy_mask(names: list[str]) -> int:
    """The bits of the named rules."""
    bits = {rule.name: 1 << bit for bit, rule in enumerate(RULES)}
    return sum(bits[name] for name in set(names))


def repeated_window_words(found: Column) -> Column:
    """How many words of the array lie in a window of WINDOW words that occurs twice or more.

    Windows are compared by a 64-bit hash. Sorting them brings equal ones together, so the work
    grows with n log n, also for a text that is one long repetition.
    """

    def windows(ws: Column) -> Column:
        return F.transform(F.slice(ws, 1, F.size(ws) - (WINDOW - 1)), lambda _, i: F.struct(
            F.xxhash64(*[F.get(ws, i + k) for k in range(WINDOW)]).alias("hash"), i.alias("at")))

    def repeated(ordered: Column) -> Column:
        def twice(x: Column, i: Column) -> Column:
            return F.coalesce(x["hash"] == F.get(ordered, i - 1)["hash"], F.lit(False)) | F.coalesce(
                x["hash"] == F.get(ordered, i + 1)["hash"], F.lit(False))

        return F.sort_array(F.transform(F.filter(ordered, twice), lambda x: x["at"]))

    def covered(starts: Column) -> Column:
        # a window adds the words up to the next one's start, WINDOW at most
        steps = F.transform(starts, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    counted = let(found, lambda ws: let(F.sort_array(windows(ws)), lambda w: let(repeated(w), covered)))
    return F.when(F.size(found) > WINDOW, counted).otherwise(F.lit(0).cast("long"))


def measure(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key and every measurement (long) per row; a null text has no words.

    ``n_dup_lines`` counts lines with a word that equal an earlier line of the text.
    """
    read = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{WHITE}]"))
    arrays = read.select("key", "text", words(F.col("text")).alias("words"), lines.alias("lines"))
    measured = {
        "n_words": F.size("words"),
        "word_chars": F.char_length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOLS)),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": repeated_window_words(F.col("words")),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
    }
    return arrays.select(F.col("key").alias(key), *[x.cast("long").alias(name) for name, x in measured.items()])


def ledger(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The measurements with ``failed``, whose bits say which of RULES the row fails."""
    measured = measure(docs, key=key, text=text)
    bits = [F.when(rule.fails(F.col), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, rule in enumerate(RULES)]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed", failed.cast("long"))


def passes(version: str) -> Column:
    """Whether a ledger's row passes a policy version."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(POLICIES[version]))) == 0


def ablation(rows: DataFrame, version: str = CURRENT) -> DataFrame:
    """Per rule of a policy: documents failing it, failing it alone, and kept if it were dropped.

    The ledger is first reduced to its few different bit masks.
    """
    masks = rows.groupBy("failed").count()
    whole = policy_mask(POLICIES[version])
    rules = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(policy_mask([name])).cast("long").alias("bit"))
                                for name in POLICIES[version]]))
    own = F.col("failed").bitwiseAND(F.lit(whole))
    others = own.bitwiseAND(F.bitwise_not(F.col("r.bit")))

    def documents(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    hit = own.bitwiseAND(F.col("r.bit")) != 0
    return masks.select("failed", "count", rules.alias("r")).groupBy(F.col("r.rule").alias("rule")).agg(
        documents(hit).alias("failing"), documents(hit & (others == 0)).alias("failing_alone"),
        documents(others == 0).alias("kept_without"))


def rule_ledger_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measurements and failed rules, by the base policy and by the current one."""
    return ledger(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), passes(CURRENT).alias("kept"), "failed", "n_lines", "n_capitals")
