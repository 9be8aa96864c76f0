"""Which documents to train on: word evidence per document, sharpened by what its site is like.

Labelled documents show which word forms give unwanted texts away. A document's evidence is then
pulled towards the rate of unwanted documents of its host and of its path on that host. Those rates
are empirical-Bayes posteriors: a path with few documents shrinks towards its host, and a host with
few towards the whole corpus.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.session import ensure_rdd_checkpoint_dir
from tracelens.tables import read_table

#: At most so many labelled documents are learnt from, picked by the hash of their key.
LEARNT_DOCUMENTS = 20_000
#: A telling form occurs in at least this share of a kind's documents learnt from. That bounds the number of forms,
#: and keeps out words that only the copies of one document share.
LEAST_SHARE = 0.02
#: One form in so many is taken to tell anything, before it has been counted.
TELLING_ONE_IN = 1_000
#: Forms that weigh less after shrinking are left out: a text with nothing else speaks for itself.
LEAST_WEIGHT = 2.0
#: A document goes if its log-odds of being unwanted are above this: three to one or so.
REJECTED_ABOVE = 1.0
#: How many documents the rate of the level above counts for.
PRIOR_DOCUMENTS = 20.0
#: Letters of a word's stem.
STEM = 5


def word_forms(text: str | None) -> set[str]:
    """What a text shows: its lower-cased words, their stems, doubled end signs and coarse measures."""
    words = (text or "").split()
    counts = Counter(words)
    forms = set()
    for word in counts:
        plain = word.lower().strip(".,;:")
        forms.add(plain)
        forms.add("^" + plain[:STEM])
        if word[-1] == word[-2:-1] and not word[-1].isalnum():
            forms.add("$" + word[-2:])
    if n := len(words):
        size = int(math.log(n, 4))
        measures = {"different": len(counts), "repeated": sum(map(str.__eq__, words, words[1:])),
                    "capital": sum(count for word, count in counts.items() if word.isupper()),
                    "signs": sum(count for word, count in counts.items() if not any(map(str.isalnum, word)))}
        forms.update(f"#{name} {10 * value // n} {size}" for name, value in measures.items())
    return forms


class Evidence(NamedTuple):
    """What tells one kind of unwanted text: weights of forms, and log-odds with and without any such form."""

    weights: dict[str, float]
    prior: float
    clear: float

    def log_odds(self, forms: set[str]) -> float:
        """The strongest form counts in full and each further one half as much as the one before, since forms repeat
        each other."""
        found = sorted((self.weights[form] for form in self.weights.keys() & forms), reverse=True)
        return self.prior + sum(weight / 2 ** i for i, weight in enumerate(found[:30])) if found else self.clear


def shrunk_weight(own: int, others: int, all_own: int, all_others: int) -> float:
    """The weight of a form found in ``own`` of ``all_own`` texts of a kind and in ``others`` of all the rest.

    That is its log-odds ratio times the chance that it tells anything. The chance compares how likely the
    counts are if the form favours the kind to an unknown degree with how likely they are if it doesn't.
    """
    both, share = own + others, all_own / (all_own + all_others)
    by_luck = (math.lgamma(both + 1) - math.lgamma(own + 1) - math.lgamma(others + 1)
               + own * math.log(share) + others * math.log(1 - share))
    against = by_luck + math.log(both + 1) + math.log(TELLING_ONE_IN)
    ratio = math.log((own + 0.5) / (all_own + 1)) - math.log((others + 0.5) / (all_others + 1))
    return ratio / (1 + math.exp(min(against, 700.0)))


def fit_evidence(labelled: DataFrame, kinds: list[str]) -> list[Evidence]:
    """Learn from ``text`` and one boolean column per kind of unwanted text.

    A kind that none or all of the texts belong to has no telling forms.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = [Counter() for _ in ["", *kinds]]
        for batch in batches:
            for text, *own in zip(*(column.to_pylist() for column in batch.columns)):
                forms = word_forms(text) | {""}
                for counter, member in zip(seen, [True, *own]):
                    if member:
                        counter.update(forms)
        forms = list(seen[0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(forms, pa.string()), *[pa.array([part[form] for form in forms], pa.int64()) for part in seen]],
            ["form", "n", *kinds])

    counts = (labelled.select("text", *kinds)
              .mapInArrow(count, "form string, n long" + "".join(f", `{kind}` long" for kind in kinds))
              .groupBy("form").agg(*[F.sum(column).alias(column) for column in ["n", *kinds]]).checkpoint())
    total = counts.where("form = ''").first()
    fitted = []
    for kind in kinds:
        own, everything = (total[kind], total["n"]) if total else (0, 0)
        weights = {}
        if 0 < own < everything:
            often = counts.where("form <> ''").where(F.col(kind) >= max(3, LEAST_SHARE * own)).select("form", "n", kind)
            for form, n, k in often.collect():
                if (weight := shrunk_weight(k, n - k, own, everything - own)) >= LEAST_WEIGHT:
                    weights[form] = weight
        fitted.append(Evidence(weights, math.log((own + 0.5) / (everything - own + 0.5)), 0.0))

    def without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forms = [word_forms(text) for text in batch.column(0).to_pylist()]
            for kind, evidence, members in zip(kinds, fitted, batch.columns[1:]):
                left = [member for own, member in zip(forms, members.to_pylist()) if not evidence.weights.keys() & own]
                yield pa.RecordBatch.from_arrays([pa.array([kind]), pa.array([sum(left)]), pa.array([len(left)])],
                                                 ["kind", "own", "n"])

    left = {row["kind"]: row for row in labelled.select("text", *kinds).mapInArrow(without, "kind string, own long, n long")
            .groupBy("kind").agg(F.sum("own").alias("own"), F.sum("n").alias("n")).collect()}
    return [evidence._replace(clear=math.log((left[kind]["own"] + 0.5) / (left[kind]["n"] - left[kind]["own"] + 0.5)))
            if kind in left else evidence for kind, evidence in zip(kinds, fitted)]


def _logit(rate: Column) -> Column:
    return F.log(rate / (1 - rate))


def _rates(scored: DataFrame, levels: list[str]) -> DataFrame:
    """``rate`` per combination of ``levels``: each level's mean, shrunk towards the level above."""
    total = scored.agg(((F.sum("chance") + 0.5) / (F.count("*") + 1)).alias("rate"))
    sums = scored.groupBy(*levels).agg(F.sum("chance").alias("chances"), F.count("*").alias("n"))
    rates = None
    for depth in range(1, len(levels) + 1):
        level = sums.groupBy(*levels[:depth]).agg(F.sum("chances").alias("chances"), F.sum("n").alias("n"))
        if rates is None:
            above = level.crossJoin(F.broadcast(total.select(F.col("rate").alias("above"), F.col("rate").alias("overall"))))
        else:
            upper = rates.select(*[F.col(x).alias(f"upper_{x}") for x in levels[:depth - 1]],
                                 F.col("rate").alias("above"), "overall")
            same = [level[x].eqNullSafe(upper[f"upper_{x}"]) for x in levels[:depth - 1]]
            above = level.join(upper, same)
        rates = above.select(*levels[:depth], "overall", F.col("above").alias("upper_rate"), (
            (F.col("chances") + PRIOR_DOCUMENTS * F.col("above")) / (F.col("n") + PRIOR_DOCUMENTS)).alias("rate"))
    return rates


def classify(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text",
             host: str = "source", path: str = "lang", carried: str | None = None) -> DataFrame:
    """(key, ``evidence``, ``host_rate``, ``path_rate``, ``score``, ``kept``) for every row of ``docs``.

    ``labels`` holds the key, ``quality`` (0: junk) and ``toxic`` (1: toxic); both kinds are unwanted but learnt
    apart, and null labels say nothing. ``evidence`` and ``score`` are log-odds of being unwanted before and
    after the site's rate is brought in; a document is kept if its score is not above REJECTED_ABOVE. Null hosts
    and paths are sites of their own. Null and empty texts show no form and are judged by the rest.
    Repeated rows stay. Without usable labels everything is kept. The column ``carried``, if named, goes along.
    """
    ensure_rdd_checkpoint_dir(docs.sparkSession)
    known = (labels.where(f"`{key}` IS NOT NULL AND quality IS NOT NULL AND toxic IS NOT NULL")
             .select(F.col(key).alias("label_key"), (F.col("quality") == 0).alias("junk"), (F.col("toxic") == 1).alias("toxic"))
             .orderBy(F.xxhash64("label_key"), "junk", "toxic").limit(LEARNT_DOCUMENTS))
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"),
                       F.col(host).alias("host"), F.col(path).alias("path"), F.col(carried or key).alias("carried"))
    learnt = rows.join(F.broadcast(known), F.col("key") == F.col("label_key")).select("text", "junk", "toxic")
    kinds = fit_evidence(learnt, ["junk", "toxic"])

    def log_odds(text: str | None) -> float:
        forms = word_forms(text)
        clean = sum(math.log1p(math.exp(kind.log_odds(forms))) for kind in kinds)  # minus the log of the chance
        return clean + math.log(-math.expm1(-clean))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            evidence = [log_odds(value) for value in batch.column(3).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], batch.column(4), pa.array(evidence, pa.float64())],
                                             ["key", "host", "path", "carried", "evidence"])

    types = {field.name: field.dataType.simpleString() for field in rows.schema}
    scored = (rows.select("key", "host", "path", "text", "carried")
              .mapInArrow(score, f"key {types['key']}, host {types['host']}, path {types['path']}, "
                                 f"carried {types['carried']}, evidence double")
              .withColumn("chance", 1 / (1 + F.exp(-F.col("evidence")))).checkpoint())
    rates = _rates(scored, ["host", "path"]).select(
        F.col("host").alias("site_host"), F.col("path").alias("site_path"), "overall", "upper_rate", "rate")
    same = scored["host"].eqNullSafe(rates["site_host"]) & scored["path"].eqNullSafe(rates["site_path"])
    extra = [F.col("carried").alias(carried)] if carried else []
    log_odds = F.col("evidence") + _logit(F.col("rate")) - _logit(F.col("overall"))
    return (scored.join(rates, same)
            .select(F.col("key").alias(key), "evidence", F.col("upper_rate").alias("host_rate"),
                    F.col("rate").alias("path_rate"), log_odds.alias("score"), *extra)
            .withColumn("kept", (F.col("score") <= REJECTED_ABOVE) if any(kind.weights for kind in kinds) else F.lit(True)))


def wanted_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the classifier keeps, with all their columns; labels come from ``folder``.

    Every row is judged by itself, also if it has no id or shares it with others.
    """
    # what a row is judged by, beside its id
    marked = docs.select(F.struct("doc_id", F.xxhash64("text", "source", "lang").alias("mark")).alias("row"),
                         "doc_id", "text", "source", "lang")
    labels = read_table(spark, folder, "labels")
    rejected = classify(marked, labels, carried="row").where("NOT kept").select("row.*").distinct().toDF("id", "mark")
    same = docs["doc_id"].eqNullSafe(rejected["id"]) & (F.xxhash64(docs["text"], docs["source"], docs["lang"]) == rejected["mark"])
    return docs.join(rejected, same, "left_anti")


def classified_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's evidence, site rates, score and whether it is kept."""
    return classify(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
