"""From raw documents to training tokens: the stages of corpus preparation, in order.

Unwanted documents go first, then all but one of each group of near duplicates, then passages that
occur earlier in what is left. The rest is mixed to the target weights and encoded. Every stage takes
(spark, documents, folder of the source tables) and returns a DataFrame; all but the last return the
columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracelens.llm import byte_bpe, mixing, quality_classifier, repeated_passages, simhash
from tracelens.session import fresh_work_dir
from tracelens.tables import read_table

STAGES = [
    ("quality classifier", quality_classifier.wanted_documents),
    ("near duplicates", simhash.one_of_each_group),
    ("repeated passages", repeated_passages.documents_without_repeats),
    ("source mix", mixing.mixed_documents),
    ("token encoding", byte_bpe.encoded_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stages to ``documents``; each result is stored in the shared folder and read by the next stage."""
    work = fresh_work_dir(spark, "corpus_pipeline")
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
