"""Learned models over the trace with Spark ML: task resource clusters and eviction risk.

Features are built per task with DataFrame aggregations; fitting uses Spark ML
estimators, which train from distributed partitions (k-means iterations and
logistic-regression gradient steps aggregate across executors).
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.schemas import EVICT
from tracelens.session import ensure_rdd_checkpoint_dir
from tracelens.tables import read_table

TASK = ["job_id", "task_index"]
PROFILE = ["mean_cpu_rate", "mean_memory", "mean_cpi"]


def task_profiles(task_usage: DataFrame) -> DataFrame:
    """Per task: mean CPU rate, memory use and cycles per instruction over its measurements."""
    return task_usage.groupBy(*TASK).agg(
        F.avg("cpu_rate").alias("mean_cpu_rate"),
        F.avg("canonical_memory_usage").alias("mean_memory"),
        F.avg("cycles_per_instruction").alias("mean_cpi"),
    )


def task_usage_clusters(task_usage: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Every task with its resource profile and a k-means cluster of standardized profiles.

    A profile value missing for a task (no non-NULL measurement) is filled with
    that feature's median before clustering; the reported profile keeps the NULL.
    """
    ensure_rdd_checkpoint_dir(task_usage.sparkSession)
    prof = task_profiles(task_usage).checkpoint()  # every step of the fit reads the profiles again
    filled = [f"{c}_filled" for c in PROFILE]
    pipe = Pipeline(stages=[
        Imputer(inputCols=PROFILE, outputCols=filled, strategy="median"),
        VectorAssembler(inputCols=filled, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
    ])
    model = pipe.fit(prof)
    return model.transform(prof).select(*TASK, *PROFILE, F.col("cluster").cast("int").alias("cluster"))


RISK_FEATURES = ["cpu_request", "memory_request", "priority", "scheduling_class", "job_tasks"]


def eviction_features(task_events: DataFrame) -> DataFrame:
    """Per task: largest requests, priority and class, its job's distinct tasks, and the eviction label."""
    per_task = task_events.groupBy(*TASK).agg(
        F.max("cpu_request").alias("cpu_request"),
        F.max("memory_request").alias("memory_request"),
        F.max("priority").alias("priority"),
        F.max("scheduling_class").alias("scheduling_class"),
        F.max((F.col("event_type") == EVICT).cast("int")).cast("double").alias("label"),
    )
    sizes = per_task.groupBy("job_id").agg(F.count(F.lit(1)).alias("job_tasks"))
    return per_task.join(sizes, "job_id").select(
        *TASK, *[F.col(c).cast("double").alias(c) for c in RISK_FEATURES], "label")


def eviction_risk_model(task_events: DataFrame, test_fraction_pct: int = 20, seed: int = 11) -> DataFrame:
    """Every task with its eviction label, learned eviction probability and train/test split.

    Tasks are split by a hash of their key (``test_fraction_pct`` percent held
    out), so the split is stable across runs and partitionings. Missing feature
    values are filled with the training medians.
    """
    ensure_rdd_checkpoint_dir(task_events.sparkSession)
    feats = eviction_features(task_events).checkpoint()  # every step of the fit reads the features again
    split = F.when(F.pmod(F.xxhash64(*TASK, F.lit(seed)), F.lit(100)) < test_fraction_pct, F.lit("test")).otherwise(
        F.lit("train"))
    data = feats.withColumn("split", split)
    filled = [f"{c}_filled" for c in RISK_FEATURES]
    pipe = Pipeline(stages=[
        Imputer(inputCols=RISK_FEATURES, outputCols=filled, strategy="median"),
        VectorAssembler(inputCols=filled, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipe.fit(data.where(F.col("split") == "train"))
    scored = model.transform(data)
    return scored.select(
        *TASK, *RISK_FEATURES, "label", "split",
        vector_to_array("probability")[1].alias("eviction_probability"),
    )


def held_out_auc(scored: DataFrame) -> float | None:
    """Area under the ROC curve of the held-out tasks."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    test = scored.where(F.col("split") == "test")
    if test.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="eviction_probability", labelCol="label").evaluate(test)


def task_usage_clusters_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every task with its resource profile and a k-means cluster of standardized profiles.

    Reads the trace tables in ``folder``.
    """
    return task_usage_clusters(read_table(spark, folder, "task_usage"))


def eviction_risk_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every task with its eviction label, learned eviction probability and train/test split.

    Reads the trace tables in ``folder``.
    """
    return eviction_risk_model(read_table(spark, folder, "task_events"))
