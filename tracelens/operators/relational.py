"""Small relational building blocks with logic of their own (filters, joins and aggregates)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_columns_equal(df: DataFrame, a: str, b: str) -> DataFrame:
    """Rows where two columns are equal; a NULL on either side never matches."""
    return df.where(F.col(a) == F.col(b))


def filter_any_threshold(df: DataFrame, limits: Mapping[str, Column | float]) -> DataFrame:
    """Rows where any metric reaches its limit (``>=``); a NULL metric fails only its own test."""
    cond = F.lit(False)
    for c, lim in limits.items():
        cond = cond | F.coalesce(F.col(c) >= (lim if isinstance(lim, Column) else F.lit(lim)), F.lit(False))
    return df.where(cond)


def filter_groups(df: DataFrame, keys: Sequence[str], agg: Column, predicate) -> DataFrame:
    """Groups whose aggregate satisfies a predicate (HAVING): keys and the aggregate ``value``."""
    return df.groupBy(*keys).agg(agg.alias("value")).where(predicate(F.col("value")))


def fill_zero(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """NULL counts (for example after an outer join) read as 0."""
    return df.select(*[F.coalesce(F.col(c), F.lit(0)).alias(c) if c in cols else F.col(c) for c in df.columns])


def join_left_counts(totals: DataFrame, hits: DataFrame, key: str) -> DataFrame:
    """Left equi-join of two per-key aggregates; a NULL key is kept but matches nothing."""
    right = hits.withColumnRenamed(key, "_hit_key")
    return totals.join(right, F.col(key) == F.col("_hit_key"), "left").drop("_hit_key")


def count_distinct_by(df: DataFrame, keys: Sequence[str], entity: Sequence[str], name: str = "distinct") -> DataFrame:
    """Exact distinct composite entities per group; entities holding a NULL still count."""
    return (df.select(*keys, *entity).distinct().groupBy(*keys)
            .agg(F.count(F.lit(1)).alias(name)))


def approx_distinct_by(df: DataFrame, keys: Sequence[str], col: str, rsd: float = 0.05) -> DataFrame:
    """HyperLogLog++ estimate per group with the exact count and whether it is within 3 rsd (+1)."""
    est = df.groupBy(*keys).agg(F.approx_count_distinct(col, rsd).alias("estimate"))
    exact = df.select(*keys, col).where(F.col(col).isNotNull()).distinct().groupBy(*keys).agg(
        F.count(F.lit(1)).alias("exact"))
    j = est.join(exact, [est[k].eqNullSafe(exact[k]) for k in keys], "left").select(
        *[est[k] for k in keys], "estimate", F.coalesce("exact", F.lit(0)).alias("exact"))
    bound = F.floor(F.col("exact") * F.lit(3 * rsd)) + F.lit(1)
    return j.withColumn("within_bound", F.abs(F.col("estimate") - F.col("exact")) <= bound)


def pearson_corr(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """One row of Pearson correlations with NULL read as 0; NULL when a side is constant."""
    out = []
    for x, y in pairs:
        fx, fy = F.coalesce(F.col(x), F.lit(0.0)), F.coalesce(F.col(y), F.lit(0.0))
        out.append(F.try_divide(F.covar_pop(fx, fy), F.stddev_pop(fx) * F.stddev_pop(fy)).alias(f"{x}_{y}"))
    return df.agg(*out)
