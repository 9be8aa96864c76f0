"""Rows at a key's earliest time, keeping every tied row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def earliest_per_key(df: DataFrame, keys: Sequence[str], time: str = "time") -> DataFrame:
    """Every row whose ``time`` equals the smallest ``time`` of its key.

    Ties and exact repeats are all kept. Written as an aggregate plus a semi join
    rather than a window, so a key holding a large share of the rows is reduced
    map-side instead of being sorted inside one task.
    """
    first = df.where(F.col(time).isNotNull()).groupBy(*keys).agg(F.min(time).alias(time))
    return df.join(first, [*keys, time], "left_semi").select(*df.columns)


def sum_at_earliest(df: DataFrame, keys: Sequence[str], value: str, time: str = "time") -> DataFrame:
    """Per key, the sum of ``value`` over the rows at the key's earliest time.

    Two aggregations: a sum per (key, time), then the sum at the smallest time
    (``min_by``). A sum over only NULL values is NULL.
    """
    per_time = (
        df.where(F.col(time).isNotNull())
        .groupBy(*keys, time)
        .agg(F.sum(value).alias(value))
    )
    return per_time.groupBy(*keys).agg(F.min_by(value, time).alias(value))
