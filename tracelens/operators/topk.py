"""Top-k reports with a dense 1-based rank column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order`` with ``rank`` 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k merged once, so only
    ``k`` rows per partition move; the rank is then numbered over those k rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "*")
