"""Two-slice share tables, the data behind a part-of-whole chart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelens.functions import format_percent, percentage


def share_breakdown(
    one_row: DataFrame,
    slices: list[tuple[str, Column]],
    total: Column,
) -> DataFrame:
    """Rows ``(label, value, share, share_text)`` for each labelled slice of a one-row input.

    ``share = 100 * value / total`` (NULL when the total is NULL or 0) and
    ``share_text`` is the share rounded to two decimals followed by '%'.
    """
    stacked = one_row.select(
        F.explode(
            F.array(*[F.struct(F.lit(lbl).alias("label"), v.alias("value")) for lbl, v in slices])
        ).alias("s"),
        total.alias("_total"),
    )
    share = percentage(F.col("s.value"), F.col("_total"))
    return stacked.select(
        F.col("s.label").alias("label"),
        F.col("s.value").alias("value"),
        share.alias("share"),
        format_percent(share).alias("share_text"),
    )
