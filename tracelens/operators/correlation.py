"""Pearson correlation over all pairs of two tables sharing a key, without the fan-out.

A many-to-many join pairs every left row of a key with every right row, so a
busy key multiplies its row count. Instead each side is reduced per key to a
count, a mean and a centered sum of squares, the two reductions are joined one
to one, and the pair-level moments are rebuilt exactly:

    N   = sum(a*b)
    mx  = sum(a*b*xbar) / N,  my = sum(a*b*ybar) / N
    Sxy = sum(a*(xbar-mx) * b*(ybar-my))
    Sxx = sum(b*(M2x + a*(xbar-mx)^2)),  Syy = sum(a*(M2y + b*(ybar-my)^2))

Centering on per-key and global means keeps precision on near-constant data.
The joined per-key table (one row per key) is checkpointed, so the raw inputs
are scanned once although the global means and the centered sums are two
aggregations over it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelens.session import ensure_rdd_checkpoint_dir


def _per_key(df: DataFrame, keys: Sequence[str], cols: Sequence[str], prefix: str) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias(f"{prefix}_n")]
    for c in cols:
        aggs.append(F.avg(c).alias(f"{prefix}_mean_{c}"))
        aggs += [F.min(c).alias(f"{prefix}_min_{c}"), F.max(c).alias(f"{prefix}_max_{c}")]
        aggs.append((F.var_pop(c) * F.count(F.lit(1))).alias(f"{prefix}_m2_{c}"))
    return df.groupBy(*keys).agg(*aggs)


def paired_correlations(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    pairs: Sequence[tuple[str, str, str]],
) -> DataFrame:
    """One row with the Pearson correlation of each ``(left_col, right_col, name)`` pair.

    Values must be non-NULL (fill them first). A correlation is NULL when there
    are fewer than two pairs or either side is constant over the pairs.
    """
    lcols = sorted({p[0] for p in pairs})
    rcols = sorted({p[1] for p in pairs})
    lk = _per_key(left.select(*keys, *lcols), keys, lcols, "l")
    rk = _per_key(right.select(*keys, *rcols), keys, rcols, "r")
    ensure_rdd_checkpoint_dir(left.sparkSession)
    j = lk.join(rk, list(keys), "inner").checkpoint()
    w = F.col("l_n") * F.col("r_n")
    n_total = F.sum(w)
    mean_row = j.select(F.struct(
        *[(F.sum(w * F.col(f"l_mean_{c}")) / n_total).alias(f"l_{c}") for c in lcols],
        *[(F.sum(w * F.col(f"r_mean_{c}")) / n_total).alias(f"r_{c}") for c in rcols],
    )).scalar()
    means = {("l", c): mean_row[f"l_{c}"] for c in lcols} | {("r", c): mean_row[f"r_{c}"] for c in rcols}
    out = []
    for lc, rc, name in pairs:
        dx = F.col(f"l_mean_{lc}") - means[("l", lc)]
        dy = F.col(f"r_mean_{rc}") - means[("r", rc)]
        sxy = F.sum(F.col("l_n") * dx * F.col("r_n") * dy)
        sxx = F.sum(F.col("r_n") * (F.col(f"l_m2_{lc}") + F.col("l_n") * dx * dx))
        syy = F.sum(F.col("l_n") * (F.col(f"r_m2_{rc}") + F.col("r_n") * dy * dy))
        # by raw values: means of equal values may differ in the last digit
        varies_x = F.max(f"l_max_{lc}") > F.min(f"l_min_{lc}")
        varies_y = F.max(f"r_max_{rc}") > F.min(f"r_min_{rc}")
        corr = F.when(
            (n_total >= 2) & varies_x & varies_y & (sxx > 0) & (syy > 0),
            sxy / F.sqrt(sxx * syy),
        )
        out.append(corr.alias(name))
    return j.agg(*out)
