"""Exact and estimated quantiles of numeric columns.

The exact p-quantile of n non-NULL values is the value at 1-based position
``ceil(p*n)`` in ascending order. Collecting all values (or all distinct values)
into one task does not scale, so the exact search narrows a value range in a few
passes instead. The first pass counts the values and takes an estimated bracket
around each wanted rank (two ``percentile_approx`` values just below and above
it). Each later pass counts the values of every open range per bucket of a
fixed-size histogram (a distributed aggregate returning at most ``buckets`` rows
per range) and keeps the bucket holding the wanted rank. The bracket is checked
by counting the values below it; if it misses the rank, the search falls back
to the full value range, so the result is exact either way. A bucket keeps its
real min and max, so ranges collapse fast; once a bucket holds at most
``buckets`` rows its distinct values are listed and the rank is read off. All
quantiles asked for are searched in the same passes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BELOW = -1


def rank_of(p: float, n: int) -> int:
    """1-based position ``ceil(p*n)``, computed on the decimal value of p."""
    return max(1, math.ceil(Fraction(str(p)) * n))


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probs: Sequence[float],
    buckets: int = 16384,
    max_passes: int = 64,
    accuracy: int = 10000,
) -> dict[tuple[str, float], float | None]:
    """Exact ``ceil(p*n)``-th smallest value for every column and probability.

    Returns ``{(column, p): value}``; the value is None when the column has no
    non-NULL value.
    """
    vals = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    margin = 2.0 / accuracy
    edges = sorted({min(1.0, max(0.0, p + d)) for p in probs for d in (-margin, margin)})
    stats = vals.agg(
        *[F.count(c).alias(f"n_{i}") for i, c in enumerate(columns)],
        *[F.min(c).alias(f"lo_{i}") for i, c in enumerate(columns)],
        *[F.max(c).alias(f"hi_{i}") for i, c in enumerate(columns)],
        *[F.percentile_approx(c, edges, accuracy).alias(f"q_{i}") for i, c in enumerate(columns)],
    ).first()
    result: dict[tuple[str, float], float | None] = {}
    # open searches: (column index, lo, hi, rank, check_below) -> targets
    open_: dict[tuple, list[tuple[str, float]]] = {}
    full: dict[int, tuple[float, float]] = {}
    for i, c in enumerate(columns):
        n = stats[f"n_{i}"]
        if not n:
            for p in probs:
                result[(c, p)] = None
            continue
        full[i] = (float(stats[f"lo_{i}"]), float(stats[f"hi_{i}"]))
        approx = dict(zip(edges, stats[f"q_{i}"]))
        for p in probs:
            lo = approx[min(1.0, max(0.0, p - margin))]
            hi = approx[min(1.0, max(0.0, p + margin))]
            key = (i, float(lo), float(hi), rank_of(p, n), True)
            open_.setdefault(key, []).append((c, p))
    passes = 0
    while open_:
        passes += 1
        if passes > max_passes:
            raise RuntimeError("exact quantile search did not converge")
        ranges = sorted({(i, lo, hi, below) for i, lo, hi, _, below in open_})
        hist = _histogram(vals, columns, ranges, buckets).collect()
        by_range: dict[int, list] = {}
        for r in hist:
            by_range.setdefault(r["rid"], []).append(r)
        nxt: dict[tuple, list[tuple[str, float]]] = {}
        small: dict[tuple, list[tuple[str, float]]] = {}
        for (i, lo, hi, k, below), targets in open_.items():
            rows = by_range.get(ranges.index((i, lo, hi, below)), [])
            before = sum(r["cnt"] for r in rows if r["b"] == BELOW)
            inside = sorted((r for r in rows if r["b"] != BELOW), key=lambda r: r["b"])
            if not before < k <= before + sum(r["cnt"] for r in inside):
                flo, fhi = full[i]
                nxt.setdefault((i, flo, fhi, k, False), []).extend(targets)
                continue
            k -= before
            seen = 0
            for r in inside:
                if seen + r["cnt"] >= k:
                    break
                seen += r["cnt"]
            k2, blo, bhi = k - seen, r["vmin"], r["vmax"]
            if blo == bhi:
                for t in targets:
                    result[t] = blo
            elif r["cnt"] <= buckets:
                small.setdefault((i, blo, bhi, k2), []).extend(targets)
            else:
                nxt.setdefault((i, blo, bhi, k2, False), []).extend(targets)
        if small:
            _finish_small(vals, columns, small, result)
        open_ = nxt
    return result


def _in_range(v: Column, lo: float, hi: float) -> Column:
    return (v >= F.lit(lo)) & (v <= F.lit(hi))


def _histogram(vals: DataFrame, columns, ranges, buckets: int) -> DataFrame:
    """Per range: counts, min and max per bucket; with ``below`` also the count under the range."""
    entries = []
    for rid, (i, lo, hi, below) in enumerate(ranges):
        v = F.col(columns[i])
        width = (hi - lo) if math.isfinite(hi - lo) else None
        if width:
            b = F.least(F.floor((v - F.lit(lo)) / F.lit(width) * F.lit(buckets)), F.lit(buckets - 1))
        else:
            b = F.when(v == F.lit(lo), F.lit(0)).otherwise(F.lit(buckets - 1))
        bucket = F.when(_in_range(v, lo, hi), b)
        if below:
            bucket = F.when(v < F.lit(lo), F.lit(BELOW)).otherwise(bucket)
        entries.append(F.when(bucket.isNotNull(), F.struct(
            F.lit(rid).alias("rid"), bucket.cast("long").alias("b"), v.alias("v"))))
    return (
        vals.select(F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("e"))
        .groupBy("e.rid", "e.b")
        .agg(F.count(F.lit(1)).alias("cnt"), F.min("e.v").alias("vmin"), F.max("e.v").alias("vmax"))
    )


def _finish_small(vals: DataFrame, columns, small, result) -> None:
    keys = list(small)
    entries = [
        F.when(_in_range(F.col(columns[i]), lo, hi), F.struct(F.lit(sid).alias("sid"), F.col(columns[i]).alias("v")))
        for sid, (i, lo, hi, _) in enumerate(keys)
    ]
    rows = (
        vals.select(F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("e"))
        .groupBy("e.sid", "e.v")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .collect()
    )
    per: dict[int, list] = {}
    for r in rows:
        per.setdefault(r["sid"], []).append((r["v"], r["cnt"]))
    for sid, key in enumerate(keys):
        k = key[3]
        seen = 0
        for v, cnt in sorted(per[sid], key=lambda t: (math.isnan(t[0]), t[0])):
            seen += cnt
            if seen >= k:
                for t in small[key]:
                    result[t] = v
                break


def approx_quantile(col: str, p: float, accuracy: int = 10000) -> Column:
    """Estimated p-quantile (rank error at most n/accuracy), an input value."""
    return F.percentile_approx(col, p, accuracy)
