"""Point-in-interval join: equal key and ``start <= time <= end`` (both ends inclusive).

An equi-join on the key alone with the range as a residual test compares every
point with every interval of the key, which grows with the square of a busy
key. Here an interval belongs to the narrowest of a few width classes that is at
least as long as it is, each four times as wide as the one before, and is copied
to the buckets of that width it touches, which are two at most. A point is copied
once per class and meets only intervals of its own bucket, whatever their length.
An interval with ``end < start`` matches nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CLASS, _BUCKET = "_class", "_bucket"
_LONGEST = 1 << 63


def points_in_intervals(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    time: str,
    start: str,
    end: str,
    bucket_width: int,
    how: str = "inner",
) -> DataFrame:
    """All (point, interval) pairs with equal keys and ``start <= time <= end``.

    Output holds the point's columns and the interval's columns (keys once). With ``how`` "left",
    every point also has rows without an interval.
    """
    widths = [bucket_width]
    while widths[-1] * 4 < _LONGEST:
        widths.append(widths[-1] * 4)
    length = F.col(end) - F.col(start)
    own = sum((F.when(length > w, 1).otherwise(0) for w in widths[:-1]), F.lit(0))
    width = F.element_at(F.array(*map(F.lit, widths)), F.col(_CLASS) + 1)
    iv = intervals.where(F.col(start) <= F.col(end)).withColumn(_CLASS, own).withColumn(
        _BUCKET, F.explode(F.sequence(F.floor(F.col(start) / width), F.floor(F.col(end) / width))))
    pts = points.withColumn(_CLASS, F.explode(F.array(*map(F.lit, range(len(widths)))))).withColumn(
        _BUCKET, F.floor(F.col(time) / width))
    keyed = iv.withColumnsRenamed({c: f"_own_{c}" for c in [*keys, _CLASS, _BUCKET]})
    same = [pts[c] == keyed[f"_own_{c}"] for c in [*keys, _CLASS, _BUCKET]]
    joined = pts.join(keyed, [*same, pts[time] >= keyed[start], pts[time] <= keyed[end]], how)
    return joined.drop(_CLASS, _BUCKET, *[f"_own_{c}" for c in [*keys, _CLASS, _BUCKET]])
