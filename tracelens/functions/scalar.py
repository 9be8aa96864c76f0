"""Scalar column functions.

All are compositions of ``pyspark.sql.functions`` so they stay inside whole-stage
code generation. Division uses ``try_divide`` so an undefined ratio is NULL under
ANSI mode instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tracelens.schemas import FIVE_MINUTES, HOUR, USAGE_GRID_ORIGIN

# An optional '-' followed by ASCII digits.
INTEGER_PATTERN = r"\A-?[0-9]+\z"
# Optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percentage(part, total) -> Column:
    """``100 * part / total`` as a double; NULL when total is 0 or NULL.

    Multiplying first keeps shares such as 23 of 160 exact, so that a half in a label rounds up.
    """
    return F.try_divide(_col(part).cast("double") * F.lit(100.0), _col(total).cast("double"))


def format_percent(value, digits: int = 2) -> Column:
    """A label such as ``25.00%``: the value rounded half away from zero, then '%'."""
    v = _col(value)
    return F.when(v.isNull(), F.lit(None)).otherwise(
        F.format_string(f"%.{digits}f%%", F.round(v, digits))
    )


def duration(start, end) -> Column:
    """``end - start`` of two microsecond offsets."""
    return _col(end) - _col(start)


def hour_window(time) -> Column:
    """Start of the trace hour holding ``time``."""
    t = _col(time)
    return t - F.pmod(t, F.lit(HOUR))


def usage_window(start_time) -> Column:
    """Start of the 5-minute measurement window holding ``start_time``."""
    t = _col(start_time)
    return t - F.pmod(t - F.lit(USAGE_GRID_ORIGIN), F.lit(FIVE_MINUTES))


def is_integer_text(text) -> Column:
    """True when the text is an optional '-' and ASCII digits."""
    return _col(text).rlike(INTEGER_PATTERN)


def is_decimal_text(text) -> Column:
    """True when the text is a plain or exponent-form decimal number."""
    return _col(text).rlike(DECIMAL_PATTERN)
