"""Column expressions shared by the analyses (all built-in Spark functions)."""

from tracelens.functions.scalar import (
    duration,
    format_percent,
    hour_window,
    is_decimal_text,
    is_integer_text,
    percentage,
    usage_window,
)
