"""Telling a missing path from other read errors."""

from __future__ import annotations

from pyspark.errors import AnalysisException


def is_missing_path(error: AnalysisException) -> bool:
    """Whether a read failed because nothing lies at the path."""
    return error.getCondition() == "PATH_NOT_FOUND"
