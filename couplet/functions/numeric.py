"""Null-safe arithmetic used by group-relative features and preparation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator, null where the denominator is 0 or null.

    ``try_divide`` keeps the expression valid under ANSI mode, where a plain
    division by zero raises."""
    return F.try_divide(_c(numerator).cast("double"), _c(denominator).cast("double"))


def finite_or_null(c: str | Column) -> Column:
    """The value as a double, or null when it is NaN or infinite."""
    v = _c(c).cast("double")
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)
