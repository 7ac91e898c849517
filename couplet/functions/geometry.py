"""Geometry of a pair of points given as three coordinate columns each."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def euclidean_distance(p0: tuple[str, str, str], p1: tuple[str, str, str]) -> Column:
    """L2 distance between two points; null when any coordinate is null."""
    squares = [(_c(a) - _c(b)) * (_c(a) - _c(b)) for a, b in zip(p0, p1)]
    return F.sqrt(squares[0] + squares[1] + squares[2])


def axis_squared_distance(a: str | Column, b: str | Column) -> Column:
    """Squared difference of one coordinate; null when either side is null."""
    d = _c(a) - _c(b)
    return d * d


def type_prefix(type_col: str | Column = "type") -> Column:
    """First character of a coupling type such as ``2JHC``: its bond count."""
    return F.substring(_c(type_col), 1, 1)
