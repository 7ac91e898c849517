"""Column expressions: geometry of atom pairs and null-safe arithmetic.
All are built-in Spark expressions, so they stay inside generated code."""

from couplet.functions.geometry import (axis_squared_distance, euclidean_distance,
                                        type_prefix)
from couplet.functions.numeric import finite_or_null, safe_ratio

__all__ = ["axis_squared_distance", "euclidean_distance", "type_prefix",
           "finite_or_null", "safe_ratio"]
