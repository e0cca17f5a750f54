"""Numeric column helpers."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def round_half_even(col: Column | str, places: int) -> Column:
    """Round a double half to even on its binary value, as NumPy and pandas do.

    ``bround`` rounds the decimal expansion instead and disagrees on values such
    as 2.675; scaling and ``rint`` matches the array libraries.
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10 ** places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def nan_to_null(col: Column | str) -> Column:
    """Treat NaN as missing: Spark orders NaN above every number."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, null when either side is null or den is 0."""
    return F.try_divide(num.cast("double"), F.when(den != 0, den.cast("double")))
