"""Column expressions used across the library."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(x: Column) -> Column:
    """The value when it is a finite double, else null (NaN and both infinities included)."""
    x = x.cast("double")
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def is_non_finite(x: Column) -> Column:
    """True for NaN and +/-Infinity, false for finite values, null for null."""
    x = x.cast("double")
    return F.isnan(x) | (F.abs(x) == F.lit(float("inf")))


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double; a zero (or null) denominator gives 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def round_half_away(x: Column, digits: int) -> Column:
    """Round half away from zero to ``digits`` decimals; null stays null."""
    return F.round(x, digits)


def finite_array(features: Column) -> Column:
    """Apply :func:`finite_or_null` to every element of an array column."""
    return F.transform(features, finite_or_null)
