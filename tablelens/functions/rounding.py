"""Rounding as reports print it: half away from zero.

Spark's ``round`` rounds half up (away from zero) on the decimal value of the
double, which is what reports need; this wrapper keeps the choice in one place.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(c: Column, digits: int) -> Column:
    return F.round(c, digits)


def pct(numerator: Column, denominator: Column, digits: int = 2) -> Column:
    """``100 * numerator / denominator`` rounded; null when the denominator is 0."""
    return F.round(F.try_divide(numerator.cast("double") * 100.0, denominator.cast("double")), digits)
