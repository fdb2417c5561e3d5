"""Numeric column helpers: display rounding and priority tiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: Column | str, places: int) -> Column:
    """Round the scaled double to the nearest integer, ties to even, and scale back.

    This is rint(x * 10^d) / 10^d, which is what array libraries do for decimal
    rounding of floats. Spark's round and bround work on the decimal expansion
    instead, and they disagree with it on values such as 0.00125.
    """
    x = F.col(c) if isinstance(c, str) else c
    scale = float(10 ** places)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def lift_tier(lift: Column | str) -> Column:
    """'High' for lift >= 2.0, 'Medium' for >= 1.5, else 'Low'."""
    x = F.col(lift) if isinstance(lift, str) else lift
    return F.when(x >= 2.0, "High").when(x >= 1.5, "Medium").otherwise("Low")
