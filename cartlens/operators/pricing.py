"""Item price facts and the low-price cutoff."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.operators.ordering import with_position


PRICE_COLUMNS = ["item_name", "average_price", "total_units_sold", "total_revenue"]


def item_facts(lines: DataFrame) -> DataFrame:
    """Per item: the price facts of item_prices plus the number of lines."""
    return lines.groupBy("item_name").agg(
        F.avg("price").alias("average_price"),
        F.sum("quantity").alias("total_units_sold"),
        F.sum("price").alias("total_revenue"),
        F.count(F.lit(1)).alias("lines"),
    )


def item_prices(lines: DataFrame) -> DataFrame:
    """Per item: unweighted mean line price, summed quantity and summed line price.

    All lines count, including single-item orders and repeated lines; revenue is
    not multiplied by quantity.
    """
    return item_facts(lines).select(*PRICE_COLUMNS)


def low_price_cutoff(prices: DataFrame, percentile: float) -> DataFrame:
    """One row: the linearly interpolated percentile of the item average prices.

    With the n averages sorted as v0..v(n-1) and h = (n - 1) * p / 100, the cutoff
    is v(floor h) + (h - floor h) * (v(ceil h) - v(floor h)); null with no items.
    The two order statistics are found by a distributed sort, so no task holds
    all item prices.
    """
    values = prices.select(F.col("average_price").alias("v"))
    ranked = with_position(values, [F.col("v").asc()], name="_pos")
    h = (F.col("_n") - 1) * F.lit(float(percentile)) / F.lit(100.0)
    stats = ranked.agg(F.count(F.lit(1)).alias("_n")).select(
        h.alias("_h"), F.floor(h).alias("_lo"), F.ceil(h).alias("_hi")
    )
    picks = ranked.crossJoin(F.broadcast(stats)).where(
        (F.col("_pos") == F.col("_lo") + 1) | (F.col("_pos") == F.col("_hi") + 1)
    )
    lo = F.max(F.when(F.col("_pos") == F.col("_lo") + 1, F.col("v")))
    hi = F.max(F.when(F.col("_pos") == F.col("_hi") + 1, F.col("v")))
    frac = F.max(F.col("_h") - F.col("_lo"))
    return picks.agg((lo + frac * (hi - lo)).alias("low_price_cutoff"))
