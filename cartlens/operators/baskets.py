"""From order lines to baskets.

A basket is the sorted set of distinct items of one order that holds at least
two distinct items; single-item orders say nothing about co-purchase and are
left out of every support denominator. Building baskets is the one shuffle of
the order lines by order id; `collect_set` combines map-side, so repeated lines
of an order never cross the network twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_order_items(lines: DataFrame) -> DataFrame:
    """Distinct (order_id, item_name) pairs; price, quantity and repeats play no part."""
    return lines.select("order_id", "item_name").distinct()


def basket_sizes(lines: DataFrame) -> DataFrame:
    """Number of distinct items in every order, single-item orders included."""
    return lines.groupBy("order_id").agg(F.size(F.collect_set("item_name")).cast("long").alias("distinct_items"))


def order_item_sets(lines: DataFrame) -> DataFrame:
    """Every order with its sorted distinct items (one or more)."""
    return lines.groupBy("order_id").agg(F.array_sort(F.collect_set("item_name")).alias("items"))


def baskets(lines: DataFrame) -> DataFrame:
    """One row per order with at least two distinct items: (order_id, items sorted)."""
    return order_item_sets(lines).where(F.size("items") >= 2)


def multi_item_lines(lines: DataFrame) -> DataFrame:
    """Distinct (order_id, item_name) pairs of orders holding two or more distinct items."""
    return baskets_to_pairs(baskets(lines))


def baskets_to_pairs(basket_df: DataFrame) -> DataFrame:
    """The (order_id, item_name) pairs of a basket table."""
    return basket_df.select("order_id", F.explode("items").alias("item_name"))
