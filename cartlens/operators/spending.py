"""What orders spend beside an item, and what an item's discounts pull in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.operators.joins import join_dimension
from cartlens.session import materialize


def value_beside(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Mean spending of orders with and without each of `items` (item_name).

    Returns item_name, orders_with, other_value_with (mean line prices of other items in
    those orders), orders_without and value_without (mean line prices in all remaining
    orders, null if there are none).

    Orders without an item are never listed: their number and value are the totals over
    all orders minus those of the orders with it. Sums are decimals with ten places, so
    the differences are exact and do not depend on the order of addition. Prices too
    large for such a decimal are left out.
    """
    price = F.col("price").try_cast("decimal(38,10)")
    # Both groupings below are by order, so one shuffle serves them.
    spent = lines.select("order_id", "item_name", price.alias("price")).repartition("order_id")
    spent = spent.groupBy("order_id", "item_name").agg(F.coalesce(F.sum("price"), F.lit(0)).alias("value"))
    orders = materialize(
        spent.groupBy("order_id").agg(F.sum("value").alias("total"), F.collect_list(F.struct("item_name", "value")).alias("held"))
    )
    every = orders.agg(F.count(F.lit(1)).alias("_orders"), F.sum("total").alias("_total"))
    held = join_dimension(orders.select("total", F.inline("held")), items.select("item_name"), "item_name", "left_semi")
    with_item = held.groupBy("item_name").agg(
        F.count(F.lit(1)).alias("orders_with"), F.sum(F.col("total") - F.col("value")).alias("_beside"), F.sum("total").alias("_theirs")
    )
    left = F.col("_orders") - F.col("orders_with")
    return with_item.crossJoin(F.broadcast(every)).select(
        "item_name",
        "orders_with",
        (F.col("_beside").cast("double") / F.col("orders_with")).alias("other_value_with"),
        left.alias("orders_without"),
        F.when(left > 0, (F.col("_total") - F.col("_theirs")).cast("double") / F.nullif(left, F.lit(0))).alias("value_without"),
    )


def discount_pull(lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """Confidence of one-to-one rules where the first item was discounted, and where it was not.

    `lines` holds order_id, item_name and the boolean `discounted`; `pairs` holds item_a and
    item_b. The discounted items travel within the basket, so each basket is read once.
    """
    sets = lines.groupBy("order_id").agg(
        F.array_sort(F.collect_set("item_name")).alias("items"),
        F.array_sort(F.collect_set(F.when(F.col("discounted"), F.col("item_name")))).alias("cheaper"),
    )
    baskets = sets.where(F.size("items") >= 2).groupBy("items", "cheaper").agg(F.count(F.lit(1)).alias("weight"))
    held = baskets.select("items", "cheaper", "weight", F.explode("items").alias("item_a"))
    held = join_dimension(held, pairs.select("item_a", "item_b"), "item_a")
    cheaper, both = F.array_contains("cheaper", F.col("item_a")), F.array_contains("items", F.col("item_b"))
    count = lambda which: F.coalesce(F.sum(F.when(which, F.col("weight"))), F.lit(0))
    counts = held.groupBy("item_a", "item_b").agg(
        count(cheaper).alias("baskets_discounted"), count(cheaper & both).alias("_discounted"),
        count(~cheaper).alias("baskets_full_price"), count(~cheaper & both).alias("_full_price"),
    )
    share = lambda name: (F.col(f"_{name}") / F.nullif(F.col(f"baskets_{name}"), F.lit(0))).alias(f"confidence_{name}")
    return counts.select("item_a", "item_b", "baskets_discounted", share("discounted"), "baskets_full_price", share("full_price"))
