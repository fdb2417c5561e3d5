"""The items most closely bought together with each item, however rare they are."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.operators.joins import join_dimension
from cartlens.operators.ordering import exact_ratio, with_position
from cartlens.session import materialize


def pair_counts(basket_df: DataFrame) -> DataFrame:
    """(x, y, both): how many baskets hold items x < y, for every pair that any basket holds."""
    return (
        basket_df.select("items", F.posexplode("items").alias("_at", "x"))
        .select("x", F.explode(F.slice("items", F.col("_at") + 2, F.size("items"))).alias("y"))
        .groupBy("x", "y")
        .agg(F.count(F.lit(1)).alias("both"))
    )


def companions(basket_df: DataFrame, k: int = 10) -> DataFrame:
    """Each item's `k` best companions: (item, position, companion, orders, confidence, score).

    score is the product of the confidences in both directions, orders * orders /
    (baskets with the item * baskets with the companion). Ranks compare scores as exact
    fractions, ties go to the smaller companion. There is no least support.

    Pairs outnumber order lines, so they hold numbers in the order of the items instead of
    names, and each item brings its count of baskets along. A hot item has nearly every
    other as a companion. Its pairs are counted map-side and ranked in pieces: every task
    keeps only the `k` best that it sees of an item before they meet.
    """
    listed = basket_df.select("order_id", F.explode("items").alias("item"))
    held = listed.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    held = materialize(with_position(held, [F.col("item")], "at"))
    numbered = join_dimension(listed, held, "item").groupBy("order_id").agg(F.array_sort(F.collect_list(F.struct("at", "n"))).alias("items"))
    sides = F.array(F.struct(F.col("x").alias("item"), F.col("y").alias("companion")), F.struct(F.col("y").alias("item"), F.col("x").alias("companion")))
    both_ways = pair_counts(numbered).select("both", F.inline(sides)).select("both", "item.at", "item.n", F.col("companion.at").alias("other"), F.col("companion.n").alias("n_other"))
    # Within one item its own count is the same throughout, so it plays no part in the order.
    best = Window.partitionBy("at").orderBy(exact_ratio(F.col("both") * F.col("both"), F.col("n_other")).desc(), "other")
    ranked = both_ways.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
    named = join_dimension(ranked, held.select("at", "item"), "at")
    named = join_dimension(named, held.select(F.col("at").alias("other"), F.col("item").alias("companion")), "other")
    both = F.col("both").cast("double")
    return named.select(
        "item", "position", "companion", F.col("both").alias("orders"),
        (both / F.col("n")).alias("confidence"), (both * both / (F.col("n").cast("double") * F.col("n_other"))).alias("score"),
    )
