"""Approximate answers with stated error bounds, for inputs too large to count exactly.

approx_pair_support reads pair frequencies from Spark's mergeable frequent-items
sketch, whose error is deterministic: no pair is ever counted on its own, and a
task keeps a sketch of fixed size however many pairs there are.

approx_low_price_cutoff uses Spark's Greenwald-Khanna percentile sketch, whose
rank error is deterministic; approx_basket_count uses HyperLogLog++ for the
distinct orders, merged from per-partition sketches, and a sample of whole orders
for the share that holds several items.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.operators import baskets as basket_ops
from cartlens.operators import pricing
from cartlens.session import materialize
from cartlens.sources import star as star_src
from cartlens.sources import till as till_src


# Pairs that one sketch tracks, and the most by which it overstates a pair, as a
# share of the pair rows it has seen (3.5 by the size of its table of 65,536).
TRACKED_PAIRS = 49_152
SKETCH_ERROR = 3.5 / 65_536


def approx_pair_support(basket_df: DataFrame, must_include: float = 0.01, max_error: float = 0.001) -> DataFrame:
    """(item_x, item_y, support_estimate) for frequent item pairs.

    Pairs with support >= must_include appear, pairs more than max_error below it do
    not, and no estimate is more than max_error too high or at all too low. Large
    baskets hold many pairs, so pairs are dealt over as many sketches as keep each
    one's error within a quarter of max_error on average.
    """
    pairs_held = F.size("items").cast("long") * (F.size("items") - 1) / 2
    n, n_pairs = basket_df.agg(F.count(F.lit(1)), F.coalesce(F.sum(pairs_held), F.lit(0.0))).first()
    sketches = max(1, math.ceil(4 * n_pairs * SKETCH_ERROR / (max_error * max(n, 1))))
    first = basket_df.select("items", F.posexplode("items").alias("_at", "item_x"))
    pairs = first.select("item_x", F.explode(F.slice("items", F.col("_at") + 2, F.size("items"))).alias("item_y"))
    # The sketch takes text, and JSON keeps any two names apart.
    keyed = pairs.select(F.to_json(F.array("item_x", "item_y")).alias("pair"))
    found = keyed.groupBy(F.pmod(F.xxhash64("pair"), F.lit(sketches)).alias("sketch")).agg(
        F.expr(f"approx_top_k(pair, {TRACKED_PAIRS}, {TRACKED_PAIRS})").alias("top")
    )
    support = found.select(F.inline("top")).select(
        F.from_json("item", "array<string>").alias("items"), (F.col("count") / F.lit(float(n))).alias("support_estimate")
    )
    return support.where(F.col("support_estimate") >= must_include).select(
        F.element_at("items", 1).alias("item_x"), F.element_at("items", 2).alias("item_y"), "support_estimate"
    )


def approx_low_price_cutoff(prices: DataFrame, percentile: float = 25.0, accuracy: int = 10_000) -> DataFrame:
    """One row: the percentile of item average prices within a rank error of n / accuracy."""
    return prices.agg(
        F.percentile_approx("average_price", percentile / 100.0, accuracy).alias("low_price_cutoff")
    )


def approx_basket_count(lines: DataFrame, relative_sd: float = 0.005, sampled_orders: int = 200_000) -> DataFrame:
    """One row: estimated distinct orders and multi-item baskets.

    Distinct orders come from a HyperLogLog++ sketch (standard error relative_sd).
    The share of them that hold two or more distinct items comes from about
    sampled_orders whole orders, picked by a hash of the order id, so only those are
    grouped; with 200,000 orders that share is off by about 0.1%.
    """
    orders = lines.agg(F.approx_count_distinct("order_id", relative_sd)).first()[0]
    buckets = 1 << 30
    picked = F.pmod(F.xxhash64("order_id"), F.lit(buckets)) < math.ceil(buckets * min(1.0, sampled_orders / max(orders, 1)))
    per_order = lines.where(picked).groupBy("order_id").agg(F.min("item_name").alias("_lo"), F.max("item_name").alias("_hi"))
    share = F.coalesce(F.avg((F.col("_lo") < F.col("_hi")).cast("double")), F.lit(0.0))
    return per_order.agg(
        F.lit(orders).cast("long").alias("unique_orders_estimate"),
        F.round(share * orders).cast("long").alias("basket_orders_estimate"),
    )


def approx_pair_support_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent item pairs of the star-layout baskets with bounded support error."""
    basket_df = materialize(basket_ops.baskets(star_src.load_star(spark, data_dir)))
    return approx_pair_support(basket_df)


def approx_low_price_cutoff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """25th percentile of till-export item average prices, within 1% of rank."""
    return approx_low_price_cutoff(pricing.item_prices(till_src.load_till_files(spark, data_dir)))


def approx_basket_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct orders and multi-item baskets of the star layout."""
    return approx_basket_count(star_src.load_star(spark, data_dir))
