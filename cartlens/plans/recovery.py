"""Does the miner find what is there? Plant known patterns in stand-in orders and look for them in the results.

The pattern behind each order travels with its lines, so the table compares what was
planted with what was mined, for a category list of any length from five.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions import clean_key
from cartlens.params import DEFAULT_PARAMS, AnalysisParams
from cartlens.plans.analysis import Analysis
from cartlens.plans.generate import LARGEST_SHARE, PAIR_SHARE, TRIPLE_SHARE, generate_catalog, generate_orders
from cartlens.session import materialize
from cartlens.sources.star import star_lines

#: Orders made for each category, and the fewest in all.
ORDERS_PER_CATEGORY, LEAST_ORDERS = 500, 10_000


def patterns_over(names: list[str]) -> list[tuple[list[str], float]]:
    """Pairs and triples of categories with their shares of all orders.

    Twenty or more categories get nine pairs and four triples, shorter lists one of each
    for every five. Patterns take the names in turn and start over at the end of the list.
    """
    if len(names) < 5:
        raise ValueError(f"patterns need at least five categories, got {len(names)}")
    pairs, triples = (9, 4) if len(names) >= 20 else (len(names) // 5,) * 2
    out, at = [], 0
    for size, count, share in ((2, pairs, PAIR_SHARE), (3, triples, TRIPLE_SHARE)):
        for _ in range(count):
            items = [names[(at + i) % len(names)] for i in range(size)]
            out.append((sorted(items), min(LARGEST_SHARE, share / count)))
            at += size
    return out


def recover_patterns(categories: DataFrame, params: AnalysisParams = DEFAULT_PARAMS, seed: int = 42) -> DataFrame:
    """(pattern, planted_orders, baskets, support, best_lift) of each planted pattern.

    `categories` has a column `category`. best_lift is the largest lift of a kept rule
    whose sides together are the pattern. What the miner does not find is null.
    """
    spark = categories.sparkSession
    named = categories.select(clean_key("category").alias("product_category_name")).where("product_category_name is not null").distinct()
    named = named.withColumn("product_category_name_english", F.col("product_category_name"))
    catalog = materialize(generate_catalog(named, seed))
    # One short name for each category; popular ones come last, as they are in many baskets anyway.
    ranked = catalog.select("weight", "category_rank", "product_category_name").distinct().orderBy("weight", "category_rank")
    names = [r["product_category_name"] for r in ranked.collect()]
    patterns = spark.createDataFrame(patterns_over(names), "items array<string>, share double")
    n_orders = max(LEAST_ORDERS, ORDERS_PER_CATEGORY * len(names))
    orders = materialize(generate_orders(catalog, n_orders, seed, patterns, with_planted=True))
    planted = orders.where(F.size("planted") > 0).groupBy(F.col("planted").alias("pattern"))
    planted = planted.agg(F.count_distinct("order_id").alias("planted_orders"))

    run = Analysis(star_lines(orders, catalog, named), params)
    sets = run.itemsets.select(F.col("items").alias("pattern"), F.col("freq").alias("baskets"), "support")
    whole = F.array_sort(F.concat("antecedent", "consequent"))
    lifts = run.rules.groupBy(whole.alias("pattern")).agg(F.max("lift").alias("best_lift"))
    return planted.join(sets, "pattern", "left").join(lifts, "pattern", "left").select(
        "pattern", "planted_orders", "baskets", "support", "best_lift"
    )
