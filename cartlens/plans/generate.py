"""Stand-in order data with known planted patterns, for trying the analysis end to end.

Everything is drawn from seeded hashes of (seed, key, tag), so the output does
not depend on partitioning or task retries, and every step is a DataFrame
expression: orders come from spark.range, categories from the category table.

Catalog: categories are ranked by a seeded hash; the first tenth is popular
(weight 1.7, 20 products each), the next twelfth rare (weight 0.5), the rest plain
(weight 1.0); all but the popular ones have 12 products. Each category gets a price
band from 5-55 up to 90-900.

Orders: a table of patterns says which categories are planted together and in what
share of orders; a third of those orders hold one more category. All other orders
hold two to five categories picked by weight without replacement, fewer where the
list is short. Some orders gain two rare categories. Each line is a uniform product
of its category at a uniform price in the band; in the three cheapest categories
some lines are discounted by a uniform 15-40%.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.operators.joins import join_dimension
from cartlens.operators.ordering import with_position
from cartlens.session import materialize
from cartlens.sources.tables import read_table

# Shares of all orders that the default patterns take, and the most for one pattern.
PAIR_SHARE, TRIPLE_SHARE, LARGEST_SHARE = 0.40, 0.20, 0.25


def _unit(seed: int, *parts) -> Column:
    """A uniform draw in [0, 1) from a seeded hash of the parts."""
    h = F.xxhash64(F.lit(seed), *parts)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def generate_catalog(categories: DataFrame, seed: int = 42) -> DataFrame:
    """Products of every category: (product_id, product_category_name, product_category_name_english,
    base_price, weight, products_in_category, price_low, price_high, category_rank)."""
    ranked = categories.select(
        "product_category_name",
        "product_category_name_english",
        F.xxhash64(F.lit(seed), F.col("product_category_name"), F.lit("rank")).alias("_h"),
    )
    n_categories = categories.count()
    popular, rare = round(n_categories / 10), n_categories // 12
    ranked = with_position(ranked, [F.col("_h").asc(), F.col("product_category_name").asc()], name="category_rank")
    weight = F.when(F.col("category_rank") <= popular, 1.7).when(F.col("category_rank") <= popular + rare, 0.5).otherwise(1.0)
    low = F.lit(5.0) + F.floor(_unit(seed, F.col("product_category_name"), F.lit("low")) * 86)
    cats = ranked.select(
        "product_category_name",
        "product_category_name_english",
        "category_rank",
        weight.alias("weight"),
        low.alias("price_low"),
    ).withColumn(
        "price_high",
        F.round(F.col("price_low") * (F.lit(3.0) + _unit(seed, F.col("product_category_name"), F.lit("high")) * 7.0)),
    ).withColumn("products_in_category", F.when(F.col("weight") > 1.0, 20).otherwise(12))
    products = cats.select("*", F.explode(F.sequence(F.lit(1), F.col("products_in_category"))).alias("product_no"))
    return products.select(
        F.md5(F.concat_ws(":", F.lit(str(seed)), "product_category_name", F.col("product_no").cast("string"))).alias(
            "product_id"
        ),
        "product_category_name",
        "product_category_name_english",
        F.round(
            F.col("price_low")
            + (F.col("price_high") - F.col("price_low")) * _unit(seed, F.col("product_category_name"), F.col("product_no")),
            2,
        ).alias("base_price"),
        "weight",
        "products_in_category",
        "product_no",
        "price_low",
        "price_high",
        "category_rank",
    )


def default_patterns(catalog: DataFrame) -> DataFrame:
    """Pairs of plain categories, and triples of a pair and one more: (items, share of orders).

    A third as many pairs as there are plain categories, and half as many triples.
    """
    plain = catalog.where("weight = 1.0").select("category_rank", "product_category_name").distinct()
    names = [r[1] for r in plain.orderBy("category_rank").collect()]  # one short name per category
    n_pairs = max(len(names) // 3, int(len(names) > 1))
    pairs = [names[2 * i : 2 * i + 2] for i in range(n_pairs)]
    triples = [pair + [extra] for pair, extra in zip(pairs[: (n_pairs + 1) // 2], names[2 * n_pairs :])]
    rows = [
        (sorted(items), min(LARGEST_SHARE, share / len(group)))
        for group, share in ((pairs, PAIR_SHARE), (triples, TRIPLE_SHARE))
        for items in group
    ]
    return catalog.sparkSession.createDataFrame(rows, "items array<string>, share double")


def generate_orders(
    catalog: DataFrame,
    order_count: int,
    seed: int = 42,
    patterns: DataFrame | None = None,
    extra_share: float = 0.3,
    rare_share: float = 0.08,
    discount_share: float = 0.35,
    with_planted: bool = False,
) -> DataFrame:
    """Star-layout order lines: (order_id, order_item_id, product_id, price).

    `with_planted` adds the column `planted`: the pattern behind the line's order, empty
    for a random basket.

    `patterns` holds (items, share): categories planted together and their share of
    all orders; shares add up to at most 1. Without it, `default_patterns` are planted.
    """
    spark = catalog.sparkSession
    planted_col = ["planted"] if with_planted else []
    cats = catalog.select("product_category_name", "weight", "price_low", "price_high", "products_in_category").distinct()
    patterns = default_patterns(catalog) if patterns is None else patterns
    planted = patterns.agg(F.array_sort(F.collect_list(F.struct("items", "share"))).alias("_planted"))
    known = cats.agg(F.array_sort(F.collect_list(F.struct("product_category_name", "weight"))).alias("_known"))
    # One row: the patterns and the category list.
    orders = spark.range(order_count).crossJoin(F.broadcast(planted.crossJoin(known)))
    oid = F.col("id")
    none = F.array().cast("array<string>")

    def by_chance(tag: str, categories: Column) -> Column:
        """The categories in a random order in which heavier ones tend to come first."""
        wait = lambda c: -F.log(1 - _unit(seed, oid, F.lit(tag), c["product_category_name"])) / c["weight"]
        queue = F.array_sort(F.transform(categories, lambda c: F.struct(wait(c).alias("wait"), c["product_category_name"].alias("name"))))
        return F.transform(queue, lambda q: q["name"])

    # Patterns take consecutive stretches of [0, 1), each as long as its share.
    point = _unit(seed, oid, F.lit("pattern"))
    chosen = F.aggregate(
        "_planted",
        F.struct(F.lit(0.0).alias("end"), none.alias("items")),
        lambda seen, p: F.struct(
            (seen["end"] + p["share"]).alias("end"),
            F.when((point >= seen["end"]) & (point < seen["end"] + p["share"]), p["items"]).otherwise(seen["items"]).alias("items"),
        ),
    )["items"]
    orders = orders.select("id", "_known", chosen.alias("_pattern"), by_chance("pick", F.col("_known")).alias("_picks"))
    spread = _unit(seed, oid, F.lit("size"))
    size = F.when(spread < 0.4, 2).when(spread < 0.7, 3).when(spread < 0.9, 4).otherwise(5)
    size = F.least(size, F.greatest(F.lit(2), F.floor(F.size("_known") / 4).cast("int")))
    more = F.when(_unit(seed, oid, F.lit("extra")) < extra_share, 1).otherwise(0)
    core = F.when(F.size("_pattern") == 0, F.slice("_picks", F.lit(1), size)).otherwise(
        F.concat("_pattern", F.slice(F.array_except("_picks", "_pattern"), F.lit(1), more))
    )
    rare_two = F.slice(by_chance("rare", F.filter("_known", lambda c: c["weight"] < 1)), 1, 2)
    add_on = F.when(_unit(seed, oid, F.lit("addon")) < rare_share, rare_two).otherwise(none)
    with_items = orders.select(
        F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit("order"), oid.cast("string"))).alias("order_id"),
        oid.alias("_oid"),
        F.concat(core, F.array_except(add_on, core)).alias("_cats"),
        F.col("_pattern").alias("planted"),
    )
    lines = with_items.select("order_id", "_oid", *planted_col, F.posexplode("_cats").alias("_pos", "product_category_name"))
    cheap = cats.select("product_category_name", "price_low").orderBy("price_low", "product_category_name").limit(3).select(
        "product_category_name", F.lit(True).alias("_cheap")
    )
    cat_facts = cats.join(cheap, "product_category_name", "left")
    priced = join_dimension(lines, cat_facts, "product_category_name")
    product_no = (F.pmod(F.xxhash64(F.lit(seed), F.col("_oid"), F.col("_pos"), F.lit("product")), F.col("products_in_category")) + 1).cast("int")
    base = F.col("price_low") + (F.col("price_high") - F.col("price_low")) * _unit(seed, F.col("_oid"), F.col("_pos"), F.lit("price"))
    discount = F.when(
        F.coalesce(F.col("_cheap"), F.lit(False)) & (_unit(seed, F.col("_oid"), F.col("_pos"), F.lit("disc")) < discount_share),
        F.lit(0.60) + F.lit(0.25) * _unit(seed, F.col("_oid"), F.col("_pos"), F.lit("disc_amount")),
    ).otherwise(F.lit(1.0))
    out = priced.select(
        "order_id",
        (F.col("_pos") + 1).cast("int").alias("order_item_id"),
        "product_category_name",
        product_no.alias("product_no"),
        F.round(base * discount, 2).alias("price"),
        *planted_col,
    )
    ids = catalog.select("product_category_name", "product_no", "product_id")
    return join_dimension(out, ids, ["product_category_name", "product_no"]).select(
        "order_id", "order_item_id", "product_id", "price", *planted_col
    )


def write_star_tables(catalog: DataFrame, orders: DataFrame, out_dir: str) -> None:
    """Write generated data as a star-layout folder that the folder loader reads back."""
    catalog.select("product_id", "product_category_name", "base_price").write.mode("error").parquet(
        f"{out_dir}/products.parquet"
    )
    catalog.select("product_category_name", "product_category_name_english").distinct().write.mode("error").parquet(
        f"{out_dir}/category_translation.parquet"
    )
    orders.write.mode("error").parquet(f"{out_dir}/order_items.parquet")


def order_count_of(spark: SparkSession, data_dir: str) -> int:
    """The number of distinct orders in the folder's order lines, to size generated data alike."""
    return read_table(spark, data_dir, "order_items").select("order_id").distinct().count()


def generate_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stand-in product catalog over the folder's category list."""
    return generate_catalog(read_table(spark, data_dir, "category_translation"))


def generate_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in star-layout order lines, as many orders as the folder holds."""
    catalog = materialize(generate_catalog(read_table(spark, data_dir, "category_translation")))
    return generate_orders(catalog, order_count_of(spark, data_dir))
