"""The star layout: order lines, a product catalog and category translations.

Order lines are the large, growing table; products and translations are
dimensions joined by key. A dimension is broadcast only after its row count is
checked, otherwise both sides shuffle and adaptive execution splits the
partition of the one product that sits on about a tenth of all lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions import clean_key, measure_or_one
from cartlens.operators.joins import join_dimension
from cartlens.sources.tables import read_table


def translate_categories(products: DataFrame, translation: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every product row with its display category.

    category_english is the English name of the exactly equal category (null
    matches nothing); item_name is that name, else the original category.
    """
    t = translation.select(
        F.col("product_category_name").alias("_category"),
        F.col("product_category_name_english").alias("category_english"),
    )
    joined = products.select("product_id", "product_category_name", *keep).join(
        t, F.col("product_category_name") == F.col("_category"), "left"
    )
    return joined.select(
        "product_id",
        "product_category_name",
        "category_english",
        F.coalesce("category_english", "product_category_name").alias("item_name"),
        *keep,
    )


def join_products(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Each order line with its product category, as a left outer join.

    A product listed k times yields k rows; a line with an unknown or null
    product id appears once with a null category. Nothing is cleaned.
    """
    lines = order_items.select("order_id", "order_item_id", "product_id", "price", "ingested_at")
    cats = products.select(F.col("product_id").alias("_pid"), "product_category_name")
    joined = join_dimension(lines, cats, F.col("product_id") == F.col("_pid"), "left")
    return joined.select(
        "order_id", "order_item_id", "product_id", "price", "ingested_at", "product_category_name"
    )


def product_items(products: DataFrame, translation: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """(product_id, item_name) for catalog rows that yield a usable item.

    item_name is translated before it is cleaned, so 'roupa_cama ' stays
    untranslated and then becomes 'roupa_cama'. Repeated product rows are kept,
    so a line fans out over them.
    """
    named = translate_categories(products, translation, keep)
    return named.select("product_id", clean_key("item_name").alias("item_name"), *keep).where(
        F.col("item_name").isNotNull() & F.col("product_id").isNotNull()
    )


def star_lines(
    order_items: DataFrame,
    products: DataFrame,
    translation: DataFrame,
    keep: tuple[str, ...] = (),
    keep_product: tuple[str, ...] = (),
) -> DataFrame:
    """The standard order-lines table from star-layout inputs.

    Lines whose product yields no item (unknown id, null id, null category) are
    dropped, so the left join of the layout reduces to an inner join here, which
    lets the key filters reach the scans. `keep` names extra order_items columns
    to carry along after the standard ones, `keep_product` those of the matching
    products row.
    """
    lines = order_items.select(
        clean_key("order_id").alias("order_id"),
        F.col("product_id"),
        measure_or_one("price").alias("price"),
        F.col("order_item_id").cast("string").alias("order_item_id"),
        *keep,
    ).where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
    items = product_items(products, translation, keep_product)
    joined = join_dimension(lines, items, "product_id", "inner")
    return joined.select(
        "order_id",
        "item_name",
        "price",
        F.lit(1.0).alias("quantity"),
        "order_item_id",
        *keep,
        *keep_product,
    )


def load_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines of the star-layout tables in `data_dir`."""
    return star_lines(
        read_table(spark, data_dir, "order_items"),
        read_table(spark, data_dir, "products"),
        read_table(spark, data_dir, "category_translation"),
    )
