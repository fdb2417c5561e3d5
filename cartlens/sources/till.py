"""Till exports: raw text lines from store tills and a stock catalog.

Every value arrives as text. Keys are stripped of Unicode white space and the
'missing' tokens; price and quantity are read only when they are plain decimal
numerals, else default to 1. The catalog lists some codes more than once; the
first listing in file order wins, found with a grouped minimum (which combines
map-side) rather than a window over each code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions import clean_key, text_measure_or_one
from cartlens.operators.joins import join_dimension
from cartlens.sources.headers import order_lines
from cartlens.sources.tables import read_table


def till_line_id() -> F.Column:
    """'<source_file>:<line_no>', the identity of a till export line."""
    return F.concat_ws(":", F.col("source_file"), F.col("line_no").cast("string"))


def clean_lines(pos_lines: DataFrame) -> DataFrame:
    """(source_file, line_no, order_id, item_name) of lines whose both keys are present."""
    out = pos_lines.select(
        "source_file",
        "line_no",
        clean_key("invoice_no").alias("order_id"),
        clean_key("description").alias("item_name"),
    )
    return out.where(F.col("order_id").isNotNull() & F.col("item_name").isNotNull())


def coerce_measures(pos_lines: DataFrame) -> DataFrame:
    """(source_file, line_no, price, quantity) parsed from text, unreadable values as 1.0."""
    return pos_lines.select(
        "source_file",
        "line_no",
        text_measure_or_one("unit_price").alias("price"),
        text_measure_or_one("quantity").alias("quantity"),
    )


def load_line_files(pos_lines: DataFrame) -> DataFrame:
    """Order lines of till exports with the description as the item (no catalog).

    Header roles resolve to invoice_no, description, unit_price and quantity.
    """
    lines = order_lines(pos_lines, till_line_id())
    if lines is None:
        raise ValueError("till export lines have no order or item column")
    return lines


def dedupe_catalog(sku_catalog: DataFrame) -> DataFrame:
    """The first catalog row (smallest row_no) of every stock code, columns unchanged."""
    first = sku_catalog.groupBy("sku").agg(F.min(F.struct("row_no", "category", "pack_size")).alias("_first"))
    return first.select("_first.row_no", "sku", "_first.category", "_first.pack_size")


def catalog_lines(pos_lines: DataFrame, sku_catalog: DataFrame) -> DataFrame:
    """Order lines of till exports with the catalog category as the item.

    A line whose code has no catalog row, or whose category is missing, has no
    item and is dropped, so the left join of the layout is an inner join here.
    """
    catalog = dedupe_catalog(sku_catalog).select(
        F.col("sku").alias("stock_code"), clean_key("category").alias("item_name")
    ).where(F.col("item_name").isNotNull())
    lines = pos_lines.select(
        clean_key("invoice_no").alias("order_id"),
        "stock_code",
        text_measure_or_one("unit_price").alias("price"),
        text_measure_or_one("quantity").alias("quantity"),
        till_line_id().alias("order_item_id"),
    ).where(F.col("order_id").isNotNull() & F.col("stock_code").isNotNull())
    return join_dimension(lines, catalog, "stock_code", "inner").select(
        "order_id", "item_name", "price", "quantity", "order_item_id"
    )


def load_with_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_lines(read_table(spark, data_dir, "pos_lines"), read_table(spark, data_dir, "sku_catalog"))


def load_till_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_line_files(read_table(spark, data_dir, "pos_lines"))
