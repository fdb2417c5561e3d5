"""Reading the input tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

STAR_TABLES = ("order_items", "products", "category_translation")
TILL_TABLES = ("pos_lines", "sku_catalog")
BASKET_TEXT_TABLES = ("basket_text",)

# The order-lines schema every loader produces.

def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table of `data_dir`, stored as `<name>.parquet`."""
    return spark.read.parquet(table_path(data_dir, name))
