"""Running counts of baskets per item pair while order lines stream in.

Pairs are the item sets of two items that basket_state counts: the items of every
order lie in a table, so a line counts however late it comes, and a batch adds the pairs
that its new items complete. The current table is rewritten after every batch, and a
restart resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.streaming.basket_state import BasketSink, run_to_end

PAIR_COUNT_COLUMNS = ["item_x", "item_y", "baskets"]


def pair_table(counts: DataFrame) -> DataFrame:
    """(item_x, item_y, baskets) for pairs held by at least one basket."""
    return counts.where(F.size("items") == 2).select(
        F.element_at("items", 1).alias("item_x"),
        F.element_at("items", 2).alias("item_y"),
        F.col("freq").cast("long").alias("baskets"),
    )


def pair_count_sink(
    state_dir: str, products: DataFrame, translation: DataFrame, compact_every: int = 16
) -> BasketSink:
    def rewrite(spark: SparkSession, batch_id: int, totals) -> None:
        _, counts = totals
        pair_table(counts).write.mode("overwrite").parquet(f"{state_dir}/pair_counts/batch_id={batch_id}")

    return BasketSink(state_dir, products, translation, max_len=2, on_batch=rewrite, compact_every=compact_every)


def stream_pair_counts(
    spark: SparkSession,
    source_dir: str,
    schema,
    products: DataFrame,
    translation: DataFrame,
    state_dir: str,
    compact_every: int = 16,
    files_per_batch: int = 1,
) -> DataFrame:
    """Process the order-line files now in `source_dir` and return the current pair counts."""
    sink = pair_count_sink(state_dir, products, translation, compact_every)
    run_to_end(spark, source_dir, schema, sink, f"{state_dir}/checkpoint", files_per_batch)
    return current_pair_counts(spark, state_dir)


def current_pair_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """The pair-count table written by the latest batch."""
    written = spark.read.parquet(f"{state_dir}/pair_counts")
    last = written.agg(F.max("batch_id")).first()[0]
    return written.where(F.col("batch_id") == last).select(*PAIR_COUNT_COLUMNS)
