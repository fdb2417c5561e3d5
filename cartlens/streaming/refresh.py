"""Keeping the displayed rule table current while order lines stream in.

Each batch updates the item set counts (see basket_state) and then rebuilds
the rule table from the current counts with the same operators as a batch run:
frequent sets at the current N, rule splits, the lift filter and rule order.
After the last line the table equals a batch run over all lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.operators import display, rules
from cartlens.operators.itemsets import ITEMSETS_SCHEMA, min_support_count
from cartlens.params import DEFAULT_PARAMS, AnalysisParams
from cartlens.streaming.basket_state import BasketSink, run_to_end


def rules_from_counts(counts: DataFrame, n: int, params: AnalysisParams) -> DataFrame:
    """The rule table of the frequent sets among (items, freq) counts over N baskets."""
    spark = counts.sparkSession
    if n <= 0:
        itemsets = spark.createDataFrame([], ITEMSETS_SCHEMA)
    else:
        c_min = min_support_count(params.min_support, n)
        itemsets = counts.where(F.col("freq") >= c_min).select(
            "items", F.col("freq").cast("long").alias("freq"), (F.col("freq") / F.lit(float(n))).alias("support")
        )
    kept = rules.filter_lift(rules.association_rules(itemsets, params.min_confidence), params.min_lift)
    return display.rule_table(kept).select(*display.RULE_TABLE_COLUMNS)


def refresh_sink(
    state_dir: str,
    products: DataFrame,
    translation: DataFrame,
    params: AnalysisParams = DEFAULT_PARAMS,
    compact_every: int = 16,
) -> BasketSink:
    if not params.max_len:
        raise ValueError("incremental refresh needs a cap on item set size (max_len > 0)")

    def rewrite(spark: SparkSession, batch_id: int, totals) -> None:
        n, counts = totals
        table = rules_from_counts(counts, n, params)
        table.write.mode("overwrite").parquet(f"{state_dir}/rule_table/batch_id={batch_id}")

    return BasketSink(state_dir, products, translation, max_len=params.max_len, on_batch=rewrite, compact_every=compact_every)


def incremental_star_refresh(
    spark: SparkSession,
    source_dir: str,
    schema,
    products: DataFrame,
    translation: DataFrame,
    state_dir: str,
    params: AnalysisParams = DEFAULT_PARAMS,
    compact_every: int = 16,
    files_per_batch: int = 1,
) -> DataFrame:
    """Process the order-line files now in `source_dir`; return the current rule table."""
    params.validate()
    sink = refresh_sink(state_dir, products, translation, params, compact_every)
    run_to_end(spark, source_dir, schema, sink, f"{state_dir}/checkpoint", files_per_batch)
    return current_rule_table(spark, state_dir)


def current_rule_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The rule table written by the latest batch, in position order."""
    written = spark.read.parquet(f"{state_dir}/rule_table")
    last = written.agg(F.max("batch_id")).first()[0]
    return written.where(F.col("batch_id") == last).select(*display.RULE_TABLE_COLUMNS).orderBy("position")
