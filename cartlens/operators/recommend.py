"""Recommendations drawn from the displayed rule, item set and loss-leader tables.

Each family is a distributed top-k over its source table; only the k chosen
rows are numbered. Sentences are built with format_string from values rounded
first, so they show the same digits as the numeric columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions import lift_tier, round_half_even
from cartlens.operators.ordering import top_k

RULE_REC_COLUMNS = [
    "rank",
    "item_a",
    "item_b",
    "category",
    "priority",
    "action",
    "why",
    "lift",
    "confidence",
    "support",
]
LOSS_LEADER_REC_COLUMNS = [
    "rank",
    "item_a",
    "item_b",
    "category",
    "priority",
    "action",
    "why",
    "average_price",
    "units",
    "loss_leader_score",
    "lift",
    "confidence",
    "support",
]
INVENTORY_REC_COLUMNS = ["rank", "item", "category", "priority", "action", "why", "support"]
MULTI_BUNDLE_REC_COLUMNS = ["rank", "itemset_label", "item_count", "category", "priority", "action", "why", "support"]
RECOMMENDATION_COLUMNS = ["position", "category", "priority", "subject", "action", "why", "metrics"]


def _pct(c: str, places: int = 1):
    """A share written as a percentage with `places` decimals."""
    return F.format_string(f"%.{places}f%%", round_half_even(F.col(c) * 100.0, places))


def _num(c: str, places: int):
    return F.format_string(f"%.{places}f", round_half_even(F.col(c), places))


def rec_cross_sell(pairs: DataFrame, k: int = 5) -> DataFrame:
    """The k one-to-one rules with the highest lift, ties by position."""
    top = top_k(pairs, [F.col("lift").desc(), F.col("position").asc()], k)
    return top.select(
        "rank",
        "item_a",
        "item_b",
        F.lit("Cross-Sell").alias("category"),
        lift_tier("lift").alias("priority"),
        F.format_string("Place %s next to %s and suggest it at checkout", "item_b", "item_a").alias("action"),
        F.concat(
            F.lit("Buyers of "), F.col("item_a"), F.lit(" are "), _num("lift", 2),
            F.lit("x as likely as average to buy "), F.col("item_b"),
            F.lit("; "), _pct("confidence"), F.lit(" of them do."),
        ).alias("why"),
        round_half_even("lift", 3).alias("lift"),
        round_half_even("confidence", 3).alias("confidence"),
        F.col("support"),
    )


def rec_loss_leader(leaders: DataFrame, k: int = 3) -> DataFrame:
    """The k loss-leader rules with the highest non-null score, ties by position."""
    scored = leaders.where(F.col("loss_leader_score").isNotNull())
    top = top_k(scored, [F.col("loss_leader_score").desc(), F.col("position").asc()], k)
    units = F.col("total_units_sold").cast("long")
    return top.select(
        "rank",
        "item_a",
        "item_b",
        F.lit("Loss Leader").alias("category"),
        F.lit("High").alias("priority"),
        F.format_string("Promote %s at a low price to draw sales of %s", "item_a", "item_b").alias("action"),
        F.concat(
            F.lit("Average price "), _num("average_price", 2),
            F.lit(", "), units.cast("string"), F.lit(" units sold, loss-leader score "),
            _num("loss_leader_score", 2), F.lit("."),
        ).alias("why"),
        "average_price",
        units.alias("units"),
        "loss_leader_score",
        round_half_even("lift", 3).alias("lift"),
        round_half_even("confidence", 3).alias("confidence"),
        "support",
    )


def rec_bundle(pairs: DataFrame, k: int = 3, min_confidence: float = 0.30) -> DataFrame:
    """The k one-to-one rules with the highest support among those with confidence >= 0.30."""
    confident = pairs.where(F.col("confidence") >= F.lit(min_confidence))
    top = top_k(confident, [F.col("support").desc(), F.col("position").asc()], k)
    return top.select(
        "rank",
        "item_a",
        "item_b",
        F.lit("Bundle").alias("category"),
        lift_tier("lift").alias("priority"),
        F.format_string("Offer %s and %s together as a bundle", "item_a", "item_b").alias("action"),
        F.concat(
            F.lit("Bought together in "), _pct("support", 2), F.lit(" of multi-item orders; "),
            _pct("confidence"), F.lit(" of "), F.col("item_a"), F.lit(" buyers also take "),
            F.col("item_b"), F.lit("."),
        ).alias("why"),
        round_half_even("lift", 3).alias("lift"),
        round_half_even("confidence", 3).alias("confidence"),
        "support",
    )


def rec_inventory(itemset_tbl: DataFrame, k: int = 3) -> DataFrame:
    """The k single items with the highest support, ties by position."""
    singles = itemset_tbl.where(F.col("item_count") == 1)
    top = top_k(singles, [F.col("support").desc(), F.col("position").asc()], k)
    return top.select(
        "rank",
        F.col("itemset_label").alias("item"),
        F.lit("Inventory").alias("category"),
        F.lit("Low").alias("priority"),
        F.format_string("Keep %s well stocked", "itemset_label").alias("action"),
        F.concat(
            F.col("itemset_label"), F.lit(" is in "), _pct("support", 2), F.lit(" of multi-item orders.")
        ).alias("why"),
        "support",
    )


def rec_multi_bundle(itemset_tbl: DataFrame, k: int = 2) -> DataFrame:
    """The k item sets of three or more items with the highest support, ties by position."""
    multi = itemset_tbl.where(F.col("item_count") >= 3)
    top = top_k(multi, [F.col("support").desc(), F.col("position").asc()], k)
    return top.select(
        "rank",
        "itemset_label",
        "item_count",
        F.lit("Multi-Bundle").alias("category"),
        F.lit("Medium").alias("priority"),
        F.format_string("Create a bundle of %s", "itemset_label").alias("action"),
        F.concat(
            F.lit("The set "), F.col("itemset_label"), F.lit(" is bought together in "),
            _pct("support", 2), F.lit(" of multi-item orders."),
        ).alias("why"),
        "support",
    )


def recommendations(
    cross_sell: DataFrame,
    loss_leader: DataFrame,
    bundle: DataFrame,
    inventory: DataFrame,
    multi_bundle: DataFrame,
) -> DataFrame:
    """All five families appended in order, each in rank order, numbered from 1."""

    def metrics(lift, confidence):
        return F.struct(
            lift.cast("double").alias("lift"),
            confidence.cast("double").alias("confidence"),
            F.col("support").cast("double").alias("support"),
        )

    null = F.lit(None).cast("double")
    parts = [
        cross_sell.select(
            F.lit(1).alias("_family"), "rank", "category", "priority",
            F.concat_ws(" -> ", "item_a", "item_b").alias("subject"), "action", "why",
            metrics(F.col("lift"), F.col("confidence")).alias("metrics"),
        ),
        loss_leader.select(
            F.lit(2).alias("_family"), "rank", "category", "priority",
            F.concat_ws(" -> ", "item_a", "item_b").alias("subject"), "action", "why",
            metrics(F.col("lift"), F.col("confidence")).alias("metrics"),
        ),
        bundle.select(
            F.lit(3).alias("_family"), "rank", "category", "priority",
            F.concat_ws(" -> ", "item_a", "item_b").alias("subject"), "action", "why",
            metrics(F.col("lift"), F.col("confidence")).alias("metrics"),
        ),
        inventory.select(
            F.lit(4).alias("_family"), "rank", "category", "priority",
            F.col("item").alias("subject"), "action", "why", metrics(null, null).alias("metrics"),
        ),
        multi_bundle.select(
            F.lit(5).alias("_family"), "rank", "category", "priority",
            F.col("itemset_label").alias("subject"), "action", "why", metrics(null, null).alias("metrics"),
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # Each family holds only its few leading rows, so one ordered window is cheap here.
    position = F.row_number().over(Window.orderBy("_family", "rank"))
    return out.withColumn("position", position).select(
        *RECOMMENDATION_COLUMNS
    )
