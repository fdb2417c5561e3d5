"""Loss leaders: cheap antecedent items that pull other purchases.

A rule with one antecedent item whose average price is at most the low-price
cutoff is a loss-leader rule, scored by
confidence * lift * units sold / (average price + 1)
on the displayed (rounded) confidence and lift and the unrounded price.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions import round_half_even
from cartlens.operators.ordering import rule_order, with_position

PRICED_RULE_COLUMNS = [
    "item_a",
    "item_b",
    "support",
    "confidence",
    "lift",
    "average_price",
    "total_units_sold",
]
LOSS_LEADER_COLUMNS = [
    "position",
    "item_a",
    "item_b",
    "average_price",
    "total_units_sold",
    "support",
    "confidence",
    "lift",
    "loss_leader_score",
]


def priced_rules(ruled: DataFrame, prices: DataFrame) -> DataFrame:
    """Single-antecedent rule table rows with their antecedent's price facts.

    Every antecedent item has lines, so the join never loses a rule. The price
    table holds one row per item; its size is checked by the planner before it
    is broadcast.
    """
    single = ruled.where(F.size("antecedent") == 1).withColumn("_item", F.element_at("antecedent", 1))
    facts = prices.select(F.col("item_name").alias("_item"), "average_price", "total_units_sold")
    return single.join(facts, "_item", "inner").drop("_item")


def loss_leaders(priced: DataFrame, cutoff: DataFrame) -> DataFrame:
    """Priced rules at or under the cutoff, scored and numbered.

    `cutoff` is the one-row low-price cutoff table. Score and price are shown at
    2 places; an average price of exactly -1 gives a null score, ranked last.
    """
    cheap = priced.crossJoin(F.broadcast(cutoff)).where(F.col("average_price") <= F.col("low_price_cutoff"))
    raw_score = F.col("confidence") * F.col("lift") * F.col("total_units_sold") / (F.col("average_price") + 1)
    scored = cheap.select(
        "item_a",
        "item_b",
        F.col("average_price").alias("_price"),
        round_half_even("average_price", 2).alias("average_price"),
        "total_units_sold",
        "support",
        "confidence",
        "lift",
        F.when(F.col("average_price") == -1.0, F.lit(None).cast("double"))
        .otherwise(round_half_even(raw_score, 2))
        .alias("loss_leader_score"),
    ).drop("_price")
    order = [F.col("loss_leader_score").desc_nulls_last(), *rule_order()]
    return with_position(scored, order).select(*LOSS_LEADER_COLUMNS)


def item_margins(lines: DataFrame, price: str = "unit_price", cost: str = "unit_cost") -> DataFrame:
    """(item_name, margin): the mean of price - cost over an item's lines that know both, null if none does.

    Summed as decimals, so that the mean does not depend on the order of addition.
    """
    gain = F.col(price).try_cast("decimal(38,10)") - F.col(cost).try_cast("decimal(38,10)")
    known = lines.select("item_name", gain.alias("gain")).groupBy("item_name").agg(F.sum("gain").alias("_sum"), F.count("gain").alias("_n"))
    return known.select("item_name", (F.col("_sum").cast("double") / F.nullif(F.col("_n"), F.lit(0))).alias("margin"))


def margin_scores(priced: DataFrame, cutoff: DataFrame, margins: DataFrame) -> DataFrame:
    """Loss-leader rules scored by the margin that they pull in, less the margin of the cheap item itself.

    margin_b adds up the margins of all items that the rule points to. Both it and the
    score are null where a margin is unknown; nothing is rounded beyond the rule table's
    confidence and lift.
    """
    cheap = priced.crossJoin(F.broadcast(cutoff)).where(F.col("average_price") <= F.col("low_price_cutoff"))
    pulled = cheap.select("item_a", "item_b", F.explode("consequent").alias("item_name")).join(margins, "item_name", "left")
    complete = F.count("margin") == F.count(F.lit(1))
    pulled = pulled.groupBy("item_a", "item_b").agg(F.when(complete, F.sum("margin")).alias("margin_b"))
    own = margins.select(F.col("item_name").alias("_item"), F.col("margin").alias("margin_a"))
    joined = cheap.join(pulled, ["item_a", "item_b"]).join(own, F.col("antecedent")[0] == F.col("_item"), "left")
    gain = F.col("confidence") * F.col("lift") * F.col("total_units_sold") * (F.col("margin_b") - F.col("margin_a"))
    score = gain / F.nullif(F.col("average_price") + 1, F.lit(0.0))
    return joined.select(
        "item_a", "item_b", "average_price", "total_units_sold", "confidence", "lift", "margin_a", "margin_b", score.alias("margin_score")
    )
