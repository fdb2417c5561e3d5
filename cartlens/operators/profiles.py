"""Profiles of the leading rules and item sets: ranges, scaling, weights, samples.

All of these read a prefix of a displayed table (its first 12, 50 or 80
positions), so their windows and aggregates see a bounded number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions import round_half_even

METRICS = ("support", "confidence", "lift")


def top_itemsets(itemset_tbl: DataFrame, k: int = 12) -> DataFrame:
    """Item set table rows with position <= k, marking single items."""
    return itemset_tbl.where(F.col("position") <= k).select(
        "position", "itemset_label", "item_count", "support", (F.col("item_count") == 1).alias("is_single")
    )


def rule_sentence(a: str = "item_a", b: str = "item_b"):
    """A sentence naming both sides of a rule and its three rounded metrics."""
    return F.concat(
        F.lit("Customers who buy "), F.col(a), F.lit(" are likely to also buy "), F.col(b),
        F.lit(" (support "), F.format_string("%.4f", round_half_even("support", 4)),
        F.lit(", confidence "), F.format_string("%.4f", round_half_even("confidence", 4)),
        F.lit(", lift "), F.format_string("%.4f", round_half_even("lift", 4)), F.lit(")."),
    )


def strongest_rule(rule_tbl: DataFrame) -> DataFrame:
    """The rule at position 1 with a describing sentence; no row without rules."""
    return rule_tbl.where(F.col("position") == 1).select(
        "item_a", "item_b", "support", "confidence", "lift", rule_sentence().alias("sentence")
    )


def metric_ranges(rule_tbl: DataFrame, scopes: tuple[int, ...] = (50, 80)) -> DataFrame:
    """Least and greatest rounded metric within the first 50 and first 80 rules."""
    parts = []
    for n in scopes:
        head = rule_tbl.where(F.col("position") <= n)
        agg = head.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.min(m).alias(f"min_{m}") for m in METRICS],
            *[F.max(m).alias(f"max_{m}") for m in METRICS],
        ).where(F.col("_rows") > 0)
        stacked = agg.select(
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(m).alias("metric"),
                            F.col(f"min_{m}").alias("min_value"),
                            F.col(f"max_{m}").alias("max_value"),
                        )
                        for m in METRICS
                    ]
                )
            ).alias("r")
        )
        parts.append(stacked.select(F.lit(f"first_{n}").alias("scope"), "r.metric", "r.min_value", "r.max_value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def normalized_metrics(rule_tbl: DataFrame, n: int = 50) -> DataFrame:
    """Min-max scaled metrics of the first n rules; a constant metric scales to 0.5."""
    head = rule_tbl.where(F.col("position") <= n)
    whole = Window.partitionBy(F.lit(1))
    cols = []
    for m in METRICS:
        lo = F.min(m).over(whole)
        hi = F.max(m).over(whole)
        cols.append(F.when(hi == lo, F.lit(0.5)).otherwise((F.col(m) - lo) / (hi - lo)).alias(f"{m}_scaled"))
    return head.select("position", "item_a", "item_b", *cols)


def lift_weighted_rules(rule_tbl: DataFrame, n: int = 80, labelled: int = 7) -> DataFrame:
    """The first n rules weighted by 48 * lift^2, marking the `labelled` highest lifts."""
    head = rule_tbl.where(F.col("position") <= n)
    by_lift = Window.partitionBy(F.lit(1)).orderBy(F.col("lift").desc(), F.col("position").asc())
    return head.select(
        "position",
        "item_a",
        "item_b",
        "support",
        "confidence",
        "lift",
        (F.lit(48.0) * F.col("lift") * F.col("lift")).alias("weight"),
        (F.row_number().over(by_lift) <= labelled).alias("labelled"),
    )
