"""Association rules from frequent item sets.

Every frequent set X of k >= 2 items is split into a non-empty antecedent A and
consequent B by the 2^k - 2 proper bit masks; the supports of A and B come
from the item set table itself (every subset of a frequent set is frequent), by
two equi-joins on the sorted item arrays. Consequents with several items are
kept, unlike Spark ML's FP-growth rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def association_rules(itemsets: DataFrame, min_confidence: float) -> DataFrame:
    """Rules A -> B with confidence = s(X) / s(A) >= min_confidence and lift = confidence / s(B)."""
    splits = itemsets.where(F.size("items") >= 2).select(
        "items",
        F.col("support").alias("support"),
        F.explode(F.expr("sequence(1L, shiftleft(1L, size(items)) - 2)")).alias("mask"),
    )
    # Bit i of the mask set puts item i in the antecedent.
    sides = splits.select(
        F.expr("filter(items, (x, i) -> shiftright(mask, i) & 1 = 1)").alias("antecedent"),
        F.expr("filter(items, (x, i) -> shiftright(mask, i) & 1 = 0)").alias("consequent"),
        "support",
    )
    supp_a = itemsets.select(F.col("items").alias("antecedent"), F.col("support").alias("support_a"))
    supp_b = itemsets.select(F.col("items").alias("consequent"), F.col("support").alias("support_b"))
    rules = sides.join(supp_a, "antecedent").join(supp_b, "consequent")
    confidence = F.col("support") / F.col("support_a")
    rules = rules.select(
        "antecedent",
        "consequent",
        "support",
        confidence.alias("confidence"),
        (confidence / F.col("support_b")).alias("lift"),
    )
    return rules.where(F.col("confidence") >= F.lit(float(min_confidence)))


def filter_lift(rules: DataFrame, min_lift: float) -> DataFrame:
    """Rules whose unrounded lift reaches min_lift."""
    return rules.where(F.col("lift") >= F.lit(float(min_lift)))


def single_antecedent_rules(rules: DataFrame) -> DataFrame:
    """Rules with exactly one antecedent item (counted as set elements)."""
    return rules.where(F.size("antecedent") == 1)
