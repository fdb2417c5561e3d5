"""Displayed item set and rule tables: labels, rounded metrics and positions.

Every later ranking works on the rounded values of these tables, and ties are
broken down to the labels, so each order is total and every position is the
same on every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions import itemset_label, round_half_even
from cartlens.operators.ordering import itemset_order, rule_order, with_position

ITEMSET_TABLE_COLUMNS = ["position", "itemset_label", "item_count", "support"]
RULE_TABLE_COLUMNS = ["position", "item_a", "item_b", "support", "confidence", "lift"]


def itemset_rows(itemsets: DataFrame) -> DataFrame:
    """Label, size and 4-place support of every item set, plus the item array."""
    return itemsets.select(
        itemset_label("items").alias("itemset_label"),
        F.size("items").cast("int").alias("item_count"),
        round_half_even("support", 4).alias("support"),
        "items",
    )


def itemset_table(itemsets: DataFrame) -> DataFrame:
    """Item sets numbered by rounded support, size, then label; keeps the item array."""
    return with_position(itemset_rows(itemsets), itemset_order())


def rule_rows(rules: DataFrame) -> DataFrame:
    """Side labels and 4-place metrics of every rule, plus the side arrays."""
    return rules.select(
        itemset_label("antecedent").alias("item_a"),
        itemset_label("consequent").alias("item_b"),
        round_half_even("support", 4).alias("support"),
        round_half_even("confidence", 4).alias("confidence"),
        round_half_even("lift", 4).alias("lift"),
        "antecedent",
        "consequent",
    )


def rule_table(rules: DataFrame) -> DataFrame:
    """Rules numbered in rule order; keeps the side arrays for later filters."""
    return with_position(rule_rows(rules), rule_order())


def pair_rules(ruled: DataFrame) -> DataFrame:
    """Rule table rows with exactly one item on each side."""
    return ruled.where((F.size("antecedent") == 1) & (F.size("consequent") == 1))

