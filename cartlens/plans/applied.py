"""Applying mined rules to every basket: which missing items do its rules point to?

A rule applies to a basket when its whole antecedent is in the basket. The
distinct antecedents are few (bounded by the rule count), so each basket lists
only its subsets that are antecedents: subsets start at items that occur in
some antecedent and grow one such item at a time, kept only while they prefix
a known antecedent, as in item set mining. No step regroups a basket's items.
The matches join the rules, spread over consequent items, and keep items the
basket lacks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.operators.joins import join_dimension
from cartlens.plans.jobs import star_analysis
from cartlens.session import materialize


def antecedents_held(basket_df: DataFrame, rules: DataFrame) -> DataFrame:
    """(order_id, items, subset) for every antecedent of the rules that a basket holds in full."""
    antecedents = materialize(rules.select("antecedent").distinct())
    max_len = antecedents.agg(F.max(F.size("antecedent"))).first()[0] or 0
    prefixes = materialize(
        antecedents.select(
            F.explode(F.transform(F.sequence(F.lit(1), F.size("antecedent")), lambda k: F.slice("antecedent", 1, k))).alias(
                "subset"
            )
        ).distinct()
    )
    words = materialize(antecedents.select(F.explode("antecedent").alias("item")).distinct())
    level = join_dimension(
        basket_df.select("order_id", "items", F.posexplode("items").alias("last", "item")), words, "item", "left_semi"
    ).select("order_id", "items", "last", F.array("item").alias("subset"))
    level = join_dimension(level, prefixes, "subset", "left_semi")
    found = [level.select("order_id", "items", "subset")]
    for _ in range(1, max_len):
        grown = level.select(
            "order_id",
            "items",
            "last",
            "subset",
            F.posexplode(F.slice("items", F.col("last") + 2, F.size("items") - F.col("last") - 1)).alias("step", "item"),
        )
        grown = join_dimension(grown, words, "item", "left_semi").select(
            "order_id",
            "items",
            (F.col("last") + 1 + F.col("step")).alias("last"),
            F.concat("subset", F.array("item")).alias("subset"),
        )
        level = join_dimension(grown, prefixes, "subset", "left_semi")
        found.append(level.select("order_id", "items", "subset"))
    matches = found[0]
    for f in found[1:]:
        matches = matches.unionByName(f)
    return matches


def basket_recommendations(basket_df: DataFrame, rules: DataFrame) -> DataFrame:
    """(order_id, item, confidence, rules) for items a basket lacks that its applicable rules suggest.

    confidence is the largest unrounded confidence among the applicable rules
    with the item in their consequent; rules is how many there are.
    """
    matches = antecedents_held(basket_df, rules)
    applied = join_dimension(
        matches, rules.select(F.col("antecedent").alias("subset"), "consequent", "confidence"), "subset"
    )
    suggested = applied.select(
        "order_id", "items", "confidence", F.explode("consequent").alias("item")
    ).where(~F.array_contains("items", F.col("item")))
    return suggested.groupBy("order_id", "item").agg(
        F.max("confidence").alias("confidence"), F.count(F.lit(1)).alias("rules")
    )


def basket_recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items each star-layout order lacks that the default-parameter rules point to."""
    analysis = star_analysis(spark, data_dir)
    return basket_recommendations(analysis.baskets, analysis.rules)
