"""Run summaries and the plain-text findings digest.

Counts are one-row aggregates joined side by side, so the summary is one row
built on the cluster; the digest formats at most a handful of top rows per
section.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions import round_half_even
from cartlens.operators.profiles import rule_sentence

SUMMARY_COLUMNS = [
    "total_records",
    "unique_orders",
    "unique_categories",
    "basket_orders",
    "frequent_itemsets",
    "association_rules",
    "low_price_cutoff",
    "loss_leaders",
    "graph_rules",
    "itemset_sizes",
    "top_rule",
]


def itemset_sizes(itemset_tbl: DataFrame) -> DataFrame:
    """Number of item sets per size."""
    return itemset_tbl.groupBy("item_count").agg(F.count(F.lit(1)).alias("itemsets"))


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def run_summary(
    line_counts: DataFrame,
    basket_df: DataFrame,
    itemsets: DataFrame,
    rule_tbl: DataFrame,
    cutoff: DataFrame,
    leaders: DataFrame,
    edges: DataFrame,
    sizes: DataFrame,
) -> DataFrame:
    """One row of input counts, result counts, cutoff, size histogram and top rule."""
    size_map = sizes.agg(
        F.map_from_entries(
            F.array_sort(
                F.collect_list(F.struct(F.col("item_count").cast("string"), F.col("itemsets").cast("long")))
            )
        ).alias("itemset_sizes")
    )
    top = rule_tbl.where(F.col("position") == 1).select(rule_sentence().alias("_top"))
    top_row = top.agg(F.coalesce(F.max("_top"), F.lit("")).alias("top_rule"))
    parts = [
        line_counts,
        _count(basket_df, "basket_orders"),
        _count(itemsets, "frequent_itemsets"),
        _count(rule_tbl, "association_rules"),
        cutoff.select(round_half_even("low_price_cutoff", 2).alias("low_price_cutoff")),
        _count(leaders, "loss_leaders"),
        _count(edges, "graph_rules"),
        size_map,
        top_row,
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.crossJoin(p)
    return out.select(
        *[F.col(c).cast("long").alias(c) for c in SUMMARY_COLUMNS[:6]],
        "low_price_cutoff",
        F.col("loss_leaders").cast("long").alias("loss_leaders"),
        F.col("graph_rules").cast("long").alias("graph_rules"),
        F.coalesce("itemset_sizes", F.create_map().cast("map<string,bigint>")).alias("itemset_sizes"),
        "top_rule",
    )


def _listing(df: DataFrame, order_col: str, text) -> DataFrame:
    """One row: the formatted lines of `df` joined by newlines in `order_col` order."""
    return df.agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct(F.col(order_col).alias("k"), text.alias("t")))),
                lambda s: s["t"],
            ),
            "\n",
        ).alias("body"),
        F.count(F.lit(1)).alias("n"),
    )


def findings_digest(
    itemset_tbl: DataFrame,
    sizes: DataFrame,
    rule_tbl: DataFrame,
    leaders: DataFrame,
    cutoff: DataFrame,
) -> DataFrame:
    """Four (section, text) rows: item sets, leading rules, strongest rules, loss leaders.

    Support is shown at 3 places, confidence and lift at 2; an empty section
    says so instead of listing nothing.
    """

    def rule_line():
        return F.format_string(
            "%s -> %s (support %.3f, confidence %.2f, lift %.2f)",
            "item_a",
            "item_b",
            round_half_even("support", 3),
            round_half_even("confidence", 2),
            round_half_even("lift", 2),
        )

    size_text = sizes.agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct("item_count", "itemsets"))),
                lambda s: F.format_string("size %d: %d", s["item_count"], s["itemsets"]),
            ),
            ", ",
        ).alias("sizes")
    )
    top_sets = _listing(
        itemset_tbl.where(F.col("position") <= 5),
        "position",
        F.format_string("%s (support %.3f)", "itemset_label", round_half_even("support", 3)),
    )
    n_sets = _count(itemset_tbl, "total")
    itemsets_text = n_sets.crossJoin(size_text).crossJoin(top_sets).select(
        F.lit("itemsets").alias("section"),
        F.when(F.col("total") == 0, F.lit("No frequent item sets were found.")).otherwise(
            F.concat(
                F.format_string("%d frequent item sets (", "total"), F.col("sizes"),
                F.lit(").\nLeading sets:\n"), F.col("body"),
            )
        ).alias("text"),
    )
    n_rules = _count(rule_tbl, "total")
    first_rules = _listing(rule_tbl.where(F.col("position") <= 4), "position", rule_line())
    rules_text = n_rules.crossJoin(first_rules).select(
        F.lit("rules").alias("section"),
        F.when(F.col("total") == 0, F.lit("No association rules passed the thresholds.")).otherwise(
            F.concat(F.format_string("%d association rules. First rules:\n", "total"), F.col("body"))
        ).alias("text"),
    )
    by_lift = [F.col("lift").desc(), F.col("position").asc()]
    strongest = rule_tbl.orderBy(*by_lift).limit(4).withColumn("_k", F.row_number().over(Window.orderBy(*by_lift)))
    strong_text = n_rules.crossJoin(_listing(strongest, "_k", rule_line())).select(
        F.lit("strongest_rules").alias("section"),
        F.when(F.col("total") == 0, F.lit("No rules to rank by lift.")).otherwise(
            F.concat(F.lit("Strongest rules by lift:\n"), F.col("body"))
        ).alias("text"),
    )
    n_leaders = _count(leaders, "total")
    top_leaders = _listing(
        leaders.where(F.col("position") <= 3),
        "position",
        F.format_string(
            "%s -> %s (average price %.2f, score %s)",
            "item_a",
            "item_b",
            "average_price",
            F.coalesce(F.format_string("%.2f", "loss_leader_score"), F.lit("n/a")),
        ),
    )
    leaders_text = n_leaders.crossJoin(cutoff).crossJoin(top_leaders).select(
        F.lit("loss_leaders").alias("section"),
        F.when(
            F.col("total") == 0,
            F.concat(
                F.lit("No loss leaders at or under the price cutoff of "),
                F.coalesce(F.format_string("%.2f", round_half_even("low_price_cutoff", 2)), F.lit("n/a")),
                F.lit("."),
            ),
        ).otherwise(
            F.concat(
                F.format_string(
                    "%d loss-leader rules at or under the price cutoff of %.2f. Leading ones:\n",
                    "total",
                    round_half_even("low_price_cutoff", 2),
                ),
                F.col("body"),
            )
        ).alias("text"),
    )
    return itemsets_text.unionByName(rules_text).unionByName(strong_text).unionByName(leaders_text)
