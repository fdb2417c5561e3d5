"""One-to-one rules mined separately within each segment (a quarter, a region, a channel).

Every step is keyed by the segment: baskets are (segment, order) groups, N is
counted per segment, and item and pair counts are grouped counts over
(segment, item[, item]) that combine map-side. The support threshold is applied
as an exact count per segment, ceil(min_support * N_segment) in decimal
arithmetic, so a pair exactly on the threshold is kept.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions import clean_key, round_half_even
from cartlens.operators.itemsets import min_support_count, mine_levels, with_support
from cartlens.operators.rules import association_rules, filter_lift
from cartlens.params import AnalysisParams
from cartlens.session import materialize

SEGMENT_RULE_COLUMNS = ["segment", "position", "item_a", "item_b", "support", "confidence", "lift"]


def segmented_pair_rules(
    lines: DataFrame,
    segment: str,
    min_support: float,
    min_confidence: float,
    min_lift: float,
    min_segment_baskets: int = 1,
) -> DataFrame:
    """Rules x -> y between single items, per segment, with rounded metrics and a per-segment position.

    `lines` holds order_id, item_name and the segment column. A basket is the
    items of one order within one segment. Segments with fewer than
    `min_segment_baskets` baskets are left out: their support threshold would
    fall to a single basket.
    """
    baskets = materialize(
        lines.groupBy(segment, "order_id")
        .agg(F.array_sort(F.collect_set("item_name")).alias("items"))
        .where(F.size("items") >= 2)
    )
    threshold = F.ceil(F.lit(Decimal(repr(float(min_support)))) * F.col("n"))
    sizes = (
        baskets.groupBy(segment)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_segment_baskets)
        .withColumn("c_min", threshold)
    )
    singles = (
        baskets.join(sizes.select(segment), segment, "left_semi")
        .select(segment, F.explode("items").alias("item"))
        .groupBy(segment, "item")
        .agg(F.count(F.lit(1)).alias("freq"))
    )
    pairs = (
        baskets.select(segment, "items", F.posexplode("items").alias("i", "x"))
        .select(segment, "x", F.explode(F.slice("items", F.col("i") + 2, F.size("items") - F.col("i") - 1)).alias("y"))
        .groupBy(segment, "x", "y")
        .agg(F.count(F.lit(1)).alias("freq"))
        .join(sizes, segment)
        .where(F.col("freq") >= F.col("c_min"))
    )
    both_ways = pairs.select(segment, F.col("x").alias("a"), F.col("y").alias("b"), "freq", "n").unionByName(
        pairs.select(segment, F.col("y").alias("a"), F.col("x").alias("b"), "freq", "n")
    )
    freq_a = singles.select(segment, F.col("item").alias("a"), F.col("freq").alias("freq_a"))
    freq_b = singles.select(segment, F.col("item").alias("b"), F.col("freq").alias("freq_b"))
    n = F.col("n").cast("double")
    support = F.col("freq") / n
    confidence = support / (F.col("freq_a") / n)
    lift = confidence / (F.col("freq_b") / n)
    rules = (
        both_ways.join(freq_a, [segment, "a"])
        .join(freq_b, [segment, "b"])
        .select(
            F.col(segment).alias("segment"),
            F.col("a").alias("item_a"),
            F.col("b").alias("item_b"),
            support.alias("support"),
            confidence.alias("confidence"),
            lift.alias("lift"),
        )
        .where((F.col("confidence") >= F.lit(float(min_confidence))) & (F.col("lift") >= F.lit(float(min_lift))))
        .select(
            "segment",
            "item_a",
            "item_b",
            *[round_half_even(m, 4).alias(m) for m in ("support", "confidence", "lift")],
        )
    )
    # A segment has at most (average pairs per basket) / min_support frequent
    # pairs, a bound that does not grow with the data, so its rules fit one task.
    order = Window.partitionBy("segment").orderBy(
        F.col("lift").desc(), F.col("confidence").desc(), F.col("support").desc(), "item_a", "item_b"
    )
    return rules.withColumn("position", F.row_number().over(order).cast("int")).select(*SEGMENT_RULE_COLUMNS)


def order_quarter(session_time_zone: str, ingested_at: str = "ingested_at", order_id: str = "order_id") -> F.Column:
    """'YYYY-Qn' (in UTC) of an order's earliest line, as a window over the order's own lines.

    The window is partitioned by order, the key the baskets are grouped by next,
    so both share one shuffle.
    """
    first = F.to_utc_timestamp(F.min(ingested_at).over(Window.partitionBy(order_id)), session_time_zone)
    return F.concat(F.year(first).cast("string"), F.lit("-Q"), F.quarter(first).cast("string"))


def segment_pair_counts(lines: DataFrame, segment: str) -> DataFrame:
    """(segment, item_x, item_y, freq, n): baskets of each segment holding both items, and its basket count."""
    baskets = materialize(
        lines.groupBy(segment, "order_id")
        .agg(F.array_sort(F.collect_set("item_name")).alias("items"))
        .where(F.size("items") >= 2)
    )
    sizes = baskets.groupBy(segment).agg(F.count(F.lit(1)).alias("n"))
    pairs = (
        baskets.select(segment, "items", F.posexplode("items").alias("i", "x"))
        .select(segment, "x", F.explode(F.slice("items", F.col("i") + 2, F.size("items") - F.col("i") - 1)).alias("y"))
        .groupBy(segment, "x", "y")
        .agg(F.count(F.lit(1)).alias("freq"))
    )
    return pairs.join(sizes, segment).select(
        segment, F.col("x").alias("item_x"), F.col("y").alias("item_y"), "freq", "n"
    )


def order_starts(order_items: DataFrame) -> DataFrame:
    """(order_id, starts): the earliest shipping limit among all delivered rows of an order, by its cleaned id."""
    rows = order_items.select(clean_key("order_id").alias("order_id"), "shipping_limit_date").where("order_id is not null")
    return rows.groupBy("order_id").agg(F.min("shipping_limit_date").alias("starts"))


def quarter_of(time: F.Column, session_time_zone: str) -> F.Column:
    """'YYYY-Qn' of a time, in UTC."""
    utc = F.to_utc_timestamp(time, session_time_zone)
    return F.concat(F.year(utc).cast("string"), F.lit("-Q"), F.quarter(utc).cast("string"))


def segmented_rules(basket_df: DataFrame, segment: str, params: AnalysisParams) -> tuple[DataFrame, int]:
    """Rules of every segment mined on its own baskets, and the number of segments that have any.

    `basket_df` holds order_id, items (two or more, sorted) and the segment's name, which
    has no line feed. Returns (segment, antecedent, consequent, support, confidence, lift).

    All segments are mined in one run: each item carries its segment's name, so no set
    spans two segments, and the least count and N are looked up by that name. They are
    one number per segment, so segments should be few (quarters, regions, channels).
    """
    sizes = dict(basket_df.groupBy(segment).agg(F.count(F.lit(1))).collect())  # one row per segment
    if not sizes:
        empty = "segment string, antecedent array<string>, consequent array<string>, support double, confidence double, lift double"
        return basket_df.sparkSession.createDataFrame([], empty), 0
    mark = F.concat(F.col(segment), F.lit("\n"))
    marked = basket_df.select("order_id", F.transform("items", lambda item: F.concat(mark, item)).alias("items"))
    own = lambda of, values: F.create_map(*(F.lit(x) for pair in values.items() for x in pair))[F.substring_index(F.col(of)[0], "\n", 1)]
    levels = mine_levels(marked, own("items", {s: min_support_count(params.min_support, n) for s, n in sizes.items()}), params.length_cap)
    sets = with_support(levels, own("items", {s: float(n) for s, n in sizes.items()}))
    rules = filter_lift(association_rules(sets, params.min_confidence), params.min_lift)
    plain = lambda side: F.transform(side, lambda item: F.substr(item, F.instr(item, "\n") + 1)).alias(side)
    name = F.substring_index(F.col("antecedent")[0], "\n", 1).alias("segment")
    return rules.select(name, plain("antecedent"), plain("consequent"), "support", "confidence", "lift"), len(sizes)


def rule_stability(rules: DataFrame, n_segments: int) -> DataFrame:
    """In how many segments each rule passes, whether that is every one, some or one, and the spread of its lift."""
    passed = F.col("quarters_passed")
    return rules.groupBy("antecedent", "consequent").agg(
        F.count(F.lit(1)).cast("int").alias("quarters_passed"), F.min("lift").alias("lift_min"), F.max("lift").alias("lift_max")
    ).select(
        "antecedent", "consequent", "quarters_passed",
        F.when(passed == n_segments, "every").when(passed == 1, "one").otherwise("some").alias("stability"), "lift_min", "lift_max",
    )
