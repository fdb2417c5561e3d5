"""Frequent item set mining, level by level (Apriori) on DataFrames.

Support is freq / N over the N baskets, and a set is frequent when
freq / N >= min_support, exactly: the least qualifying count is computed once
with decimal arithmetic, then every comparison is on integers.

Infrequent items are dropped first, and equal baskets become one row with a
weight. Level k then works on "occurrence rows": one row per distinct basket and
frequent (k-1)-set it contains, carrying only the basket's items after the set's
last one. Extending a row by each of those enumerates each candidate k-set of the
basket exactly once. Candidates are pruned by the downward-closure rule (every
(k-1)-subset frequent) before they are counted, and counting is a grouped sum that
combines map-side, so the shuffle per level is bounded by the number of distinct
candidates per partition, not by rows. Hot items (one item in a tenth of all
baskets) only make a hot group key, which the partial aggregation collapses before
the shuffle.

Each level's occurrence rows are checkpointed, which cuts the lineage of the
loop and lets a lost executor recompute one level rather than the whole run.
Checkpointed frames also keep later query plans small, where in-memory caching
would carry every earlier plan along.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.session import materialize

# Item sets of one level are broadcast to the occurrence rows only while their
# items' text takes at most this many bytes; beyond it the semi join shuffles.
BROADCAST_SET_BYTES = 32 << 20

ITEMSETS_SCHEMA = "items array<string>, freq bigint, support double"


class MiningBudgetExceeded(RuntimeError):
    """Raised when a mining level would count more candidates than allowed."""


def min_support_count(min_support: float, n_baskets: int) -> int:
    """Least integer c with c / n_baskets >= min_support, reading min_support as a decimal."""
    if n_baskets <= 0:
        return 1
    return max(1, math.ceil(Decimal(repr(float(min_support))) * n_baskets))


def _extent(sets: DataFrame) -> tuple[int, int]:
    """Rows of a table of item sets, and the bytes of their items with 16 more for each item."""
    text = F.octet_length(F.array_join("items", "")) + 16 * F.size("items")
    rows, size = sets.agg(F.count(F.lit(1)), F.sum(text)).first()
    return rows, size or 0


def _semi(rows: DataFrame, sets: DataFrame, size: int) -> DataFrame:
    """The rows whose items are one of the sets, which take `size` bytes."""
    keys = sets.select("items")
    return rows.join(F.broadcast(keys) if size <= BROADCAST_SET_BYTES else keys, "items", "left_semi")


def _candidates(frequent: DataFrame, k: int) -> DataFrame:
    """k-sets (k > 2) whose every (k-1)-subset is frequent, from the frequent (k-1)-sets.

    Two frequent sets sharing their first k-2 items join into one candidate; the
    remaining k-2 subsets (drop one of the shared items) are checked by a semi
    join each, expressed as one explode and a count.
    """
    halves = frequent.select(F.slice("items", 1, k - 2).alias("shared"), F.element_at("items", k - 1).alias("last"))
    joined = (
        halves.join(halves.withColumnRenamed("last", "next"), "shared")
        .where(F.col("last") < F.col("next"))
        .select(F.concat("shared", F.array("last", "next")).alias("cand"))
    )
    # Subsets that drop position i (1-based, i <= k-2) must be frequent too.
    subsets = joined.select(
        "cand",
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.lit(k - 2)),
                lambda i: F.filter("cand", lambda _x, j: j != i - 1),
            )
        ).alias("items"),
    )
    ok = subsets.join(frequent.select("items"), "items", "left_semi")
    return ok.groupBy("cand").agg(F.count(F.lit(1)).alias("_ok")).where(F.col("_ok") == k - 2).select(
        F.col("cand").alias("items")
    )


def _weighted_baskets(basket_df: DataFrame, single: DataFrame, size: int) -> DataFrame:
    """Distinct baskets of frequent items, (rest, weight), for baskets left with two or more."""
    kept = _semi(basket_df.select("order_id", F.explode("items").alias("_item")).withColumn("items", F.array("_item")), single, size)
    trimmed = kept.groupBy("order_id").agg(F.array_sort(F.collect_list("_item")).alias("rest"))
    return trimmed.where(F.size("rest") > 1).groupBy("rest").agg(F.count(F.lit(1)).alias("weight"))


def _extend(occurrences: DataFrame) -> DataFrame:
    """Every occurrence row grown by each of its remaining items in turn."""
    grown = occurrences.select("items", "rest", "weight", F.posexplode("rest").alias("_at", "_item"))
    return grown.select(
        F.concat("items", F.array("_item")).alias("items"),
        F.slice("rest", F.col("_at") + 2, F.size("rest")).alias("rest"),
        "weight",
    )


def frequent_itemsets(
    basket_df: DataFrame,
    min_support: float,
    max_len: int | None = 3,
    n_baskets: int | None = None,
    candidate_budget: int | None = None,
) -> DataFrame:
    """All item sets with freq / N >= min_support and at most max_len items.

    basket_df holds (order_id, items), one row per order, with items sorted and
    distinct; N is its row count. max_len None or 0 grows the sets until no larger one is frequent.
    Returns (items, freq, support) with items sorted by code point.
    """
    spark = basket_df.sparkSession
    cap = max_len or None
    n = basket_df.count() if n_baskets is None else n_baskets
    if n == 0:
        return spark.createDataFrame([], ITEMSETS_SCHEMA)
    levels = mine_levels(basket_df, F.lit(min_support_count(min_support, n)), cap, candidate_budget)
    return with_support(levels, F.lit(float(n)))


def mine_levels(basket_df: DataFrame, least: Column, cap: int | None = None, candidate_budget: int | None = None) -> list[DataFrame]:
    """The frequent sets (items, freq) of one item, two items and so on, up to `cap` items.

    `least` is the smallest count that makes a set frequent. It may depend on `items`, as
    long as no set asks for less than its subsets do.
    """
    single = materialize(
        basket_df.select(F.explode("items").alias("item"))
        .groupBy(F.array("item").alias("items"))
        .agg(F.count(F.lit(1)).alias("freq"))
        .where(F.col("freq") >= least)
    )
    levels = [single]
    n_level, size = _extent(single)
    if n_level == 0 or cap == 1:
        return levels

    start = _weighted_baskets(basket_df, single, size).withColumn("items", F.array().cast("array<string>"))
    occurrences = _extend(materialize(start))
    k = 2
    while cap is None or k <= cap:
        extended = _extend(occurrences)
        counted_rows = extended
        # Every pair of frequent items is a level-2 candidate, so only later
        # levels build and check an explicit candidate set.
        if k > 2:
            candidates = materialize(_candidates(levels[-1], k))
            n_candidates, size = _extent(candidates)
            if n_candidates == 0:
                break
            if candidate_budget is not None and n_candidates > candidate_budget:
                raise MiningBudgetExceeded(
                    f"level {k} has {n_candidates} candidate item sets, above the budget of "
                    f"{candidate_budget}; raise min_support or candidate_budget"
                )
            counted_rows = _semi(extended, candidates, size)
        level = materialize(
            counted_rows.groupBy("items").agg(F.sum("weight").alias("freq")).where(F.col("freq") >= least)
        )
        n_level, size = _extent(level)
        if n_level == 0:
            break
        levels.append(level)
        if k != cap:
            occurrences = materialize(_semi(extended.where(F.size("rest") > 0), level, size))
        k += 1
    return levels


def with_support(levels: list[DataFrame], n: Column) -> DataFrame:
    """All levels in one table, with support = freq / n."""
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out.select(
        "items", F.col("freq").cast("long").alias("freq"), (F.col("freq") / n).alias("support")
    )


def frequent_itemsets_fpgrowth(basket_df: DataFrame, min_support: float, n_baskets: int | None = None) -> DataFrame:
    """Uncapped mining with Spark ML's parallel FP-growth, as a cross-check.

    FP-growth compares freq against min_support * N in doubles, which can lose a
    set lying exactly on the threshold; passing a threshold half a basket below
    the least qualifying count makes it exact.
    """
    from pyspark.ml.fpm import FPGrowth

    spark = basket_df.sparkSession
    n = basket_df.count() if n_baskets is None else n_baskets
    if n == 0:
        return spark.createDataFrame([], ITEMSETS_SCHEMA)
    c_min = min_support_count(min_support, n)
    model = FPGrowth(itemsCol="items", minSupport=(c_min - 0.5) / n, minConfidence=1.0).fit(
        basket_df.select("items")
    )
    return model.freqItemsets.select(
        F.array_sort("items").alias("items"),
        F.col("freq").cast("long").alias("freq"),
        (F.col("freq") / F.lit(float(n))).alias("support"),
    ).where(F.col("freq") >= c_min)
