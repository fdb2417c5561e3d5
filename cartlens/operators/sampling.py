"""A representative sample of at most 260 rules that spreads over support and confidence.

Rules are cut into 12 x 12 equal-frequency cells of support rank and confidence
rank; the two highest-lift rules of each cell are kept, and an evenly spaced
pick from the rest fills the sample up to 260. Ranks over the whole rule table
are distributed sorts, and the per-cell top-2 is a partitioned window whose
limit Spark applies before the shuffle, so no task sees more than its share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.operators.ordering import with_position

SAMPLE_SIZE = 260
BINS = 12
PER_CELL = 2
HIGHLIGHT_ALL_UP_TO = 35
HIGHLIGHT_TOP = 24

RULE_COLUMNS = ["position", "item_a", "item_b", "support", "confidence", "lift"]


def _bin(rank: str) -> F.Column:
    """max(0, ceil((r - 1) * b / (n - 1)) - 1) in integer arithmetic; 0 when n = 1."""
    return F.expr(
        f"CAST(CASE WHEN _n <= 1 THEN 0 "
        f"ELSE greatest(0, (({rank} - 1) * _b + _n - 2) div (_n - 1) - 1) END AS INT)"
    )


def rule_bins(rule_tbl: DataFrame, bins: int = BINS) -> DataFrame:
    """Each rule's support bin and confidence bin, numbered from 0."""
    base = rule_tbl.select(*RULE_COLUMNS)
    s_rank = with_position(base, [F.col("support").asc(), F.col("position").asc()], name="_s_rank")
    both = with_position(s_rank, [F.col("confidence").asc(), F.col("position").asc()], name="_c_rank")
    n = both.agg(F.count(F.lit(1)).alias("_n")).select(
        "_n", F.least(F.lit(bins).cast("long"), F.greatest(F.lit(2).cast("long"), "_n")).alias("_b")
    )
    joined = both.crossJoin(F.broadcast(n))
    return joined.select(
        *RULE_COLUMNS,
        _bin("_s_rank").alias("support_bin"),
        _bin("_c_rank").alias("confidence_bin"),
    )


def top_rules_per_bin(binned: DataFrame, per_cell: int = PER_CELL) -> DataFrame:
    """The `per_cell` highest-lift rules of every (support_bin, confidence_bin) cell."""
    cell = Window.partitionBy("support_bin", "confidence_bin").orderBy(F.col("lift").desc(), F.col("position").asc())
    return (
        binned.withColumn("_rn", F.row_number().over(cell))
        .where(F.col("_rn") <= per_cell)
        .select(*RULE_COLUMNS, "support_bin", "confidence_bin")
    )


def unsampled_rules(rule_tbl: DataFrame, per_cell_pick: DataFrame) -> DataFrame:
    """Rule table rows that were not picked as per-cell representatives."""
    picked = per_cell_pick.select("item_a", "item_b")
    return rule_tbl.select(*RULE_COLUMNS).join(picked, ["item_a", "item_b"], "left_anti").select(*RULE_COLUMNS)


def stride_sample(unsampled: DataFrame, n_picked: int, sample_size: int = SAMPLE_SIZE) -> DataFrame:
    """An evenly spaced pick that fills the sample up to `sample_size` rules.

    The m unsampled rules are numbered 0..m-1 by support, confidence and lift
    ascending (ties by position); with step = max(m / needed, 1) the rows at
    min(floor(i * step), m - 1), i < min(needed, m), are taken.
    """
    spark = unsampled.sparkSession
    needed = sample_size - n_picked
    empty = unsampled.limit(0).select(*RULE_COLUMNS)
    if needed <= 0:
        return empty
    order = [F.col("support").asc(), F.col("confidence").asc(), F.col("lift").asc(), F.col("position").asc()]
    numbered = with_position(unsampled, order, name="_idx")
    m = numbered.count()
    if m == 0:
        return empty
    step = max(m / needed, 1.0)
    picks = (
        spark.range(min(needed, m))
        .select(F.least(F.floor(F.col("id") * F.lit(step)), F.lit(m - 1)).cast("long").alias("_i"))
        .distinct()
        .select((F.col("_i") + 1).cast("int").alias("_idx"))
    )
    return numbered.join(F.broadcast(picks), "_idx", "left_semi").select(*RULE_COLUMNS)


def union_samples(per_cell_pick: DataFrame, stride: DataFrame) -> DataFrame:
    """Every rule picked per cell or by stride, once."""
    return per_cell_pick.select(*RULE_COLUMNS).unionByName(stride.select(*RULE_COLUMNS)).distinct()


def representative_rules(rule_tbl: DataFrame, n_rules: int, samples: DataFrame | None, sample_size: int = SAMPLE_SIZE) -> DataFrame:
    """At most `sample_size` rules, numbered sample_no from 1.

    With few enough rules all of them are kept in position order; otherwise the
    union of samples is ordered by support and confidence ascending and lift
    descending and cut to `sample_size`.
    """
    if n_rules <= sample_size:
        return rule_tbl.select(F.col("position").alias("sample_no"), *RULE_COLUMNS)
    order = [F.col("support").asc(), F.col("confidence").asc(), F.col("lift").desc(), F.col("position").asc()]
    # The union holds at most 144 * 2 + 260 rows, so one ordered window suffices.
    numbered = samples.withColumn("sample_no", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.where(F.col("sample_no") <= sample_size).select("sample_no", *RULE_COLUMNS)


def highlighted_rules(sample: DataFrame) -> DataFrame:
    """Sampled rules, marking all when there are at most 35, else the top 24 by 2*lift + confidence + support."""
    score = F.lit(2.0) * F.col("lift") + F.col("confidence") + F.col("support")
    by_score = Window.partitionBy(F.lit(1)).orderBy(score.desc(), F.col("sample_no").asc())
    whole = Window.partitionBy(F.lit(1))
    return sample.select(
        "sample_no",
        "item_a",
        "item_b",
        (
            (F.count(F.lit(1)).over(whole) <= HIGHLIGHT_ALL_UP_TO)
            | (F.row_number().over(by_score) <= HIGHLIGHT_TOP)
        ).alias("highlighted"),
    )


def metric_correlation(sample: DataFrame) -> DataFrame:
    """Sample Pearson r of rounded support and confidence; null if undefined."""
    return sample.agg(
        F.count(F.lit(1)).alias("rules"),
        F.try_divide(
            F.covar_samp("support", "confidence"),
            F.stddev_samp("support") * F.stddev_samp("confidence"),
        ).alias("pearson_r"),
    ).select(
        F.col("rules").cast("long").alias("rules"),
        F.when((F.col("rules") >= 2) & F.col("pearson_r").isNotNull() & ~F.isnan("pearson_r"), F.col("pearson_r")).alias(
            "pearson_r"
        ),
    )
