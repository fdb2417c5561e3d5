"""Item graphs and lift matrices from one-to-one rules.

Hub items are at most ten, so the hub filter and the matrix axes are bounded
and broadcast safely; everything else is a grouped aggregate or a top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.operators.ordering import top_k

HUB_COUNT = 10


def rule_endpoints(pairs: DataFrame) -> DataFrame:
    """Two rows per one-to-one rule: side 'a' with item_a and side 'b' with item_b."""
    ends = F.array(
        F.struct(F.lit("a").alias("side"), F.col("item_a").alias("item")),
        F.struct(F.lit("b").alias("side"), F.col("item_b").alias("item")),
    )
    return pairs.select("item_a", "item_b", F.explode(ends).alias("_end")).select(
        "item_a", "item_b", "_end.side", "_end.item"
    )


def hub_items(endpoints: DataFrame, k: int = HUB_COUNT) -> DataFrame:
    """The k items occurring most often at either end, ties by item; ranked from 1."""
    counts = endpoints.groupBy("item").agg(F.count(F.lit(1)).alias("occurrences"))
    return top_k(counts, [F.col("occurrences").desc(), F.col("item").asc()], k).select(
        "rank", "item", "occurrences"
    )


def hub_rules(pairs: DataFrame, hubs: DataFrame) -> DataFrame:
    """One-to-one rules whose two ends are both hub items."""
    h = F.broadcast(hubs.select("item"))
    return pairs.join(h.withColumnRenamed("item", "item_a"), "item_a", "left_semi").join(
        h.withColumnRenamed("item", "item_b"), "item_b", "left_semi"
    ).select(*pairs.columns)


def lift_matrix(hub: DataFrame) -> DataFrame:
    """Long-form matrix: distinct item_a x distinct item_b, largest lift or 0.0."""
    rows = hub.select("item_a").distinct()
    cols = hub.select("item_b").distinct()
    best = hub.groupBy("item_a", "item_b").agg(F.max("lift").alias("_lift"))
    grid = rows.crossJoin(F.broadcast(cols))
    return grid.join(best, ["item_a", "item_b"], "left").select(
        "item_a", "item_b", F.coalesce("_lift", F.lit(0.0)).alias("lift")
    )


def rule_graph_edges(pairs: DataFrame, graph_limit: int) -> DataFrame:
    """The first graph_limit one-to-one rules by lift, confidence, support, then labels."""
    order = [
        F.col("lift").desc(),
        F.col("confidence").desc(),
        F.col("support").desc(),
        F.col("item_a").asc(),
        F.col("item_b").asc(),
    ]
    return top_k(pairs, order, graph_limit).select(
        "rank", F.col("item_a").alias("src"), F.col("item_b").alias("dst"), "lift", "confidence", "support"
    )


def item_degrees(edges: DataFrame) -> DataFrame:
    """In, out and total degree of every item on an edge; a source has out-degree > 0."""
    ends = edges.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("item"), F.lit(0).alias("i"), F.lit(1).alias("o")),
                F.struct(F.col("dst").alias("item"), F.lit(1).alias("i"), F.lit(0).alias("o")),
            )
        ).alias("e")
    )
    deg = ends.groupBy(F.col("e.item").alias("item")).agg(
        F.sum("e.i").cast("long").alias("in_degree"), F.sum("e.o").cast("long").alias("out_degree")
    )
    return deg.select(
        "item",
        "in_degree",
        "out_degree",
        (F.col("in_degree") + F.col("out_degree")).alias("degree"),
        (F.col("out_degree") > 0).alias("is_source"),
    )


def lift_matrix_wide(matrix: DataFrame) -> DataFrame:
    """The lift matrix with one row per item_a and one column per item_b (at most ten each)."""
    columns = sorted(r["item_b"] for r in matrix.select("item_b").distinct().collect())
    return matrix.groupBy("item_a").pivot("item_b", columns).agg(F.first("lift")).orderBy("item_a")
