"""Total orders and row positions.

A position is a 1-based row number in a total order. A window with no partition
would pull every row into one task, so `with_position` numbers rows the way a
distributed sort does: range-partition and sort, count each partition, and add
the counts of the partitions before it. Only one count per partition reaches
the Spark driver, as in RDD.zipWithIndex.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.session import materialize

# Bits of monotonically_increasing_id() that hold the row number within a partition.
_ROW_BITS = 33


def rule_order(prefix: str = "") -> list[Column]:
    """Rule order: rounded lift, confidence, support descending, then both labels ascending."""
    p = prefix
    return [
        F.col(f"{p}lift").desc(),
        F.col(f"{p}confidence").desc(),
        F.col(f"{p}support").desc(),
        F.col(f"{p}item_a").asc(),
        F.col(f"{p}item_b").asc(),
    ]


def itemset_order() -> list[Column]:
    """Item set order: rounded support and size descending, then label ascending."""
    return [F.col("support").desc(), F.col("item_count").desc(), F.col("itemset_label").asc()]


def exact_ratio(numerator: Column, denominator: Column) -> Column:
    """A value that orders exactly as numerator / denominator does, where doubles could tie or swap close ones.

    The whole part and the next 62 binary digits tell any two ratios apart whose
    denominators are below 2^31. The numerator is a non-negative long.
    """
    div = lambda a, b: F.call_function("div", a, b)
    n, d = numerator.cast("long"), denominator.cast("long")
    rest = F.shiftleft(n % d, 31)
    return F.struct(div(n, d).alias("whole"), div(rest, d).alias("upper"), div(F.shiftleft(rest % d, 31), d).alias("lower"))


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add a 1-based int column numbering the rows of `df` in `order`.

    `order` must be a total order (ties broken down to a key), so the numbering
    is the same on every run. The rows come back sorted by the new column.
    """
    tagged = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row_id", F.monotonically_increasing_id())
    )
    # Counts and numbering must see the same partitions, so fix them on disk.
    tagged = materialize(tagged)
    # One count per partition (bounded by the partition count, not the data).
    sizes = dict(tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows")).collect())
    offsets, running = [], 0
    for part in range(max(sizes, default=-1) + 1):
        offsets.append(running)
        running += sizes.get(part, 0)
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col("_part") + 1) if offsets else F.lit(0)
    local_index = F.col("_row_id") - F.shiftleft(F.col("_part").cast("long"), _ROW_BITS)
    position = (offset + local_index + 1).cast("int")
    return tagged.select(position.alias(name), *[c for c in df.columns if c != name])


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first `k` rows in `order`, numbered 1..k in column `name`.

    The limit runs as a distributed top-k; only k rows are numbered afterwards.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        name, *df.columns
    )
