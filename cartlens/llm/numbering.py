"""Gapless numbers within keys, without collecting a key's rows in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.session import materialize


def number_within(df: DataFrame, key: str, name: str) -> DataFrame:
    """Add a long column counting each key's rows from 0.

    Rows are numbered inside fixed pieces of the table; each piece then starts where
    the key's earlier pieces end. Which row gets which number is not defined.
    """
    pieces = materialize(df.withColumns({"_piece": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}))
    sizes = pieces.groupBy(key, "_piece").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(key, "_piece", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy("_piece", key).orderBy("_row")) - 1
    return pieces.withColumn("_at", inside).join(starts, ["_piece", key]).select(*df.columns, (F.col("_start") + F.col("_at")).cast("long").alias(name))


def running_total(df: DataFrame, order: list[str], size: str, name: str) -> DataFrame:
    """Add a long column with the sum of `size` over all rows before each row in `order`."""
    rows = materialize(df.orderBy(*order).withColumns({"_piece": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}))
    starts, total = [], 0
    for r in rows.groupBy("_piece").agg(F.sum(size).alias("n")).orderBy("_piece").collect():  # one row per partition
        starts.append((r["_piece"], total))
        total += r.n
    pieces = df.sparkSession.createDataFrame(starts, "_piece int, _start long")
    before = Window.partitionBy("_piece").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.sum(size).over(before), F.lit(0))
    return rows.withColumn("_at", inside).join(F.broadcast(pieces), "_piece").select(*df.columns, (F.col("_start") + F.col("_at")).alias(name))
