"""Incremental basket statistics over a stream of order lines.

Order lines arrive in micro-batches, possibly long after their order started (late
lines join the order's basket whenever they arrive). The items of every order lie in a
table, to which each batch adds the items that are new to their orders. A batch reads
back only the buckets of orders that it touches.

A basket is an order with at least two distinct items. An order's items only grow, so
a batch adds one to every item set that its new items complete: to all sets of up to
`max_len` items where the order becomes a basket, and otherwise to those that hold a
new item. The empty set counts the baskets. All of this is DataFrame work; orders that
change alike are counted as one.

Each batch writes into folders named after its id and reads only those of earlier
batches, so a batch that is run again after a stop replaces its own rows, and no line is
counted twice or lost. Every `compact_every` batches what was written so far becomes one
snapshot, so that a batch reads the latest snapshot and fewer than `compact_every`
folders, not the whole history.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.session import materialize
from cartlens.sources.star import star_lines

DELTA_SCHEMA = "items array<string>, delta bigint"
ORDER_SCHEMA = "bucket int, order_id string, items array<string>"
#: Orders are dealt to this many buckets, by which their table is sorted.
ORDER_BUCKETS = 256


class BatchTable:
    """Rows written batch by batch, with a snapshot of all of them every `compact_every` batches."""

    def __init__(self, path: str, schema: str, merge: Callable[[DataFrame], DataFrame], compact_every: int):
        self.path, self.schema, self.merge, self.compact_every = path, schema, merge, compact_every

    def earlier(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Rows of the batches before `batch_id`, merged only as far as the latest snapshot."""
        upto = batch_id // self.compact_every * self.compact_every
        folders = [f"{self.path}/snapshots/upto={upto}"] if upto else []
        folders += [f"{self.path}/batches/batch_id={b}" for b in range(upto, batch_id)]
        return spark.read.schema(self.schema).parquet(*folders) if folders else spark.createDataFrame([], self.schema)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch's rows, in place of those of an earlier try, and the snapshot that is due after it."""
        spark, upto = rows.sparkSession, batch_id + 1
        own = f"{self.path}/batches/batch_id={batch_id}"
        rows.write.mode("overwrite").parquet(own)
        if upto % self.compact_every == 0:
            every = self.earlier(spark, batch_id).unionByName(spark.read.schema(self.schema).parquet(own))
            self.merge(every).write.mode("overwrite").parquet(f"{self.path}/snapshots/upto={upto}")


def summed(changes: DataFrame) -> DataFrame:
    """One row per item set with the sum of its changes."""
    return changes.groupBy("items").agg(F.sum("delta").cast("long").alias("delta")).where("delta <> 0")


def by_bucket(orders: DataFrame) -> DataFrame:
    """One row per order with all its items, sorted by bucket so that a filter on buckets skips the others."""
    merged = orders.groupBy("bucket", "order_id").agg(F.flatten(F.collect_list("items")).alias("items"))
    return merged.repartition("bucket").sortWithinPartitions("bucket")


def completed_sets(orders: DataFrame, max_len: int) -> DataFrame:
    """(items, delta): the item sets of up to `max_len` items that orders gain.

    `orders` holds the items that each order had (`held`) and those new to it (`added`).
    """
    alike = orders.groupBy(F.array_sort("held").alias("held"), F.array_sort("added").alias("added")).agg(F.count(F.lit(1)).alias("delta"))
    rest = F.array_sort(F.concat("held", "added"))
    sets = alike.where(F.size("held") + F.size("added") >= 2).select("held", "delta", F.slice(rest, 1, 0).alias("items"), rest.alias("rest"))
    for _ in range(max_len):  # a set ends here (place 0) or goes on with one of the items behind its last
        ways = sets.select("*", F.posexplode(F.concat(F.array(F.lit(None).cast("string")), "rest")).alias("at", "next"))
        sets = ways.select(
            "held",
            "delta",
            F.when(F.col("at") == 0, F.col("items")).otherwise(F.concat("items", F.array("next"))).alias("items"),
            F.when(F.col("at") == 0, F.slice("rest", 1, 0)).otherwise(F.slice("rest", F.col("at") + 1, F.size("rest"))).alias("rest"),
        )
    gained = (F.size("held") < 2) | (F.size(F.array_except("items", "held")) > 0)
    return sets.where(gained).select("items", "delta")


class BasketSink:
    """foreachBatch function that keeps counts of all item sets of up to `max_len` items, and of baskets."""

    def __init__(self, state_dir: str, products: DataFrame, translation: DataFrame, max_len: int, on_batch=None, compact_every: int = 16):
        self.state_dir = state_dir.rstrip("/")
        self.products = products
        self.translation = translation
        self.max_len = max_len
        self.on_batch = on_batch
        self.deltas = BatchTable(f"{self.state_dir}/deltas", DELTA_SCHEMA, summed, compact_every)
        self.orders = BatchTable(f"{self.state_dir}/orders", ORDER_SCHEMA, by_bucket, compact_every)

    def stream(self, order_lines: DataFrame) -> DataFrame:
        """What a batch is made of, from a stream of order_items rows."""
        return star_lines(order_lines, self.products, self.translation).select("order_id", "item_name")

    def changes(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The count changes (items, delta) that a batch brings; its new items are added to the table of orders."""
        bucket = F.pmod(F.xxhash64("order_id"), F.lit(ORDER_BUCKETS)).cast("int")
        arrived = materialize(batch.groupBy("order_id").agg(F.collect_set("item_name").alias("items")).withColumn("bucket", bucket))
        touched = [r[0] for r in arrived.select("bucket").distinct().collect()]  # at most ORDER_BUCKETS
        known = self.orders.earlier(batch.sparkSession, batch_id).where(F.col("bucket").isin(touched))
        known = known.join(arrived.select("order_id"), "order_id", "left_semi")
        known = known.groupBy("order_id").agg(F.flatten(F.collect_list("items")).alias("held"))
        held = F.coalesce("held", F.slice("items", 1, 0))
        orders = arrived.join(known, "order_id", "left").select("bucket", "order_id", held.alias("held"), F.array_except("items", held).alias("added"))
        orders = materialize(orders.where(F.size("added") > 0))
        self.orders.write(by_bucket(orders.select("bucket", "order_id", F.col("added").alias("items"))), batch_id)
        return completed_sets(orders, self.max_len)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.deltas.write(summed(self.changes(batch, batch_id)), batch_id)
        if self.on_batch is not None:
            self.on_batch(batch.sparkSession, batch_id, self.totals(batch.sparkSession, batch_id + 1))

    def totals(self, spark: SparkSession, upto_batch: int) -> tuple[int, DataFrame]:
        """(N, counts) after the batches before `upto_batch`: counts holds (items, freq) with freq > 0."""
        counts = summed(self.deltas.earlier(spark, upto_batch)).withColumnRenamed("delta", "freq")
        n = counts.where(F.size("items") == 0).select("freq").first()
        return n[0] if n else 0, counts.where((F.size("items") > 0) & (F.col("freq") > 0))


def run_to_end(
    spark: SparkSession,
    source_dir: str,
    schema,
    sink: BasketSink,
    checkpoint_dir: str,
    files_per_batch: int = 1,
) -> int:
    """Process every file now in `source_dir` in arrival order, then stop; returns the batches run.

    A later call with the same checkpoint resumes after the last committed batch.
    """
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    query = (
        sink.stream(stream)
        .writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return len(query.recentProgress)
