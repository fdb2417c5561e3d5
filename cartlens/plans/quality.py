"""Data quality jobs: quarantining unusable order lines and merging re-deliveries.

Both are keyed aggregations. The quarantine labels each line by a join on the
product id against a one-row-per-product fact; the merge keeps, per order line
key, the greatest delivery by a struct maximum, which never gathers a key's rows
into a window. The merged table lies in buckets of orders, and a delivery rewrites only
those in which it changes a line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions import clean_key, ustrip
from cartlens.operators.joins import join_dimension
from cartlens.session import run_output_dir
from cartlens.sources import star as star_src
from cartlens.sources.tables import read_table

REASONS = (
    "blank_order_id",
    "null_product_id",
    "unknown_product",
    "no_category",
    "clean",
    "price_defaulted",
    "repeated_row",
)
ORDER_ITEM_COLUMNS = [
    "order_id",
    "order_item_id",
    "product_id",
    "seller_id",
    "price",
    "freight_value",
    "shipping_limit_date",
    "ingested_at",
]
# Tie-break order among deliveries of one line: latest first, then these columns.
_DELIVERY_PRIORITY = ["ingested_at", "product_id", "seller_id", "price", "freight_value", "shipping_limit_date"]


def row_hash(columns: list[str], *seed: int) -> Column:
    """A 64-bit hash of the columns, which also tells where they are null; another one for another seed."""
    return F.xxhash64(*map(F.lit, seed), *columns, *(F.col(c).isNull() for c in columns))


def label_star_lines(order_items: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """Every order line with the first reason it cannot become a clean line, or 'clean'."""
    usable = (
        star_src.translate_categories(products, translation)
        .groupBy("product_id")
        .agg(F.max(clean_key("item_name").isNotNull()).alias("_has_item"))
    )
    joined = join_dimension(order_items, usable, "product_id", "left")
    reason = (
        F.when(clean_key("order_id").isNull(), F.lit("blank_order_id"))
        .when(F.col("product_id").isNull(), F.lit("null_product_id"))
        .when(F.col("_has_item").isNull(), F.lit("unknown_product"))
        .when(~F.col("_has_item"), F.lit("no_category"))
        .otherwise(F.lit("clean"))
    )
    return joined.select(*order_items.columns, reason.alias("reason"))


def validate_star_lines(
    order_items: DataFrame, products: DataFrame, translation: DataFrame, quarantine_path: str | None = None
) -> DataFrame:
    """(reason, rows) for all reasons, zeros included; rejected rows optionally written out.

    price_defaulted counts rows whose price is null or NaN; repeated_row counts
    rows that repeat an earlier identical row. Both are counted apart from the
    first-reason labels.
    """
    spark = order_items.sparkSession
    if quarantine_path is not None:
        labelled = label_star_lines(order_items, products, translation)
        labelled.where(F.col("reason") != "clean").write.mode("error").parquet(quarantine_path)
    # Equal rows meet in one group, which serves all counts in a single pass. Rows are told apart by
    # 128 bits of hashes: grouped by all columns they would stay dealt by product after the join,
    # with every line of a hot product in one task.
    columns = order_items.columns
    hashed = order_items.select("order_id", "product_id", "price", row_hash(columns).alias("_a"), row_hash(columns, 1).alias("_b"))
    defaulted = (F.col("price").isNull() | F.isnan("price")).alias("_no_price")
    distinct = label_star_lines(hashed, products, translation).groupBy("_a", "_b", "reason", defaulted).agg(F.count(F.lit(1)).alias("_n"))
    by_reason = distinct.groupBy("reason").agg(
        F.sum("_n").alias("rows"),
        F.sum(F.when(F.col("_no_price"), F.col("_n"))).alias("_defaulted"),
        F.sum(F.col("_n") - 1).alias("_repeats"),
    )
    kinds = ((F.col("reason"), "rows"), (F.lit("price_defaulted"), "_defaulted"), (F.lit("repeated_row"), "_repeats"))
    listed = F.array(*(F.struct(kind.alias("reason"), F.col(n).alias("rows")) for kind, n in kinds))
    counts = by_reason.select(F.inline(listed)).groupBy("reason").agg(F.sum("rows").alias("rows"))
    # The fixed list of reasons, so that reasons with no rows still report 0.
    all_reasons = spark.createDataFrame([(r,) for r in REASONS], "reason string")
    return all_reasons.join(counts, "reason", "left").select(
        "reason", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")
    )


def latest_deliveries(rows: DataFrame, bucket: Column | None = None) -> DataFrame:
    """One row per (order_id, order_item_id): the greatest delivery by ingested_at, then tie-breakers.

    Order ids are stripped first and rows left without one are dropped. Nulls
    rank lowest and NaN above every number, as in Spark's ordering. With `bucket`, a
    function of the stripped order id, rows are dealt to tasks by that column, which is
    kept, and not shuffled again.
    """
    stripped = rows.select(
        ustrip("order_id").alias("order_id"), *[c for c in ORDER_ITEM_COLUMNS if c != "order_id"]
    ).where(F.col("order_id") != "")
    others = [c for c in ORDER_ITEM_COLUMNS if c not in ("order_id", "order_item_id")]
    ranked = F.struct(*_DELIVERY_PRIORITY, *[c for c in others if c not in _DELIVERY_PRIORITY])
    keys = ["order_id", "order_item_id"]
    if bucket is not None:
        stripped = stripped.withColumn("bucket", bucket).repartition("bucket")
        keys = ["bucket", *keys]
    best = stripped.groupBy(*keys).agg(F.max(ranked).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in others]).select(*ORDER_ITEM_COLUMNS, *keys[:-2])


def upsert(current: DataFrame | None, delivered: DataFrame) -> DataFrame:
    """Merge delivered lines into the current table; re-running with the same or older rows changes nothing."""
    incoming = delivered.select(*ORDER_ITEM_COLUMNS)
    merged = incoming if current is None else current.select(*ORDER_ITEM_COLUMNS).unionByName(incoming)
    return latest_deliveries(merged)


def _versions(rows: DataFrame) -> DataFrame:
    """Key and time of every line that has an order id, with a hash of its other columns."""
    others = [c for c in ORDER_ITEM_COLUMNS if c not in ("order_id", "order_item_id", "ingested_at")]
    return rows.select(ustrip("order_id").alias("order_id"), "order_item_id", "ingested_at", row_hash(others).alias("_rest")).where("order_id <> ''")


def unsettled(current: DataFrame, delivered: DataFrame) -> DataFrame:
    """Keys of the delivered lines that may change the current table: neither older than the line held nor equal to it.

    Only keys, times and hashes are shuffled, so that a repeated delivery costs little.
    """
    held = _versions(current).withColumnsRenamed({"order_id": "_order", "order_item_id": "_item", "ingested_at": "_at", "_rest": "_held"})
    same_line = F.expr("order_id = _order and order_item_id = _item")
    settled = F.expr("_at > ingested_at or (_at = ingested_at and _held = _rest)")
    return _versions(delivered).join(held.hint("merge"), same_line & settled, "left_anti")


class BucketTable:
    """Current order lines in a fixed number of buckets of orders, with copy-on-write merges.

    A merge writes new files for the buckets that its delivery changes, into a version
    folder of its own; every other bucket stays where an earlier version wrote it. A
    version counts once Spark has marked it as complete, so a merge that was broken off
    changes nothing and can be run again. Choose the number of buckets so that one holds
    some hundred megabytes; it stays with the table. One merge may run at a time.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.buckets = spark, buckets
        self.path = f"{path}/buckets={buckets}"
        if others := [p for p in self._list(f"{path}/buckets=*") if not p.endswith(f"/buckets={buckets}")]:
            raise ValueError(f"the table was written with another number of buckets: {others[0]}")

    def _list(self, pattern: str) -> list[str]:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
        found = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
        return [f.getPath().toString() for f in found or ()]

    def folders(self) -> dict[int, str]:
        """The folder that holds each bucket's current rows."""
        complete = {p.rsplit("/", 1)[0] for p in self._list(f"{self.path}/version=*/_SUCCESS")}
        newest: dict[int, tuple[int, str]] = {}
        for folder in self._list(f"{self.path}/version=*/bucket=*"):
            version, bucket = folder.rsplit("/", 2)[1:]
            if folder.rsplit("/", 1)[0] in complete:
                place = (int(version.removeprefix("version=")), folder)
                at = int(bucket.removeprefix("bucket="))
                newest[at] = max(newest.get(at, place), place)
        return {bucket: folder for bucket, (_, folder) in newest.items()}

    def read(self, buckets: list[int] | None = None) -> DataFrame | None:
        """Current rows of all buckets or of those asked for; None where nothing is stored."""
        held = [folder for b, folder in self.folders().items() if buckets is None or b in buckets]
        return self.spark.read.parquet(*held).select(*ORDER_ITEM_COLUMNS) if held else None

    def merge(self, delivered: DataFrame) -> list[int]:
        """Merge delivered lines and return the buckets rewritten."""
        bucket = F.pmod(F.xxhash64("order_id"), F.lit(self.buckets)).cast("int")
        every = self.read()
        news = _versions(delivered) if every is None else unsettled(every, delivered)
        touched = sorted(r[0] for r in news.select(bucket).distinct().collect())  # at most one row per bucket
        if touched:
            held = self.read(touched)
            rows = delivered.select(*ORDER_ITEM_COLUMNS).where(F.pmod(F.xxhash64(ustrip("order_id")), F.lit(self.buckets)).isin(touched))
            merged = latest_deliveries(rows if held is None else held.unionByName(rows), bucket)
            versions = [int(p.rsplit("=", 1)[1]) for p in self._list(f"{self.path}/version=*")]
            merged.write.partitionBy("bucket").parquet(f"{self.path}/version={max(versions, default=-1) + 1}")
        return touched


def upsert_order_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all delivered order lines into a keyed current table, twice; the second merge is a no-op."""
    delivered = read_table(spark, data_dir, "order_items")
    table = BucketTable(spark, run_output_dir(spark, "order_items_current"))
    table.merge(delivered)
    table.merge(delivered)
    current = table.read()
    return latest_deliveries(delivered.limit(0)) if current is None else current


def validate_star_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reason counts of the star-layout order lines; rejected lines written to a quarantine table."""
    return validate_star_lines(
        read_table(spark, data_dir, "order_items"),
        read_table(spark, data_dir, "products"),
        read_table(spark, data_dir, "category_translation"),
        quarantine_path=run_output_dir(spark, "star_quarantine"),
    )
