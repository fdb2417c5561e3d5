"""Shards of near equal size by vector bin packing of groups of equal texts.

Every group of equal texts has a size in bytes, words and rows. Groups go, largest
first, to the shard where the dot product of the group's size with the shard's
remaining capacity is highest, among the shards that have room for its bytes.

To keep that decision small at any scale, only groups above a set share of the
data are placed one by one; all others are bundled by a hash of their text into a
fixed number of bundles. A group larger than a whole shard is split by row id.

Null texts count as empty texts.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.numbering import number_within
from cartlens.session import materialize

BUNDLES = 4096


def place(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each item, given its (bytes, words, rows)."""
    total = np.maximum(1, sizes.sum(0))
    items = sizes / total * shards
    room = np.ones((shards, 3))
    out = np.empty(len(items), np.int64)
    for i in np.argsort(-items[:, 0], kind="stable"):
        fits = room[:, 0] >= items[i, 0]
        score = room @ items[i]
        # Where nothing fits any more, the emptiest shard by bytes takes the item.
        out[i] = np.argmax(np.where(fits, score, -np.inf)) if fits.any() else np.argmax(room[:, 0])
        room[out[i]] -= items[i]
    return out


def shard_documents(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column, size (UTF-8 bytes + 1), text_crc32, shard and slot (gapless from 0 within the shard)."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = materialize(docs.select(
        F.col(id_col), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("_text"), F.regexp_count(text, F.lit(r"[^ \t-\r]+")).cast("long").alias("_words"),
    ))
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("n")).first().n
    groups = rows.groupBy("_text", "text_crc32", "size").agg(F.sum("size").alias("bytes"), F.sum("_words").alias("words"), F.count(F.lit(1)).alias("rows"))
    name = F.xxhash64("_text", "text_crc32", "size")
    large = groups.where(F.col("bytes") * BUNDLES > total).select(
        name.alias("_group"), F.when(F.col("bytes") * shards > total, F.ceil(F.col("bytes") * 4 * shards / total)).otherwise(1).cast("int").alias("parts"), "bytes", "words", "rows",
    ).collect()  # at most BUNDLES groups have so many bytes each
    bundle = F.pmod(name, F.lit(BUNDLES))
    small = groups.where(F.col("bytes") * BUNDLES <= total).groupBy(bundle.alias("_group")).agg(*(F.sum(c).alias(c) for c in ("bytes", "words", "rows"))).collect()
    keys, sizes = [], []
    for r in large:
        for part in range(r.parts):
            keys.append((r._group, r.parts, part))
            sizes.append([r.bytes / r.parts, r.words / r.parts, r.rows / r.parts])
    for r in small:
        keys.append((r._group, 0, 0))
        sizes.append([r.bytes, r.words, r.rows])
    where = place(np.array(sizes, float).reshape(-1, 3), shards)
    spark = docs.sparkSession
    placed = [(*k, int(s)) for k, s in zip(keys, where, strict=True)]
    alone = spark.createDataFrame([(k, n) for k, n, part, _ in placed if n and part == 0], "_name long, _parts int")
    homes = spark.createDataFrame(placed, "_group long, _parts int, _part int, shard int")
    rows = (
        rows.withColumn("_name", name).join(F.broadcast(alone), "_name", "left").withColumn("_parts", F.coalesce("_parts", F.lit(0)))
        .withColumn("_group", F.when(F.col("_parts") > 0, F.col("_name")).otherwise(bundle))
        .withColumn("_part", F.when(F.col("_parts") > 1, F.pmod(F.xxhash64(id_col), F.col("_parts"))).otherwise(0).cast("int"))
        .join(F.broadcast(homes), ["_group", "_parts", "_part"])
    )
    return number_within(rows.select(id_col, "size", "text_crc32", "shard"), "shard", "slot")
