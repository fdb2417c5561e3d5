"""Whole-table jobs over the operators of this subpackage, each (spark, data_dir) -> DataFrame."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm import chat_tree, context_tree, decontaminate, language_id, license_scan, neighbours, ngram_join, packing, repeats, sharding, vector_codes
from cartlens.operators.joins import join_dimension
from cartlens.session import materialize


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(key: str, folds: int):
    """A stable fold of each row: the checksum of its id written as text, modulo `folds`."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of each document under a byte model and a word baseline learnt from four of five folds."""
    docs = _table(spark, data_dir, "documents")
    scored = context_tree.score_texts(docs, _fold("doc_id", 5) != 1)
    return scored.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "n_bytes", "bits_per_byte")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document keeps once strings of 50 bytes that an earlier document holds are cut out."""
    cut = repeats.without_repeats(_table(spark, data_dir, "documents"))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return cut.select(
        "doc_id", "n_bytes", gone.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents whose sets of four-word shingles are at least 85% alike."""
    return ngram_join.near_duplicates(_table(spark, data_dir, "documents"))


def scan_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document names or quotes."""
    found = license_scan.scan_licences(_table(spark, data_dir, "documents"))
    named = F.array_distinct("phrases.label")
    closeness = lambda span: F.least(F.lit(1.0), span["words"] / (span["end"] - span["start"]))  # share of the span that is the licence's wording
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"), F.array_max("phrases.start").alias("last_word"),
        F.array_join(F.array_sort(named), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(named, F.col("spans.label"))), ",").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max(F.transform("spans", closeness)), F.lit(0.0))).alias("score"),
        "spans",
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document, learnt from three of four folds."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang", (_fold("doc_id", 4) == 2).alias("held_out"))
    found = language_id.identify(docs, ~F.col("held_out"))
    return found.select("doc_id", "held_out", "lang_pred", "score")


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token pieces of all documents, packed into sequences of 2,048 ids."""
    pieces = packing.token_pieces(_table(spark, data_dir, "documents"), tokenizer_file()).drop("ids")
    return packing.pack(pieces).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of near equal bytes, equal texts together."""
    return sharding.shard_documents(_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def _conversation_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each run of turns with one conv_id; texts stream through and none are held."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    table = lambda rows: pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)
    finish = lambda: (conv, n, every.hexdigest(), loss_chars, losses.hexdigest(), chars)
    conv, n, every, losses, loss_chars, chars = None, 0, None, None, 0, 0
    for batch in batches:
        done = []
        for c, role, text, loss, size in zip(*(batch.column(x).to_pylist() for x in ("conv_id", "role", "text", "loss", "chars")), strict=True):
            if not n or c != conv:
                if n:
                    done.append(finish())
                conv, n, every, losses, loss_chars, chars = c, 0, hashlib.sha256(), hashlib.sha256(), 0, 0
            every.update(f"{role}\n{text}\n".encode())
            losses.update((loss or "").encode())
            n, loss_chars, chars = n + 1, loss_chars + len(loss or ""), chars + size
        if done:
            yield table(done)
    if n:
        yield table([finish()])


def format_conversations(turns: DataFrame) -> DataFrame:
    """Digests of all conversations as read back from their prefix trees."""
    spoken = chat_tree.read_back(*chat_tree.conversation_tree(turns, tokenizer_file()))
    return spoken.repartition("conv_id").sortWithinPartitions("conv_id", "depth").mapInArrow(
        _conversation_digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages of ten words in each document."""
    found = decontaminate.contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth one."""
    return neighbours.nearest_neighbours(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def compress_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen-byte codes of all vectors, with the error of each and of all that share its label."""
    found, books = vector_codes.compress(_table(spark, data_dir, "embeddings"), keep=("label",))
    found = materialize(found)
    most = F.lit((1 << 63) - 1).cast("decimal(38,0)")
    by_label = found.groupBy(F.col("label").alias("_label")).agg(F.least(F.sum(F.col("error").cast("decimal(38,0)")), most).cast("long").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    joined = join_dimension(found, by_label, F.col("label").eqNullSafe(F.col("_label")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
