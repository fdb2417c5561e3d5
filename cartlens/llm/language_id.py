"""Language identification with one Bloom filter for all languages.

The filter is bit-sliced: every slot holds a bitmask with one bit per language, so
looking up an n-gram (the AND of its slots) returns all languages that have it at
once. A text gets a count of known n-grams for each language; the counts are
corrected for the filter's expected false positives, and the largest decides.

A language has an n-gram if it uses it at a rate near that of the language that
uses it most. The rates come from whole texts of a bounded random sample of the
labelled rows: about `sample_rows` of each language. N-grams are four bytes of
lower-cased text (A-Z) in which everything but letters is a space.

Texts that are null or hold no letter are `und`, with a score of 0. A text with a
letter but no known n-gram gets the language with most labelled rows, also with a
score of 0. Ties go to the language first in the alphabet. Without labelled rows
every text is `und`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.llm.text import LOWER, flat, give_back, steps

SLOT_BITS = 20
_HASHES = 3
_ODD = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
_LETTERS = np.array([c if c >= 128 or chr(c).isalpha() else 32 for c in LOWER.tolist()], np.uint8)


def _ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Four-byte n-grams of each row with spaces before and after, and each row's first n-gram."""
    n = len(offsets) - 1
    spaced = np.full(len(data) + 3 * n + 2, 32, np.uint32)
    inside = np.zeros(len(spaced), bool)
    start = offsets[:-1] + 3 * np.arange(n) + 2
    edge = np.zeros(len(spaced) + 1, np.int8)
    np.add.at(edge, start, 1)
    np.add.at(edge, start + np.diff(offsets), -1)
    inside[:] = np.cumsum(edge[:-1]) > 0
    spaced[inside] = _LETTERS[data]
    size = len(spaced) - 3
    gram = spaced[:size] << 24 | spaced[1 : size + 1] << 16 | spaced[2 : size + 2] << 8 | spaced[3:]
    # A row owns all n-grams that hold a letter of it, from the one with two spaces before its first.
    return gram, start - 2


def _useful(gram: np.ndarray) -> np.ndarray:
    return (gram & 0x00FFFF00) != 0x00202000


def _slots(gram: np.ndarray) -> Iterator[np.ndarray]:
    for odd in _ODD[:_HASHES]:
        yield ((gram.astype(np.uint64) + np.uint64(1)) * np.uint64(odd)) >> np.uint64(64 - SLOT_BITS)


def learn(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text", sample_rows: int = 4000, seed: int = 11) -> dict:
    """Languages (most frequent first in `order`), bit-sliced filter and false-positive rates."""
    labelled = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    rows = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}  # one row per language
    languages = sorted(rows)
    if not languages:
        return {"languages": []}
    share = F.create_map(*(F.lit(x) for k in languages for x in (k, min(1.0, sample_rows / rows[k]))))
    # A text is drawn with all its copies. It is read once and weighs as many times, so the bound holds whatever repeats.
    sample = labelled.where(F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)).groupBy("lang", "text").agg(F.count("*").alias("copies"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flat(batch.column("text"))
            lang, copies = np.array(batch.column("lang").to_pylist(), object), batch.column("copies").to_numpy()
            for i, j in steps(offsets):
                gram, first = _ngrams(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
                ends = np.r_[first[1:], len(gram)]
                for name in set(lang[i:j]):
                    rows = np.flatnonzero(lang[i:j] == name)
                    own = np.concatenate([gram[first[r] : ends[r]] for r in rows])
                    weight = np.repeat(copies[i:j][rows], (ends - first)[rows])
                    useful = _useful(own)
                    keys, at = np.unique(own[useful], return_inverse=True)
                    n = np.bincount(at, weight[useful], len(keys)).astype(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array([name] * len(keys), pa.string()), pa.array(keys.astype(np.int64)), pa.array(n)], names=["lang", "gram", "n"])

    counted = sample.mapInArrow(count, "lang string, gram long, n long").groupBy("gram").pivot("lang", languages).sum("n").toPandas().fillna(0)
    counts = counted[languages].to_numpy(float)
    rate = (counts + 0.0) / np.maximum(1, counts.sum(0))
    has = (rate >= 0.5 * rate.max(1, keepdims=True)) & (counts > 1)
    table = np.zeros((-(-len(languages) // 64), 1 << SLOT_BITS), np.uint64)
    gram = counted["gram"].to_numpy(np.int64)
    for k in range(len(languages)):
        for slot in _slots(gram[has[:, k]]):
            table[k // 64, slot.astype(np.int64)] |= np.uint64(1 << (k % 64))
    filled = [float(((table[k // 64] >> np.uint64(k % 64)) & np.uint64(1)).mean()) for k in range(len(languages))]
    return {"languages": languages, "most": languages.index(min(languages, key=lambda k: (-rows[k], k))), "table": table, "false": np.array(filled) ** _HASHES}


def predict(docs: DataFrame, model: dict, text_col: str = "text") -> DataFrame:
    """`docs` with lang_pred (a learned language or `und`) and score (corrected share of n-grams that it has, 0 to 1)."""
    languages = model["languages"]
    if not languages:
        return docs.withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a fixed number of slots

    @F.arrow_udf("lang int, score double")
    def decide(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for texts in batches:
            data, offsets = flat(texts)
            best, score = np.zeros(len(texts), np.int32), np.zeros(len(texts))
            for i, j in steps(offsets):
                gram, first = _ngrams(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
                slots = [s.astype(np.int64) for s in _slots(gram)]
                useful = _useful(gram)
                total = np.maximum(1, np.add.reduceat(useful, first, dtype=np.int64))
                hits = np.empty((len(languages), j - i))
                for part, table in enumerate(model["table"]):
                    mask = np.where(useful, table[slots[0]] & table[slots[1]] & table[slots[2]], np.uint64(0))
                    for k in range(part * 64, min(len(languages), part * 64 + 64)):
                        hits[k] = np.add.reduceat((mask >> np.uint64(k % 64)) & np.uint64(1), first, dtype=np.int64)
                false = model["false"][:, None]
                right = np.clip((hits - total * false) / (1 - false), 0, None) / total
                best[i:j] = np.where(right.max(0) > 0, right.argmax(0), model["most"])
                score[i:j] = np.minimum(1, right.max(0))
            yield pa.StructArray.from_arrays([pa.array(best), pa.array(score)], names=["lang", "score"])
        give_back()

    # The letters decide first; texts without any are not looked up.
    letter = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    return (
        docs.withColumn("_letter", letter).withColumn("_found", decide(F.col(text_col)))
        .withColumns({
            "lang_pred": F.when(F.col("_letter"), F.array(*map(F.lit, languages))[F.col("_found.lang")]).otherwise("und"),
            "score": F.when(F.col("_letter"), F.col("_found.score")).otherwise(0.0),
        }).drop("_letter", "_found")
    )


def identify(docs: DataFrame, train: Column, lang_col: str = "lang", text_col: str = "text", sample_rows: int = 4000) -> DataFrame:
    """`docs` with lang_pred and score, learnt from the labelled rows where `train` holds."""
    return predict(docs, learn(docs.where(train), lang_col, text_col, sample_rows), text_col)
