"""Benchmark decontamination by winnowing, in DataFrame operations only.

A window of `span` consecutive item words that occurs in a document marks its words
there as hit; an item with fewer words is one window. To find the documents that can
hold a window, both sides keep the smallest hash of `gram` words in every run of
`span` words. Equal runs keep equal fingerprints, so a join on fingerprints misses
no window. The documents it finds are then compared word by word, which extends hits
to their full length and drops chance matches.

Words are runs of ASCII letters and digits and non-ASCII characters, lower-cased
(A-Z). Null texts have no words; items without words are never hit. Rows that repeat
a document's id count as copies of it. Items with equal ids count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.operators.joins import join_dimension
from cartlens.session import materialize

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_words(text: str) -> Column:
    lower = F.translate(F.coalesce(F.col(text).cast("string"), F.lit("")), _UPPER, _LOWER)
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _with(value: Column, use) -> Column:
    """`use(value)` with the value worked out once per row, not once for each place that `use` mentions it."""
    return F.transform(F.array(value), use)[0]


def runs(words: Column, size: int) -> Column:
    """Every run of `size` values of an array; none where there are fewer."""
    starts = F.sequence(F.lit(1), F.size(words) - (size - 1))
    return F.when(F.size(words) >= size, F.transform(starts, lambda i: F.slice(words, i, size))).otherwise(F.array())


def fingerprints(words: Column, span: int, gram: int) -> Column:
    """The distinct winnowed hashes of an array of words: the smallest of each run of `span` words."""

    def least(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(words) - (gram - 1))
        return _with(F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, gram))), smallest)

    def smallest(hashes: Column) -> Column:
        width = span - gram + 1
        return F.array_distinct(F.transform(F.sequence(F.lit(1), F.size(hashes) - (width - 1)), lambda i: F.array_min(F.slice(hashes, i, width))))

    return _with(words, lambda w: F.when(F.size(w) >= span, least(w)).otherwise(F.array().cast("array<bigint>")))


def contamination(
    docs: DataFrame, items: DataFrame, span: int = 10, gram: int = 5, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """The id column, n_words, n_hit and items (sorted ids, as strings, of items with windows in the text) of every row."""
    # Rows with a null or repeated id stay apart by their texts; equal texts have equal results.
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    id_ = F.concat_ws(":", F.col(id_col).cast("string"), F.xxhash64(F.lit(1), text).cast("string"), F.xxhash64(F.lit(2), text).cast("string"))
    words = text_words(text_col)
    items = materialize(items.select(F.col(item_col).cast("string").alias("item"), text_words(item_text_col).alias("words")).where("size(words) > 0"))
    prints = items.select(F.explode(fingerprints(F.col("words"), span, gram)).alias("print")).distinct()
    found = join_dimension(docs.select(id_.alias("_id"), F.explode(fingerprints(words, span, gram)).alias("print")), prints, "print").select("_id")
    # An item shorter than a run is looked up by all its words; there are fewer than `span` such lengths.
    short = [r.n for r in items.where(F.size("words") < span).select(F.size("words").alias("n")).distinct().collect()]
    for n in short:
        whole = items.where(F.size("words") == n).select(F.xxhash64("words").alias("print")).distinct()
        hashes = _with(words, lambda w: F.array_distinct(F.transform(runs(w, n), lambda run: F.xxhash64(run))))
        found = found.union(join_dimension(docs.select(id_.alias("_id"), F.explode(hashes).alias("print")), whole, "print").select("_id"))
    found = materialize(found.distinct())

    windows = items.where(F.size("words") >= span).select("item", F.explode(runs(F.col("words"), span)).alias("window"))
    windows = materialize(windows.union(items.where(F.size("words") < span).select("item", F.col("words").alias("window"))).distinct())
    suspects = materialize(docs.select(id_.alias("_id"), F.col(text_col).alias("_text")).join(found, "_id", "left_semi").select("_id", text_words("_text").alias("words")))
    placed = [suspects.select("_id", F.posexplode(runs(F.col("words"), n)).alias("at", "window")) for n in [span, *short]]
    every = placed[0]
    for more in placed[1:]:
        every = every.union(more)
    hits = materialize(join_dimension(every, windows, "window").select("_id", "item", "at", F.size("window").alias("n")))
    covered = hits.select("_id", "at", "n").distinct().select("_id", F.explode(F.expr("sequence(at, at + n - 1)")).alias("at")).distinct()
    covered = covered.groupBy("_id").agg(F.count(F.lit(1)).alias("n_hit"))
    named = hits.groupBy("_id").agg(F.sort_array(F.collect_set("item")).alias("items"))
    return (
        docs.select(id_col, id_.alias("_id"), F.size(text_words(text_col)).cast("long").alias("n_words"))
        .join(covered.join(named, "_id"), "_id", "left")
        .select(id_col, "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))
    )
