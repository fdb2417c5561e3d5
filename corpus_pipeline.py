"""A text corpus made ready for training: five stages, each over all that the one before kept.

Every stage takes (spark, docs, data_dir) and returns a DataFrame; all but the last
return the columns of `docs`. Stages that look documents up again number the rows first,
so that rows whose doc_id is null or repeated are documents of their own. `run` writes each result as Parquet into the session's
shared checkpoint folder and reads it back as the next stage's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm import decontaminate, language_id, ngram_join, packing, repeats
from cartlens.llm.queries import tokenizer_file
from cartlens.session import materialize, run_output_dir

#: Below this share of known n-grams a text is in none of the learnt languages.
LEAST_LANGUAGE_SCORE = 0.1
#: Strings of this many bytes that an earlier document holds are cut out.
REPEAT_BYTES = 50


def _numbered(docs: DataFrame) -> DataFrame:
    """The rows with a unique `_row` that rises with doc_id; rows without one come last.

    Ids that are already unique serve as they are, which spares sorting and storing all texts.
    """
    if docs.groupBy(F.col("doc_id").cast("long").alias("id")).count().where("id is null or count > 1").isEmpty():
        return docs.withColumn("_row", F.col("doc_id").cast("long"))
    ordered = docs.orderBy(F.col("doc_id").asc_nulls_last(), "text")
    return materialize(ordered.withColumn("_row", F.monotonically_increasing_id()))


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without letters and texts in no language that the labelled documents teach."""
    rows = docs.select(F.struct("*").alias("_doc"), "lang", "text")  # the documents' own columns may share names with the result's
    found = language_id.identify(rows, F.lit(True))
    return found.where((F.col("lang_pred") != "und") & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select("_doc.*")


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each class of near-duplicates (five-word shingles, at least 80% alike)."""
    rows = _numbered(docs)
    classes = ngram_join.near_duplicates(rows, size=5, percent=80, id_col="_row")
    later = classes.where(F.col("_row") != F.col("component_id")).select("_row")
    return rows.join(later, "_row", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut strings that an earlier document holds; documents with nothing left go."""
    rows = _numbered(docs).withColumn("_null", F.col("text").isNull())
    others = tuple(c for c in rows.columns if c not in ("_row", "text"))
    cut = repeats.without_repeats(rows, REPEAT_BYTES, id_col="_row", as_text=True, carry=others)
    text = F.when(~F.col("carried._null"), F.col("kept"))
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    left = cut.where("size(removed) = 0 or trim(kept) != ''")
    return left.select(*(changed.get(c, F.col("carried")[c]).alias(c) for c in docs.columns))


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item, or a whole shorter item."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    rows = _numbered(docs)
    hit = decontaminate.contamination(rows, items, id_col="_row").where("n_hit > 0").select("_row")
    return rows.join(hit, "_row", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces of all documents and their places in training sequences of 2,048 ids."""
    return packing.pack(packing.token_pieces(docs, tokenizer_file()))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_class),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark", drop_benchmark_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in `data_dir`; returns the packed pieces."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = run_output_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
