"""One-basket-per-line text files, stored as raw line bytes.

A file is decoded as UTF-8 only if every one of its lines is valid UTF-8, else
as Latin-1 (each byte one code point). The per-file verdict is a grouped
boolean AND joined back by file name, so even a file holding a third of all
lines is judged with partial aggregates rather than in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions import ustrip
from cartlens.operators.joins import join_dimension
from cartlens.sources.tables import read_table


def decode_text_files(basket_text: DataFrame) -> DataFrame:
    """(source_file, line_no, encoding, text): each line decoded with its file's encoding."""
    verdict = basket_text.groupBy("source_file").agg(F.bool_and(F.is_valid_utf8("raw")).alias("_utf8"))
    joined = join_dimension(basket_text.select("source_file", "line_no", "raw"), verdict, "source_file")
    return joined.select(
        "source_file",
        "line_no",
        F.when(F.col("_utf8"), F.lit("UTF-8")).otherwise(F.lit("ISO-8859-1")).alias("encoding"),
        F.when(F.col("_utf8"), F.decode("raw", "UTF-8")).otherwise(F.decode("raw", "ISO-8859-1")).alias("text"),
    )


def basket_lines(decoded: DataFrame) -> DataFrame:
    """Order lines from decoded basket text: one row per non-empty comma-separated piece.

    order_id is '<file>:transaction_<line_no>'; price and quantity are 1.0;
    order_item_id is '<file>:<line_no>:<item>'. Blank lines give no rows.
    """
    pieces = decoded.select(
        "source_file",
        "line_no",
        F.explode(
            F.filter(
                F.transform(F.split(ustrip("text"), ",", -1), lambda p: ustrip(p)),
                lambda p: p != "",
            )
        ).alias("item_name"),
    )
    line = F.col("line_no").cast("string")
    return pieces.select(
        F.concat(F.col("source_file"), F.lit(":transaction_"), line).alias("order_id"),
        "item_name",
        F.lit(1.0).alias("price"),
        F.lit(1.0).alias("quantity"),
        F.concat_ws(":", F.col("source_file"), line, F.col("item_name")).alias("order_item_id"),
    )


def load_basket_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket_lines(decode_text_files(read_table(spark, data_dir, "basket_text")))
