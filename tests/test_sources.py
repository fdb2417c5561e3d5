"""Loading order lines from each input layout, including awkward rows."""

from __future__ import annotations

import pytest

from cartlens.sources.basket_text import basket_lines, decode_text_files
from cartlens.sources.till import clean_lines, coerce_measures, dedupe_catalog
from cartlens.sources.star import star_lines

POS_SCHEMA = (
    "source_file string, line_no bigint, invoice_no string, stock_code string, "
    "description string, quantity string, unit_price string"
)


def test_numeric_text_parsing(spark):
    texts = ["3.75", " -2 ", ".5", "1.5e1", "", "$3.75", "1,250.00", "2d", "N/A", "NaN", "inf", "null", " ", None, "0"]
    rows = [("f", i, "1", "A", "x", t, t) for i, t in enumerate(texts)]
    got = {r["line_no"]: (r["price"], r["quantity"]) for r in coerce_measures(spark.createDataFrame(rows, POS_SCHEMA)).collect()}
    expected = [3.75, -2.0, 0.5, 15.0] + [1.0] * 10 + [0.0]
    assert [got[i][0] for i in range(len(texts))] == expected
    assert [got[i][1] for i in range(len(texts))] == expected


def test_key_cleaning(spark):
    # Keys padded with tabs and no-break spaces are stripped; empty and 'nan' keys are missing.
    rows = [
        ("f", 0, "\t001 ", "A", " Mug red ", "1", "1"),
        ("f", 1, "   ", "A", "mug", "1", "1"),
        ("f", 2, "002", "A", "nan", "1", "1"),
        ("f", 3, "C003", "A", "MUG  RED", "1", "1"),
        ("f", 4, "004", "A", None, "1", "1"),
    ]
    got = sorted((r["line_no"], r["order_id"], r["item_name"]) for r in clean_lines(spark.createDataFrame(rows, POS_SCHEMA)).collect())
    assert got == [(0, "001", "Mug red"), (3, "C003", "MUG  RED")]


def test_catalog_keeps_first_listing(spark):
    cat = spark.createDataFrame(
        [(0, "10", "kitchen", 1), (1, "10", "garden", 2), (2, "11", None, 3), (3, "11a", "KITCHEN", 1)],
        "row_no bigint, sku string, category string, pack_size int",
    )
    got = sorted(tuple(r) for r in dedupe_catalog(cat).collect())
    assert got == [(0, "10", "kitchen", 1), (2, "11", None, 3), (3, "11a", "KITCHEN", 1)]


def test_star_lines_translate_before_cleaning(spark):
    oi = spark.createDataFrame(
        [("\tA ", 1, "p1", 5.0), ("A", 2, "p2", float("nan")), ("B", 1, None, 1.0), ("C", 1, "zz", 1.0), ("  ", 1, "p1", 1.0)],
        "order_id string, order_item_id int, product_id string, price double",
    )
    products = spark.createDataFrame(
        [("p1", "roupa_cama"), ("p2", "roupa_cama "), ("p3", None)], "product_id string, product_category_name string"
    )
    tr = spark.createDataFrame([("roupa_cama", "bedding")], "product_category_name string, product_category_name_english string")
    got = sorted(tuple(r) for r in star_lines(oi, products, tr).collect())
    assert got == [("A", "bedding", 5.0, 1.0, "1"), ("A", "roupa_cama", 1.0, 1.0, "2")]


def test_decode_and_split_basket_text(spark):
    # Invented register files: one UTF-8 with CR endings, one Latin-1 with an accented byte.
    raw = [
        ("a.csv", 1, "bread, butter,jam\r".encode()),
        ("a.csv", 2, "café ,  tea,\r".encode()),
        ("a.csv", 3, b"   \r"),
        ("a.csv", 4, "e,,f,g,e\r".encode()),
        ("b.csv", 1, b"caf\xe9,milk"),
        ("b.csv", 2, b"nan,None"),
    ]
    df = spark.createDataFrame(raw, "source_file string, line_no bigint, raw binary")
    decoded = {(r["source_file"], r["line_no"]): (r["encoding"], r["text"]) for r in decode_text_files(df).collect()}
    assert decoded[("a.csv", 2)] == ("UTF-8", "café ,  tea,\r")
    assert decoded[("b.csv", 1)] == ("ISO-8859-1", "café,milk")
    lines = basket_lines(decode_text_files(df))
    got = sorted((r["order_id"], r["item_name"]) for r in lines.collect())

    def expect(f, n, text):
        return [(f"{f}:transaction_{n}", p.strip()) for p in text.strip().split(",") if p.strip()]

    want = sorted(
        expect("a.csv", 1, "bread, butter,jam")
        + expect("a.csv", 2, "café ,  tea,")
        + expect("a.csv", 4, "e,,f,g,e")
        + expect("b.csv", 1, "café,milk")
        + expect("b.csv", 2, "nan,None")
    )
    assert got == want
    ids = {r["order_item_id"] for r in lines.collect()}
    assert "a.csv:4:e" in ids and "b.csv:1:café" in ids


def test_load_folder_errors(spark, tmp_path):
    from cartlens.sources.folder import NoFolderError, NoInputFilesError, UnknownLayoutError, load_folder

    with pytest.raises(NoFolderError):
        load_folder(spark, str(tmp_path / "missing"))
    empty = tmp_path / "empty"
    empty.mkdir()
    with pytest.raises(NoInputFilesError):
        load_folder(spark, str(empty))
    other = tmp_path / "other"
    spark.range(3).write.parquet(str(other / "weather.parquet"))
    with pytest.raises(UnknownLayoutError):
        load_folder(spark, str(other))
