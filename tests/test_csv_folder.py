"""CSV folders in each layout, staged from the sample tables, load like the table readers."""

from __future__ import annotations

import os
from pathlib import Path
from urllib.parse import urlsplit

import pytest

from cartlens.plans import jobs
from cartlens.session import ensure_checkpoint_dir
from cartlens.sources.csv_folder import NoCsvFilesError, NoCsvFolderError, load_csv_folder
from cartlens.sources.tables import read_table


def _multiset(rows):
    return sorted(map(repr, rows))


def test_star_files(spark, sf001, tmp_path):
    names = {
        "order_items": "olist_order_items_dataset.csv",
        "products": "olist_products_dataset.csv",
        "category_translation": "product_category_name_translation.csv",
    }
    for table, name in names.items():
        read_table(spark, sf001, table).toPandas().to_csv(tmp_path / name, index=False)
    got = load_csv_folder(spark, str(tmp_path))
    want = jobs.load_star(spark, sf001)
    assert _multiset(tuple(r) for r in got.collect()) == _multiset(tuple(r) for r in want.collect())


def test_till_lines_with_catalog(spark, sf001, tmp_path):
    pos = read_table(spark, sf001, "pos_lines").toPandas()
    pos.drop(columns=["source_file", "line_no"]).to_csv(tmp_path / "lines.csv", index=False)
    read_table(spark, sf001, "sku_catalog").toPandas().sort_values("row_no").drop(columns=["row_no"]).to_csv(
        tmp_path / "stock.csv", index=False
    )
    got = load_csv_folder(spark, str(tmp_path))
    want = jobs.load_with_catalog(spark, sf001)
    def key(df):
        return _multiset((r["order_id"], r["item_name"], r["price"], r["quantity"]) for r in df.collect())

    assert key(got) == key(want)
    ids = {r["order_item_id"] for r in got.collect()}
    assert all(i.startswith("lines.csv:") for i in ids)


def test_basket_text_files_keep_their_encoding(spark, sf001, tmp_path):
    raw = read_table(spark, sf001, "basket_text").toPandas().sort_values(["source_file", "line_no"])
    for source, group in raw.groupby("source_file"):
        with open(tmp_path / os.path.basename(source), "wb") as f:
            f.write(b"\n".join(group["raw"].tolist()))
    got = load_csv_folder(spark, str(tmp_path))
    want = jobs.load_basket_lines(spark, sf001)

    def rows(df):
        return _multiset(
            (r["order_id"].rsplit("/", 1)[-1], r["item_name"]) for r in df.collect()
        )

    assert rows(got) == rows(want)


def test_folder_errors(spark, tmp_path):
    with pytest.raises(NoCsvFolderError):
        load_csv_folder(spark, str(tmp_path / "missing"))
    with pytest.raises(NoCsvFilesError):
        load_csv_folder(spark, str(tmp_path))


def test_line_numbers_hold_across_file_splits(spark, tmp_path):
    from cartlens.sources.csv_folder import decoded_lines, numbered_lines

    # Made-up export large enough to be read as many splits once splits are small.
    path = tmp_path / "big.csv"
    with open(path, "w") as f:
        f.write("order_id,item\n")
        for i in range(60_000):
            f.write(f"o{i // 3},item{i % 7}{'x' * (i % 13)}\n")
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, str(64 * 1024))
    try:
        lines = decoded_lines(numbered_lines(spark, [str(path)]))
        assert lines.rdd.getNumPartitions() > 1 or spark.read.text(str(path)).rdd.getNumPartitions() > 1
        got = {r["line_no"]: r["text"] for r in lines.collect()}
    finally:
        spark.conf.set(key, before)
    want = dict(enumerate(path.read_text().splitlines()))
    assert got == want


def test_quoted_line_breaks(spark, tmp_path):
    # Made-up till export whose descriptions contain quoted line breaks and commas.
    (tmp_path / "sales.csv").write_text(
        'invoice,description,price\n'
        '1,"MUG, RED",2.5\n'
        '1,"TEA\nTOWEL",3\n'
        '2,"MUG, RED",2.5\n'
        '2,JAM,1\n'
    )
    lines = load_csv_folder(spark, str(tmp_path))
    got = sorted((r["order_id"], r["item_name"], r["price"], r["order_item_id"]) for r in lines.collect())
    assert got == [
        ("1", "MUG, RED", 2.5, "sales.csv:0"),
        ("1", "TEA\nTOWEL", 3.0, "sales.csv:1"),
        ("2", "JAM", 1.0, "sales.csv:3"),
        ("2", "MUG, RED", 2.5, "sales.csv:2"),
    ]


def test_records_with_line_breaks_match_a_csv_parser_at_any_split(spark, tmp_path):
    import csv
    import io
    import random

    from cartlens.sources.csv_folder import decoded_lines, joined_records, numbered_lines

    # Made-up fields full of quotes, commas and line breaks, in two files.
    rnd = random.Random(8)
    want = {}
    for name in ("a.csv", "b.csv"):
        rows = [["".join(rnd.choice('xy ",\n') for _ in range(rnd.randrange(9))) + "." for _ in range(3)] for _ in range(150)]
        out = io.StringIO()
        csv.writer(out, lineterminator="\n").writerows([["k", "l", "m"], ["5 PIPE", "", "z"], *rows])
        (tmp_path / name).write_text(out.getvalue())
        want |= {(name, i): r for i, r in enumerate(csv.reader(io.StringIO(out.getvalue())))}
    lines = decoded_lines(numbered_lines(spark, [str(tmp_path)]))
    for piece in (3, 40, 1 << 16):
        records = joined_records(lines.select("path", "file_name", "head", "line_no", "text"), piece).collect()
        assert {(r.file_name, r.line_no): next(csv.reader(io.StringIO(r.text))) for r in records} == want
        assert len(records) == len(want)


def test_blank_first_lines_empty_files_and_part_folders(spark, tmp_path):
    # Made-up exports: a blank first line, an empty file, a table in two parts, and an inch mark.
    (tmp_path / "a b.csv").write_text("\n\ninvoice,description,price\n1,5\" PIPE,2\n1,JAM,x\n")
    (tmp_path / "none.csv").write_text("")
    (tmp_path / "more.csv").mkdir()
    (tmp_path / "more.csv" / "part-0.csv").write_text("invoice,description,price\n2,JAM,3\n")
    (tmp_path / "more.csv" / "part-1.csv").write_text("invoice,description,price\n2,\"TEA, \"\"GREEN\"\"\",4\n")
    got = sorted((r["order_id"], r["item_name"], r["price"], r["order_item_id"]) for r in load_csv_folder(spark, str(tmp_path)).collect())
    assert got == [
        ("1", '5" PIPE', 2.0, "a b.csv:0"),
        ("1", "JAM", 1.0, "a b.csv:1"),
        ("2", "JAM", 3.0, "part-0.csv:0"),
        ("2", 'TEA, "GREEN"', 4.0, "part-1.csv:0"),
    ]


def test_basket_file_with_a_blank_first_line(spark, tmp_path):
    (tmp_path / "b.csv").write_text("\ntea,jam\n")
    got = sorted((r["order_id"], r["item_name"]) for r in load_csv_folder(spark, str(tmp_path)).collect())
    assert got == [("b.csv:transaction_2", "jam"), ("b.csv:transaction_2", "tea")]


def test_lines_are_stored_once(spark, tmp_path):
    (tmp_path / "a.csv").write_text("order_id,item_name\n" + "".join(f"{i // 3},thing {i}\n" for i in range(50_000)))
    kept = Path(urlsplit(ensure_checkpoint_dir(spark)).path)
    size = lambda d: sum(f.stat().st_size for f in d.rglob("*") if f.is_file())
    before = set(kept.glob("rdd-*"))
    assert load_csv_folder(spark, str(tmp_path)).count() == 50_000
    assert sum(size(d) > (tmp_path / "a.csv").stat().st_size / 10 for d in set(kept.glob("rdd-*")) - before) == 1
