"""Folders of CSV exports: encodings, line numbers, header roles and layouts.

A table is a `*.csv` file, or a folder of that name whose part files each have a
header. All files are read once as text lines, in parallel splits, and every line is
numbered within its file. One row per file then says what the layout needs: its
encoding (UTF-8 when all lines are valid UTF-8, else Latin-1), where its header
stands (the first line that is not blank), and whether a quoted field runs over a line
end. Files without any text are left out. Files with the same header are parsed
together. Where quoted fields hold line breaks, a running total over the file tells at
which lines a record starts, and the lines of a record are put together again; large
files stay split across tasks there too. Such line breaks come out as line feeds. A quote
that nothing closes makes the rest of its file one field.

The first of these layouts that yields any line is used:
1. star: the three tables named in STAR_FILES;
2. lines with catalog: a table with order and product id, whose items come from
   another table that lists at least one of its products (first row per product;
   where several fit, the first by name);
3. line files: all tables with an order and an item (or a product id as the item);
4. basket text: every file as one basket per line.

Line ids are '<file name>:<i>' with i counting records from 0 after the header (blank
lines keep their numbers; a line break inside quotes starts no record). Basket orders are
'<file name>:transaction_<n>' with n the 1-based line.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlens.functions import clean_key, parse_plain_number, text_measure_or_one, ustrip
from cartlens.operators.joins import join_dimension
from cartlens.session import materialize
from cartlens.sources.basket_text import basket_lines
from cartlens.sources.headers import resolve_roles
from cartlens.sources.star import star_lines

# Cell texts that CSV exports commonly use for a missing value (the defaults of
# common dataframe readers); a key equal to one of them counts as missing.
CSV_MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)
# File names of the star layout: order lines, products, category translations.
STAR_FILES = (
    "olist_order_items_dataset.csv",
    "olist_products_dataset.csv",
    "product_category_name_translation.csv",
)


class NoCsvFolderError(FileNotFoundError):
    pass


class NoCsvFilesError(FileNotFoundError):
    pass


class UnknownCsvLayoutError(ValueError):
    pass


#: A line that ends inside a quoted field: whole fields, then a quote that nothing closes.
_OPEN_QUOTE = r'^(?:[^",][^,]*+,|,|"[^"]*+(?:""[^"]*+)*+"[^,]*+,)*+"[^"]*+(?:""[^"]*+)*+$'
#: Lines that one task follows in a row when it looks for the starts of records.
_PIECE_LINES = 1 << 16


def list_csv_files(spark: SparkSession, folder: str) -> dict[str, str]:
    """Table name of each file (by its encoded path): `*.csv` files and the part files of `*.csv` folders."""
    hadoop_fs = spark.sparkContext._jvm.org.apache.hadoop.fs
    path = hadoop_fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path) or not fs.getFileStatus(path).isDirectory():
        raise NoCsvFolderError(f"data folder does not exist: {folder}")
    tables = {}
    for entry in fs.listStatus(path):
        name = entry.getPath().getName()
        if name.endswith(".csv"):
            for file in fs.listStatus(entry.getPath()):
                if file.isFile() and not file.getPath().getName().startswith(("_", ".")):
                    tables[file.getPath().toUri().toString()] = name
    return tables


def _file_name() -> Column:
    """The name of the file being read, as written in its folder."""
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))


def numbered_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """(path, file_name, line_no, raw): every physical line with its 0-based number in its file."""
    text = spark.read.format("text").load(paths).select(
        F.col("_metadata.file_path").alias("path"),
        _file_name().alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").cast("binary").alias("raw"),
        F.monotonically_increasing_id().alias("_row"),
    )
    # Row ids and split counts must come from one and the same read.
    text = materialize(text)
    splits = text.groupBy("path", "_block").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = materialize(splits.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0))))
    placed = join_dimension(text, splits, ["path", "_block"])
    return placed.select(
        "path", "file_name", (F.col("_offset") + F.col("_row") - F.col("_first")).alias("line_no"), "raw"
    )


def file_facts(lines: DataFrame) -> DataFrame:
    """(path, utf8, head, broken): encoding verdict, header line, and whether a quoted field spans lines."""
    text = F.decode("raw", "ISO-8859-1")
    return lines.groupBy("path").agg(
        F.bool_and(F.is_valid_utf8("raw")).alias("utf8"),
        F.min(F.when(ustrip(text) != "", F.col("line_no"))).alias("head"),
        F.bool_or(text.contains('"') & text.rlike(_OPEN_QUOTE)).alias("broken"),
    )


def decoded_lines(lines: DataFrame) -> DataFrame:
    """Adds text, in the file's own encoding, and the facts of the file."""
    text = F.when(F.col("utf8"), F.decode("raw", "UTF-8")).otherwise(F.decode("raw", "ISO-8859-1"))
    return join_dimension(lines, materialize(file_facts(lines)), "path").withColumn("text", text).drop("raw")


def joined_records(lines: DataFrame, piece_lines: int = _PIECE_LINES) -> DataFrame:
    """(path, file_name, head, line_no, text): the lines of each record as one text, numbered by record.

    A line either leaves a quoted field open or closed whatever came before it (it
    settles the state), or flips the state, or keeps it. The state before a line is thus
    that of the last settling line, turned once for every flip since. Flips and settled
    states are totalled within pieces of each file first, then carried over its pieces.
    """
    opens = F.col("text").rlike(_OPEN_QUOTE)  # the state after the line if no quote was open before it
    stays = F.concat(F.lit('"'), "text").rlike(_OPEN_QUOTE)  # and if one was
    key = ["path", "_piece"]
    upto = Window.partitionBy(*key).orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*key).orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("path").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    marked = (
        lines.withColumns({"_piece": F.floor(F.col("line_no") / piece_lines), "_opens": opens, "_stays": stays})
        .withColumn("_flip", (F.col("_opens") & ~F.col("_stays")).cast("long"))
        .withColumn("_flips", F.sum("_flip").over(upto))
        # A settled state is kept as what it was before all flips of the piece so far.
        .withColumn("_settled", F.when(F.col("_opens") == F.col("_stays"), (F.col("_opens").cast("long") + F.col("_flips")) % 2))
    )
    marked = materialize(marked.withColumn("_last", F.last("_settled", ignorenulls=True).over(before)))
    pieces = marked.groupBy(*key).agg(F.sum("_flip").alias("_n"), F.max_by("_settled", F.when(F.col("_settled").isNotNull(), F.col("line_no"))).alias("_end"))
    pieces = pieces.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    pieces = pieces.withColumn("_carried", F.coalesce(F.last(F.col("_end") + F.col("_offset"), ignorenulls=True).over(earlier), F.lit(0)))
    state = F.coalesce(F.col("_last") + F.col("_offset"), "_carried") + F.col("_offset") + F.col("_flips") - F.col("_flip")
    starts = join_dimension(marked, pieces.select(*key, "_offset", "_carried"), key).select(*lines.columns, "_piece", (state % 2 == 0).cast("long").alias("_starts"))
    counts = starts.groupBy(*key).agg(F.sum("_starts").alias("_n"))
    counts = counts.select(*key, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    record = F.col("_offset") + F.col("_inside") - 1
    numbered = join_dimension(starts.withColumn("_inside", F.sum("_starts").over(upto)), counts, key).withColumn("_record", record)
    parts = F.sort_array(F.collect_list(F.struct("line_no", "text")))
    whole = numbered.groupBy("path", "file_name", "head", "_record").agg(parts.alias("_parts"))
    return whole.select("path", "file_name", "head", F.col("_record").alias("line_no"), F.array_join("_parts.text", "\n").alias("text"))


def csv_key(c: Column | str) -> Column:
    """A key read from CSV: stripped, with the usual missing-value texts as null."""
    s = clean_key(c)
    return F.when(s.isin(*CSV_MISSING_TOKENS), F.lit(None).cast("string")).otherwise(s)


class SourceFile(NamedTuple):
    path: str
    table: str
    header: tuple[str, ...]
    broken: bool

    @property
    def roles(self) -> dict[str, str | None]:
        return resolve_roles(list(self.header))


class CsvFolder:
    """The lines of all files in one folder, and one entry per file that has any text."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        tables = list_csv_files(spark, folder)
        if not tables:
            raise NoCsvFilesError(f"no CSV files in {folder}")
        paths = [spark.sparkContext._jvm.org.apache.hadoop.fs.Path(spark.sparkContext._jvm.java.net.URI(p)).toString() for p in tables]
        # The raw lines are stored once; numbers and texts follow from them and a few rows per file.
        self.lines = decoded_lines(numbered_lines(spark, paths))
        named = {urlsplit(p).path: table for p, table in tables.items()}  # schemes are written as file:/ or file:///
        heads = self.lines.where(F.col("line_no") == F.col("head")).collect()  # one row per file
        self.files = sorted(
            SourceFile(h.path, named[urlsplit(h.path).path], tuple(next(csv.reader([h.text.removeprefix("\ufeff")]))), h.broken)
            for h in heads
        )

    def records(self, files: list[SourceFile], columns: Callable[[SourceFile], dict[str, str | None]]) -> DataFrame:
        """(table, file_name, row_index) and the columns asked for, as text; one scan per distinct header.

        `columns` names the header behind each wanted column; None gives nulls.
        """
        alike = defaultdict(list)
        for f in files:
            alike[f.header, f.broken].append(f)
        parts = []
        for (header, broken), group in alike.items():
            lines = self.lines.where(F.col("path").isin([f.path for f in group]))
            rows = (joined_records(lines.select("path", "file_name", "head", "line_no", "text")) if broken else lines).where((F.col("line_no") > F.col("head")) & (ustrip("text") != ""))
            cells = F.from_csv("text", _text_columns(group[0]), {"escape": '"', "mode": "PERMISSIVE"})
            at = {name: i for i, name in enumerate(header)}
            table = F.create_map(*(F.lit(x) for f in group for x in (f.path, f.table)))[F.col("path")]
            picked = [(F.lit(None) if name is None else F.col(f"_cells.c{at[name]}")).cast("string").alias(role) for role, name in columns(group[0]).items()]
            row_index = (F.col("line_no") - F.col("head") - 1).alias("row_index")
            parts.append(rows.withColumn("_cells", cells).select(table.alias("table"), "file_name", row_index, *picked))
        return reduce(DataFrame.unionByName, parts)


def _text_columns(file: SourceFile) -> str:
    return ", ".join(f"c{i} string" for i in range(len(file.header)))


def _order_lines(records: DataFrame) -> DataFrame:
    """Records with order, item, price and quantity as order lines."""
    return records.select(
        csv_key("order").alias("order_id"),
        csv_key("item").alias("item_name"),
        text_measure_or_one("price").alias("price"),
        text_measure_or_one("quantity").alias("quantity"),
        F.concat_ws(":", "file_name", F.col("row_index").cast("string")).alias("order_item_id"),
    ).where("order_id is not null and item_name is not null")


def _star(folder: CsvFolder) -> DataFrame | None:
    wanted = (
        ("order_id", "product_id", "price", "order_item_id"),
        ("product_id", "product_category_name"),
        ("product_category_name", "product_category_name_english"),
    )
    groups = [[f for f in folder.files if f.table == name] for name in STAR_FILES]
    if not all(groups):
        return None
    orders, products, translation = (
        folder.records(files, lambda f, names=names: {n: n for n in names}).select(*names)
        for files, names in zip(groups, wanted, strict=True)
    )
    # Missing-value texts are missing before the translation join.
    category = F.col("product_category_name")
    return star_lines(
        orders.withColumns({"order_id": csv_key("order_id"), "product_id": csv_key("product_id"), "price": parse_plain_number("price")}),
        products.select(csv_key("product_id").alias("product_id"), F.when(~category.isin(*CSV_MISSING_TOKENS), category).alias("product_category_name")),
        translation,
    )


def _with_catalog(folder: CsvFolder) -> DataFrame | None:
    """Lines whose items another table lists; one join over all tables finds which two belong together."""
    sales = [f for f in folder.files if f.roles["order"] and f.roles["product_id"]]
    lists = [f for f in folder.files if f.roles["product_id"] and f.roles["item"] not in (None, f.roles["product_id"])]
    if not sales or not lists:
        return None
    sold = folder.records(sales, lambda f: f.roles).withColumn("product_id", csv_key("product_id"))
    listed = folder.records(lists, lambda f: f.roles).withColumns({"product_id": csv_key("product_id")}).where("product_id is not null")
    names = listed.where(csv_key("item").isNotNull()).select(F.col("table").alias("catalog"), "product_id").distinct()
    shared = sold.select("table", "product_id").distinct().join(names, "product_id").select("table", "catalog").distinct()
    header = {f.table: f.header for f in folder.files}
    item = {f.table: f.roles["item"] for f in lists}
    # An item column that the lines have as well would be ambiguous.
    fitting = sorted((r.table, r.catalog) for r in shared.collect() if r.table != r.catalog and item[r.catalog] not in header[r.table])
    if not fitting:
        return None
    table, catalog = fitting[0]
    first = listed.where(F.col("table") == catalog).groupBy("product_id").agg(F.min_by("item", F.struct("file_name", "row_index")).alias("_listed"))
    lines = join_dimension(sold.where(F.col("table") == table), first, "product_id", "left")
    # The lines' own item column stays where its name ranks before the catalog's.
    from_catalog = resolve_roles([*header[table], item[catalog]])["item"] == item[catalog]
    return _order_lines(lines.withColumn("item", F.col("_listed" if from_catalog else "item")))


def _line_files(folder: CsvFolder) -> DataFrame | None:
    files = [f for f in folder.files if f.roles["order"] and (f.roles["item"] or f.roles["product_id"])]
    return _order_lines(folder.records(files, lambda f: f.roles | {"item": f.roles["item"] or f.roles["product_id"]})) if files else None


def _basket_files(folder: CsvFolder) -> DataFrame:
    return basket_lines(folder.lines.select(F.col("file_name").alias("source_file"), (F.col("line_no") + 1).alias("line_no"), "text"))


def load_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines of the first CSV layout in `folder` that yields any line."""
    files = CsvFolder(spark, folder)
    for layout in (_star, _with_catalog, _line_files, _basket_files):
        lines = layout(files)
        if lines is not None and not lines.isEmpty():
            return lines
    raise UnknownCsvLayoutError(f"no known CSV layout with any order line in {folder}")
