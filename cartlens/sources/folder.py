"""Layout detection for a data folder, and the union of all layouts.

The folder is listed once, without recursion, and only file names reach the
Spark driver. Layouts are tried in a fixed order and the first that yields any
line wins: star, till lines with catalog, till lines alone, basket text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.sources.basket_text import load_basket_lines
from cartlens.sources.headers import ROLES, resolve_roles
from cartlens.sources.star import load_star
from cartlens.sources.tables import BASKET_TEXT_TABLES, STAR_TABLES, TILL_TABLES, read_table
from cartlens.sources.till import load_till_files, load_with_catalog


class FolderError(FileNotFoundError):
    """Base class of the three folder errors."""


class NoFolderError(FolderError):
    pass


class NoInputFilesError(FolderError):
    pass


class UnknownLayoutError(FolderError):
    pass


def list_tables(spark: SparkSession, data_dir: str) -> set[str]:
    """Names of the `<name>.parquet` tables directly inside `data_dir`.

    Only the folder's own entries are listed (one non-recursive listing through
    the Hadoop FileSystem of the path, which works for local, HDFS and object
    store paths alike); a table may be a single file or a folder of part files.
    """
    hadoop_fs = spark.sparkContext._jvm.org.apache.hadoop.fs
    path = hadoop_fs.Path(data_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path) or not fs.getFileStatus(path).isDirectory():
        raise NoFolderError(f"data folder does not exist: {data_dir}")
    names = set()
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.endswith(".parquet") and not name.startswith((".", "_")):
            names.add(name[: -len(".parquet")])
    return names


def load_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines of the first layout in `data_dir` that yields any line."""
    tables = list_tables(spark, data_dir)
    if not tables:
        raise NoInputFilesError(f"no input tables in {data_dir}")
    attempts = []
    if set(STAR_TABLES) <= tables:
        attempts.append(lambda: load_star(spark, data_dir))
    if set(TILL_TABLES) <= tables:
        attempts.append(lambda: load_with_catalog(spark, data_dir))
    if "pos_lines" in tables:
        attempts.append(lambda: load_till_files(spark, data_dir))
    if set(BASKET_TEXT_TABLES) <= tables:
        attempts.append(lambda: load_basket_lines(spark, data_dir))
    for attempt in attempts:
        lines = attempt()
        if not lines.isEmpty():
            return lines
    raise UnknownLayoutError(f"no known input layout with any order line in {data_dir}")


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the star, till-file and basket-text layouts appended, marked by layout."""
    parts = [
        ("star", load_star(spark, data_dir)),
        ("line_files", load_till_files(spark, data_dir)),
        ("basket_text", load_basket_lines(spark, data_dir)),
    ]
    out = None
    for layout, lines in parts:
        tagged = lines.select(F.lit(layout).alias("layout"), *lines.columns)
        out = tagged if out is None else out.unionByName(tagged)
    return out


RESOLVED_TABLES = ("order_items", "products", "category_translation", "pos_lines", "sku_catalog", "basket_text")


def resolve_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """(table_name, role, column): the header playing each role in each input table."""
    rows = []
    for name in RESOLVED_TABLES:
        roles = resolve_roles(read_table(spark, data_dir, name).columns)
        rows.extend((name, role, roles[role]) for role in ROLES)
    return spark.createDataFrame(rows, "table_name string, role string, column string")

