"""Writing result tables: CSV folders with a header, and JSON record datasets.

Writes are distributed: a table sorted by position is written by its range
partitions in order, so part files read in name order give position order,
and no step funnels the rows through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class EmptyExportError(ValueError):
    """Raised when asked to export a table that has no rows."""


def export_csv(table: DataFrame, path: str, what: str) -> DataFrame:
    """Write `table` in position order as a CSV folder with a header; refuse an empty table.

    Returns the rows read back from the written folder.
    """
    if table.isEmpty():
        raise EmptyExportError(f"there are no {what} to export")
    table.orderBy("position").write.mode("error").option("header", True).option("escape", '"').csv(path)
    return read_csv_back(table, path)


def read_csv_back(table: DataFrame, path: str) -> DataFrame:
    spark = table.sparkSession
    return spark.read.schema(table.schema).option("header", True).option("escape", '"').csv(path).orderBy("position")


def export_json(tables: dict[str, DataFrame], path: str) -> DataFrame:
    """Write each table as a JSON record dataset under `path/<name>`; empty ones too.

    Returns (dataset, records) counted from what was written.
    """
    spark = next(iter(tables.values())).sparkSession
    counts = []
    for name, df in tables.items():
        target = f"{path}/{name}"
        df.write.mode("error").option("ignoreNullFields", False).json(target)
        written = spark.read.schema(df.schema).json(target)
        counts.append(written.agg(F.count(F.lit(1)).alias("records")).select(F.lit(name).alias("dataset"), "records"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
