"""Command line: run an analysis on a data folder and write its tables.

    python -m cartlens INPUT OUTPUT [--csv] [--format parquet|csv|json]
        [--min-support 0.003] [--min-confidence 0.30] [--min-lift 1.20]
        [--low-price-percentile 25] [--graph-limit 20] [--max-len 3] [--strict]

INPUT is a folder of `<name>.parquet` tables in one of the four layouts, or
with --csv a folder of CSV exports. OUTPUT receives one dataset per table:
itemsets, rules, loss_leaders, summary and recommendations. Submit it with
spark-submit on a cluster; run locally it uses all cores.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from cartlens.params import AnalysisParams
from cartlens.plans.jobs import analyze
from cartlens.sources.csv_folder import load_csv_folder
from cartlens.sources.folder import load_folder


def _csv_column(df, name: str):
    """Maps and structs become JSON text in CSV output."""
    from pyspark.sql import functions as F
    from pyspark.sql.types import MapType, StructType

    if isinstance(df.schema[name].dataType, (MapType, StructType)):
        return F.to_json(name).alias(name)
    return F.col(name)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cartlens", description="Market-basket analysis of a data folder.")
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--csv", action="store_true", help="read a folder of CSV exports")
    parser.add_argument("--format", choices=("parquet", "csv", "json"), default="parquet")
    parser.add_argument("--min-support", type=float, default=0.003)
    parser.add_argument("--min-confidence", type=float, default=0.30)
    parser.add_argument("--min-lift", type=float, default=1.20)
    parser.add_argument("--low-price-percentile", type=float, default=25.0)
    parser.add_argument("--graph-limit", type=int, default=20)
    parser.add_argument("--max-len", type=int, default=3)
    parser.add_argument("--strict", action="store_true", help="fail when a stage finds nothing")
    args = parser.parse_args(argv)

    params = AnalysisParams(
        min_support=args.min_support,
        min_confidence=args.min_confidence,
        min_lift=args.min_lift,
        low_price_percentile=args.low_price_percentile,
        graph_limit=args.graph_limit,
        max_len=args.max_len,
    ).validate()
    spark = SparkSession.builder.appName("cartlens").getOrCreate()
    lines = load_csv_folder(spark, args.input) if args.csv else load_folder(spark, args.input)
    run = analyze(lines, params, strict=args.strict)
    tables = {
        "itemsets": run.itemset_table,
        "rules": run.rule_table,
        "loss_leaders": run.loss_leaders,
        "summary": run.run_summary,
        "recommendations": run.recommendations,
    }
    for name, df in tables.items():
        writer = df.write.mode("error")
        target = f"{args.output.rstrip('/')}/{name}"
        if args.format == "csv":
            if "position" in df.columns:
                df = df.orderBy("position")
            df.select(*[_csv_column(df, c) for c in df.columns]).write.mode("error").option("header", True).option("escape", '"').csv(target)
        elif args.format == "json":
            writer.option("ignoreNullFields", False).json(target)
        else:
            writer.parquet(target)
        print(f"{name}: written to {target}")


if __name__ == "__main__":
    main()
