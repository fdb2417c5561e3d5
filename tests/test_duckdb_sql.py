"""Every query with DuckDB SQL matches DuckDB on the same tables, and is not empty."""

from __future__ import annotations

import os

import duckdb
import pytest

from cartlens.plans import applied, jobs, quality
from cartlens.plans.duckdb_sql import SQL_BY_QUERY
from tests.conftest import norm, rows_of

TABLES = ("order_items", "products", "category_translation", "pos_lines", "sku_catalog", "basket_text")
# Queries that may legitimately be empty on the smallest folder: no seller there
# has the 500 baskets that per-seller rules require, and cancelled invoices are
# too few to hold a pair twice.
MAY_BE_EMPTY = {"seller_pair_rules", "till_cancellation_pairs"}


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(folder, t)}.parquet'")
    return con


@pytest.fixture(scope="module")
def duck_small(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd):
    return duck(odd)


def library_query(name: str):
    """The library job of a query; queries whose input is staged first are checked elsewhere."""
    for module, attr in ((jobs, name), (applied, f"{name}_job"), (quality, f"{name}_job")):
        if hasattr(module, attr):
            return getattr(module, attr)
    return None


LIBRARY_QUERIES = sorted(n for n in SQL_BY_QUERY if library_query(n) is not None)


def _compare(spark, folder, con, name, may_be_empty=MAY_BE_EMPTY):
    df = library_query(name)(spark, folder)
    got = rows_of(df)
    rel = con.execute(SQL_BY_QUERY[name])
    cols = [c[0] for c in rel.description]
    want = sorted((norm(tuple(r)) for r in rel.fetchall()), key=repr)
    assert df.columns == cols
    assert got == want
    if name not in may_be_empty:
        assert got, f"{name} returned no rows"


@pytest.mark.parametrize("name", LIBRARY_QUERIES)
def test_matches_duckdb_sql(spark, sf001, duck_small, name):
    _compare(spark, sf001, duck_small, name)


ODD_QUERIES = [
    "load_star",
    "join_products",
    "item_prices",
    "baskets",
    "frequent_itemsets",
    "rule_table",
    "loss_leaders",
    "clean_lines",
    "coerce_measures",
    "load_with_catalog",
    "analyze_till_exports",
    "product_level_rules",
]


@pytest.mark.parametrize("name", ODD_QUERIES)
def test_matches_duckdb_sql_on_odd_rows(spark, odd, duck_odd, name):
    _compare(spark, odd, duck_odd, name)


@pytest.fixture(scope="module")
def duck_medium(sf01):
    return duck(sf01)


@pytest.mark.parametrize("name", ["seller_pair_rules", "till_cancellation_pairs", "loss_leaders", "rule_bins"])
def test_matches_duckdb_sql_on_a_larger_folder(spark, sf01, duck_medium, name):
    _compare(spark, sf01, duck_medium, name, may_be_empty=set())
