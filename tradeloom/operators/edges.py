"""Convert transactions with total prices into edges with unit prices."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.prices import unit_price
from tradeloom.operators.skew import (
    find_hot_keys_and_count,
    lookup_join,
    lookup_join_stored,
)
from tradeloom.schemas import EDGE_COLUMNS, PRICE_TYPE, ROUTE_COLUMNS

DEFAULT_UNIT = "kg"


def drop_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`, using a predicate that can be pushed down to Parquet and JDBC."""
    return df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def filter_complete_edges(edges: DataFrame) -> DataFrame:
    """Keep edges with non-null endpoints, price and quantity."""
    return drop_nulls(edges, *EDGE_COLUMNS)


def filter_by_load_range(
    edges: DataFrame, first: int | None = None, last: int | None = None
) -> DataFrame:
    """Keep edges whose `load_no` is between `first` and `last`, inclusive."""
    if first is not None:
        edges = edges.filter(F.col("load_no") >= first)
    return edges if last is None else edges.filter(F.col("load_no") <= last)


def deduplicate_trades(trades: DataFrame, *columns: str) -> DataFrame:
    """Return `id` and `columns` once per trade. Rows that share an id are duplicates, so no other column is read."""
    return trades.select("id", *columns).distinct()


def filter_transactions(
    transactions: DataFrame,
    category: str | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Filter transactions by product category and inclusive date range. Nulls never match a supplied filter."""
    if category is not None:
        # A database may ignore case and padding in a pushed-down predicate, so Spark also compares the bytes.
        # Push down a range, because with an equality the optimizer would eliminate the byte comparison.
        category_column = F.col("product_category")
        is_exact_match = category_column.between(category, category) & (
            category_column.cast("binary") == category.encode()
        )
        transactions = transactions.filter(is_exact_match)
    if start is not None:
        transactions = transactions.filter(
            f"transaction_date >= DATE'{start.isoformat()}'"
        )
    if end is not None:
        transactions = transactions.filter(
            f"transaction_date <= DATE'{end.isoformat()}'"
        )
    return transactions


def drop_zero_quantity(transactions: DataFrame) -> DataFrame:
    """Keep transactions with a non-zero quantity, including negative quantities."""
    return transactions.filter("quantity != 0")


def with_unit_price(transactions: DataFrame, price_type: str = PRICE_TYPE) -> DataFrame:
    """Add `unit_price`: the total price divided by the quantity, rounded to cents."""
    return transactions.withColumn("unit_price", unit_price(price_type=price_type))


def prepare_edges(
    transactions: DataFrame, keep: Sequence[str] = (), price_type: str = PRICE_TYPE
) -> DataFrame:
    """Build one edge per transaction that has both endpoints, a price and a non-zero quantity.

    `keep` lists extra columns to pass through; the original price is available as `total_price`.
    A unit price that overflows `price_type` becomes null.
    """
    priced = with_unit_price(
        drop_zero_quantity(filter_complete_edges(transactions)), price_type
    )
    return priced.withColumnRenamed("price", "total_price").selectExpr(
        *ROUTE_COLUMNS, "unit_price AS price", "quantity", *keep
    )


def transactions_to_graph_edges(
    transactions: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert transactions to the stored graph schema, defaulting to kilograms if there is no `unit` column."""
    columns = transactions.columns
    return transactions.select(
        *keep,
        F.col("id" if "id" in columns else "tid").alias("id"),
        *ROUTE_COLUMNS,
        "description",
        F.col("price").alias("total_price"),
        "quantity",
        F.col("unit") if "unit" in columns else F.lit(DEFAULT_UNIT).alias("unit"),
        "transaction_date",
    )


def priced_edges_to_graph_edges(edges: DataFrame) -> DataFrame:
    """Convert unit-priced edges to the stored graph schema, which has separate total and unit price columns."""
    return edges.selectExpr(*ROUTE_COLUMNS, "price AS unit_price", "quantity")


def build_shipment_transactions(
    line_items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    suppliers: DataFrame,
    nations: DataFrame,
) -> DataFrame:
    """Convert each line item to a transaction for `product_id` from the supplier's nation to the customer's.

    The total is rounded to cents and the quantity is truncated to an integer. Line items with an unmatched
    join key or a null, non-finite or overflowing number are dropped.
    """
    valid_lines = drop_nulls(
        line_items.selectExpr(
            "l_orderkey AS order_key",
            "l_suppkey AS supplier_key",
            "l_partkey AS product_id",
            f"try_cast(l_extendedprice AS {PRICE_TYPE}) AS price",
            "try_cast(l_quantity AS bigint) AS quantity",
        ),
        "product_id",
        "price",
        "quantity",
    )
    buyers = lookup_join_stored(
        orders.selectExpr("o_orderkey AS order_key", "o_custkey AS customer_key"),
        customers.selectExpr(
            "c_custkey AS customer_key", "c_nationkey AS destination_key"
        ),
        ["customer_key"],
    )
    sellers = suppliers.selectExpr(
        "s_suppkey AS supplier_key", "s_nationkey AS origin_key"
    )
    lines_with_sellers = lookup_join_stored(valid_lines, sellers, ["supplier_key"])
    hot_keys, line_count = find_hot_keys_and_count(valid_lines, ["order_key"])
    joined = lookup_join(
        lines_with_sellers, buyers, ["order_key"], heavy=hot_keys, row_count=line_count
    )
    for endpoint in ROUTE_COLUMNS:
        joined = joined.join(
            nations.selectExpr(
                f"n_nationkey AS {endpoint}_key", f"n_name AS {endpoint}"
            ),
            f"{endpoint}_key",
        )
    return joined.select("product_id", *EDGE_COLUMNS)
