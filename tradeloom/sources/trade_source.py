"""Parquet and JDBC readers for the transactions table."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tradeloom.operators.edges import filter_transactions
from tradeloom.operators.lineage import written
from tradeloom.schemas import PRICE_TYPE, TRADE_EDGE_COLUMNS

_NON_STRING_SCHEMA = f"price {PRICE_TYPE}, quantity bigint, transaction_date date"


@dataclass(frozen=True)
class JdbcSource:
    """A JDBC source table. `options` are passed to Spark's JDBC reader; they and the URL are never printed or saved."""

    url: str = field(repr=False)
    table: str = "transactions"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8


Source = str | JdbcSource


def read_trades(
    spark: SparkSession,
    source: Source,
    category: str | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Read trades from `source`, pushing the optional category and date filters down to the scan or database."""
    if isinstance(source, JdbcSource):
        trades = read_transactions_jdbc(
            spark, source, _build_pushdown_predicate(category, start, end)
        )
    else:
        trades = spark.read.parquet(source)
    return filter_transactions(trades, category, start, end)


def materialize_if_jdbc(trades: DataFrame, source: Source) -> DataFrame:
    """Materialize JDBC trades for safe reuse. Unlike file reads, repeated database reads can return different rows."""
    return written(trades) if isinstance(source, JdbcSource) else trades


def read_transactions_jdbc(
    spark: SparkSession, source: JdbcSource, bounds_predicate: str = "1 = 1"
) -> DataFrame:
    """Read the table over parallel connections, partitioned into date ranges with roughly equal row counts.

    Equal-width ranges would be skewed, because a few placeholder dates stretch them over centuries.
    `bounds_predicate` selects the rows used to compute the partition bounds; the partitions still cover all rows.
    """
    properties = {"fetchsize": "10000", **source.options}
    count_query = f"SELECT transaction_date, COUNT(*) AS trades FROM {source.table} WHERE {bounds_predicate}"
    daily_counts_subquery = f"({count_query} GROUP BY transaction_date) daily"
    percentiles = ", ".join(
        f"{i / source.connections}D" for i in range(1, source.connections + 1)
    )
    percentile_days = (
        spark.read.jdbc(source.url, daily_counts_subquery, properties=properties)
        .selectExpr(
            f"percentile(unix_date(transaction_date), array({percentiles}), bigint(trades))"
        )
        .first()[0]
    )
    bounds = sorted(
        {
            date(1970, 1, 1) + timedelta(days=int(day))
            for day in (percentile_days or [])[:-1]
        }
    )
    # Convert types in the reader, because a cast would prevent predicate pushdown.
    read_properties = {"customSchema": _NON_STRING_SCHEMA, **properties}
    trades = spark.read.jdbc(
        source.url,
        source.table,
        predicates=_build_partition_predicates(bounds),
        properties=read_properties,
    )
    return trades.select(*TRADE_EDGE_COLUMNS, "product_category")


def _build_pushdown_predicate(
    category: str | None, start: date | None, end: date | None
) -> str:
    """Build a portable SQL predicate. Escaping varies by dialect, so Spark filters categories with special characters."""
    conditions = ["1 = 1"]
    if category is not None and re.fullmatch(r"[\w .-]*", category, re.ASCII):
        conditions.append(f"product_category = '{category}'")
    conditions += [
        f"transaction_date {op} '{day.isoformat()}'"
        for op, day in ((">=", start), ("<=", end))
        if day
    ]
    return " AND ".join(conditions)


def _build_partition_predicates(bounds: list[date]) -> list[str]:
    """Build JDBC partition predicates such that every row matches exactly one."""
    lower_conditions = [
        "transaction_date IS NOT NULL",
        *(f"transaction_date > '{day}'" for day in bounds),
    ]
    upper_conditions = [*(f" AND transaction_date <= '{day}'" for day in bounds), ""]
    return [
        "transaction_date IS NULL",
        *(lower + upper for lower, upper in zip(lower_conditions, upper_conditions)),
    ]
