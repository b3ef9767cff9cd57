"""Jobs for tables partitioned by calendar year into slices such as `slice_name=2016` or `slice_name=undated`."""

import itertools
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions.trades import UNDATED, slice_name
from tradeloom.operators.edges import drop_nulls
from tradeloom.schemas import ROUTE_COLUMNS, TRADE_EDGE_COLUMNS, TRADE_EDGE_SCHEMA
from tradeloom.sources.folders import exists
from tradeloom.sources.saved_table import SavedTable, empty_dataframe
from tradeloom.sources.trade_source import Source, materialize_if_jdbc, read_trades


def read_slices(
    spark: SparkSession, table_dir: str, schema: str = TRADE_EDGE_SCHEMA
) -> DataFrame:
    """Read trades from a year-partitioned table, with `slice_name` as a string column."""
    full_schema = f"{schema}, slice_name string"
    return (
        spark.read.schema(full_schema).parquet(table_dir)
        if exists(spark, table_dir)
        else empty_dataframe(spark, full_schema)
    )


def extract_in_slices(
    spark: SparkSession,
    source: Source,
    output_dir: str,
    *,
    slices_per_pass: int = 8,
    stop_after: int | None = None,
) -> None:
    """Copy the source to `trades` in batches of year partitions, recording each validated partition in `finished`.

    A restart writes only incomplete partitions. `stop_after` limits the number of batches written in
    this run. The job fails if a partition's row count does not match the source.
    """
    trades = read_trades(spark, source)
    expected_counts = dict(trades.groupBy(slice_name()).count().collect())
    progress_table = SavedTable(
        spark, f"{output_dir}/finished", "slice_name string, count bigint"
    )
    completed_counts = dict(progress_table.read().collect())
    _validate_row_counts(completed_counts, expected_counts, completed_counts)

    batches = itertools.batched(
        sorted(expected_counts.keys() - completed_counts.keys()), slices_per_pass
    )
    for partition_names in itertools.islice(batches, stop_after):
        writer = (
            _filter_to_slices(trades, partition_names)
            .withColumn("slice_name", slice_name())
            .write.partitionBy("slice_name")
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            f"{output_dir}/trades", "overwrite"
        )
        copied_trades = read_slices(spark, f"{output_dir}/trades").filter(
            F.col("slice_name").isin(*partition_names)
        )
        counts_df = copied_trades.groupBy("slice_name").count()
        _validate_row_counts(
            dict(counts_df.collect()), expected_counts, partition_names
        )
        progress_table.append(counts_df)


def save_edges_by_year(spark: SparkSession, trades_path: str, table_dir: str) -> None:
    """Create a year-partitioned edge table from a trade table."""
    edges = spark.read.parquet(trades_path).select(*TRADE_EDGE_COLUMNS, slice_name())
    edges.write.partitionBy("slice_name").parquet(table_dir)


def reload_year(
    spark: SparkSession, source: Source, table_dir: str, *, year: int
) -> None:
    """Overwrite one year partition of an edge table with source trades. No other year is read or rewritten.

    The overwrite is not atomic, so rerun the job if it is interrupted.
    """
    trades = read_trades(spark, source, start=date(year, 1, 1), end=date(year, 12, 31))
    incoming_trades = materialize_if_jdbc(drop_nulls(trades, *ROUTE_COLUMNS), source)
    incoming_trades.select(*TRADE_EDGE_COLUMNS).write.parquet(
        f"{table_dir}/slice_name={year}", "overwrite"
    )


def _filter_to_slices(trades: DataFrame, partition_names: Collection[str]) -> DataFrame:
    """Filter on date ranges rather than a derived year, allowing predicate pushdown to the scan or database."""
    predicates = (
        (
            "transaction_date IS NULL"
            if name == UNDATED
            else f"transaction_date BETWEEN make_date({name}, 1, 1) AND make_date({name}, 12, 31)"
        )
        for name in partition_names
    )
    return trades.filter(" OR ".join(predicates))


def _validate_row_counts(
    actual_counts: dict[str, int],
    expected_counts: dict[str, int],
    partition_names: Collection[str],
) -> None:
    for name in partition_names:
        actual = actual_counts.get(name, 0)
        expected = expected_counts.get(name, 0)
        if actual != expected:
            raise RuntimeError(
                f"Slice {name} holds {actual} rows, but the source has {expected}."
            )
