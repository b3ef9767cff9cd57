"""Parquet tables bucketed and sorted by key, so joins on that key do not shuffle them."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession


def write_bucketed(
    df: DataFrame, folder: str, keys: Sequence[str], num_buckets: int
) -> DataFrame:
    """Write one sorted file per bucket to a new folder and return the bucketed table as a DataFrame."""
    writer = (
        df.repartition(num_buckets, *keys)
        .write.bucketBy(num_buckets, *keys)
        .sortBy(*keys)
    )
    with _temporary_table_name(df.sparkSession) as table_name:
        writer.saveAsTable(table_name, "parquet", path=folder)
        return df.sparkSession.table(table_name)


def read_bucketed(
    spark: SparkSession, folder: str, schema: str, keys: Sequence[str], num_buckets: int
) -> DataFrame:
    """Read a table written by `write_bucketed` in any session. `keys` and `num_buckets` must match the write."""
    key_columns = ", ".join(keys)
    escaped_path = folder.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet "
            f"CLUSTERED BY ({key_columns}) SORTED BY ({key_columns}) INTO {num_buckets} BUCKETS LOCATION '{escaped_path}'"
        )
        return spark.table(table_name)


def merge_bucketed(
    tables: Sequence[DataFrame], keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate identically bucketed `tables` by their non-null `keys` without a shuffle.

    Use this instead of a plain union. On unfiltered Parquet scans, Spark 4.1 runs a columnar union that incorrectly
    reports bucketing as preserved, so the aggregation returns each key once per table. The null filter prevents that.
    """
    not_null_predicate = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    # Rename the keys to drop their table qualifiers; otherwise Spark does not detect that the bucketing matches.
    key_aliases = {key: f"_bucketed_{key}" for key in keys}
    filtered_dfs = (
        table.filter(not_null_predicate).withColumnsRenamed(key_aliases)
        for table in tables
    )
    merged_df = (
        reduce(lambda left, right: left.unionByName(right), filtered_dfs)
        .groupBy(*key_aliases.values())
        .agg(*aggregates)
    )
    return merged_df.withColumnsRenamed(
        {alias: key for key, alias in key_aliases.items()}
    )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark keeps bucketing metadata only in its catalog. Dropping an external table leaves its files and
    existing DataFrames usable.
    """
    table_name = f"tradeloom_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
