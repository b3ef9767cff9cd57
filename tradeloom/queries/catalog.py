"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tradeloom.queries import (
    dense_graph,
    files,
    ladders,
    network,
    predictions,
    product_loops,
    quality,
    site_loops,
    stored_graph,
    streams,
    trade_flows,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    files,
    stored_graph,
    quality,
    ladders,
    trade_flows,
    network,
    site_loops,
    product_loops,
    dense_graph,
    streams,
    predictions,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def run_query(
    spark: SparkSession, name: str, data_dir: str, *, output_dir: str | None = None
) -> None:
    """Run a built-in query and either write its result to a new Parquet directory or show the first rows."""
    if name not in QUERIES:
        raise ValueError(
            f"There is no query {name!r}. Choose one of: {', '.join(QUERIES)}."
        )
    result = QUERIES[name](spark, data_dir)
    if output_dir:
        result.write.parquet(output_dir)
    else:
        result.show(truncate=100)
