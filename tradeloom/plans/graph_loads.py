"""Jobs that load trades and edges into a saved graph and maintain its tables."""

from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tradeloom.operators.edges import (
    drop_nulls,
    priced_edges_to_graph_edges,
    transactions_to_graph_edges,
)
from tradeloom.operators.graph import append_edges, distinct_vertices
from tradeloom.operators.lineage import written
from tradeloom.operators.quality import (
    deduplicate_edges,
    resolve_countries,
    count_unresolved_spellings,
)
from tradeloom.operators.skew import lookup_join
from tradeloom.operators.validation import (
    accepted,
    check_edge_lines,
    check_trades,
    rejected,
    rejected_lines,
)
from tradeloom.schemas import ROUTE_COLUMNS
from tradeloom.sources.csv_files import Layout, read_lines
from tradeloom.sources.saved_graph import SavedGraph
from tradeloom.sources.trade_source import Source, materialize_if_jdbc, read_trades


def save_graph(
    spark: SparkSession,
    graph_dir: str,
    *,
    vertices_path: str | None = None,
    trades_path: str | None = None,
) -> None:
    """Initialize a saved graph from a vertex table, a trade table, or both, without validation."""
    graph = SavedGraph(spark, graph_dir)
    if vertices_path:
        graph.vertices.replace(spark.read.parquet(vertices_path))
    if trades_path:
        graph.edges.replace(
            transactions_to_graph_edges(spark.read.parquet(trades_path))
        )


def load_graph_from_table(
    spark: SparkSession,
    source: Source,
    graph_dir: str,
    *,
    category: str | None = None,
    start: date | None = None,
    end: date | None = None,
    load: str | None = None,
) -> None:
    """Append one edge per trade in a category and date range, and add new countries as vertices.

    A rerun duplicates the edges unless both runs use the same `load` name.
    """
    graph = SavedGraph(spark, graph_dir)
    validated_df = check_trades(
        materialize_if_jdbc(read_trades(spark, source, category, start, end), source)
    )
    graph.quarantine("trades").append(rejected(validated_df), load)
    graph.add_edges(transactions_to_graph_edges(accepted(validated_df)), load)


def load_graph_from_edge_csv(
    spark: SparkSession,
    input_path: str,
    graph_dir: str,
    *,
    load: str,
    layout: Layout = "csv",
    batches: int = 8,
    stop_after: int | None = None,
) -> None:
    """Bulk-load edge files, parsing each with its own header, and commit them in batches.

    A rerun with the same `load` name writes only uncommitted batches. `stop_after` limits the number
    of batches written in this run.
    """
    graph = SavedGraph(spark, graph_dir)
    labels = [f"{load}-batch-{batch + 1}-of-{batches}" for batch in range(batches)]
    committed_labels = {
        label for label in graph.edges.labels() if label.startswith(f"{load}-batch-")
    }
    if not committed_labels.issubset(labels):
        raise ValueError(
            f"The load {load!r} was started with another number of batches."
        )
    pending_batches = [
        (batch, label)
        for batch, label in enumerate(labels)
        if label not in committed_labels
    ]
    if not pending_batches:
        return

    # Assign batches by line number and content, not by file path, so the input can be moved before a restart.
    lines = read_lines(spark, input_path, layout).withColumn(
        "batch", F.pmod(F.hash("line_no", "line"), F.lit(batches))
    )
    batches_to_write = dict(pending_batches[:stop_after])
    validated_df = written(
        check_edge_lines(lines).filter(F.col("batch").isin(list(batches_to_write))),
        partition_by=["batch"],
    )
    graph.merge_vertices(distinct_vertices(accepted(validated_df)))
    for batch, label in batches_to_write.items():
        batch_df = validated_df.filter(F.col("batch") == batch).drop("batch")
        graph.quarantine("lines").append(rejected_lines(batch_df), label)
        graph.edges.append(priced_edges_to_graph_edges(accepted(batch_df)), label)


def merge_edge_vertices(spark: SparkSession, edges_path: str, graph_dir: str) -> None:
    """Insert the vertices that an edge table references but that are missing from the saved graph."""
    SavedGraph(spark, graph_dir).merge_vertices(
        distinct_vertices(spark.read.parquet(edges_path))
    )


def append_priced_edges(
    spark: SparkSession, edges_path: str, graph_dir: str, *, load: str | None = None
) -> None:
    """Append a table's unit-priced edges with non-null endpoints, regardless of the stored edge schema."""
    SavedGraph(spark, graph_dir).add_edges(
        priced_edges_to_graph_edges(
            drop_nulls(spark.read.parquet(edges_path), *ROUTE_COLUMNS)
        ),
        load,
    )


def upsert_trades(spark: SparkSession, source: Source, graph_dir: str) -> None:
    """Upsert source trades by ID, replacing all stored edges with a matching ID and inserting new trades.

    Each edge's `action` records the outcome of the latest upsert: 'replaced', 'inserted' or 'kept'.
    Rejected trades whose ID is already quarantined are skipped, so a rerun adds no rows.
    """
    graph = SavedGraph(spark, graph_dir)
    validated_df = check_trades(materialize_if_jdbc(read_trades(spark, source), source))
    quarantine = graph.quarantine("trades")
    quarantined_ids = (
        quarantine.read().select("id").distinct() if quarantine.version() else None
    )
    quarantine.append(
        rejected(validated_df)
        if quarantined_ids is None
        else lookup_join(rejected(validated_df), quarantined_ids, ["id"], "left_anti")
    )
    source_edges = transactions_to_graph_edges(accepted(validated_df))
    graph.merge_vertices(distinct_vertices(source_edges))

    existing_edges = (
        append_edges(source_edges.limit(0), graph.edges.read())
        if graph.edges.version()
        else source_edges.limit(0)
    )
    existing_ids = (
        existing_edges.select("id").distinct().withColumn("action", F.lit("replaced"))
    )
    upserted_edges = (
        source_edges.dropDuplicates(["id"])
        .join(existing_ids, "id", "left")
        .fillna("inserted", ["action"])
    )
    unchanged_edges = lookup_join(
        existing_edges, source_edges.select("id").distinct(), ["id"], "left_anti"
    ).withColumn("action", F.lit("kept"))
    graph.edges.replace(append_edges(unchanged_edges, upserted_edges))


def compact_edges(spark: SparkSession, graph_dir: str) -> None:
    """Remove exact duplicates from the saved edges, counting `copies` and flagging `conflicting` IDs."""
    edges = SavedGraph(spark, graph_dir).edges
    edges.replace(deduplicate_edges(edges.read()))


def unify_country_keys(
    spark: SparkSession, source: Source, countries_path: str, output_dir: str
) -> None:
    """Write distinct trades with normalized country codes to `trades`, and unresolved spellings to `unresolved`."""
    normalized_trades = resolve_countries(
        read_trades(spark, source).distinct(), spark.read.parquet(countries_path)
    )
    normalized_trades.write.parquet(f"{output_dir}/trades", "overwrite")
    saved_trades = spark.read.schema(normalized_trades.schema).parquet(
        f"{output_dir}/trades"
    )
    count_unresolved_spellings(saved_trades).write.parquet(
        f"{output_dir}/unresolved", "overwrite"
    )
