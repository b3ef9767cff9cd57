"""Queries that load or repair a saved graph and read it back."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions.prices import to_amount
from tradeloom.plans import dictionaries, graph_loads, year_slices
from tradeloom.queries.sql_parts import (
    CSV_FIELDS,
    SLICE_NAME,
    parse_integer_sql,
    parse_price_sql,
)
from tradeloom.schemas import ROUTE_COLUMNS, TRADE_EDGE_COLUMNS
from tradeloom.sources.folders import new_scratch_folder
from tradeloom.sources.saved_graph import SavedGraph
from tradeloom.sources.tables import table_path

_TRADE_COLUMNS = ", ".join(TRADE_EDGE_COLUMNS)
_HAS_ENDPOINTS = "origin IS NOT NULL AND destination IS NOT NULL"
_EDGE_ENDS = "(SELECT unnest([origin, destination]) AS code, load_no FROM priced_edges)"


def load_graph_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load category 1201 into the country graph and return the graph with new edges and countries flagged."""
    graph = _copy_graph(spark, data_dir, "countries", "graph_trades")
    previous_version = graph.version()
    source_path = table_path(data_dir, "trades")
    graph_loads.load_graph_from_table(
        spark,
        source_path,
        graph.folder,
        category="1201",
        start=date(1900, 1, 1),
        end=date(2100, 12, 31),
    )
    return graph.changes_since(previous_version).withColumnRenamed(
        "total_price", "price"
    )


LOAD_GRAPH_FROM_TABLE_SQL = f"""
WITH taken AS (
    SELECT {_TRADE_COLUMNS} FROM trades
    WHERE product_category = '1201' AND transaction_date BETWEEN '1900-01-01' AND '2100-12-31' AND {_HAS_ENDPOINTS}),
added AS (SELECT unnest([origin, destination]) FROM taken EXCEPT SELECT code FROM countries)
SELECT *, origin IN (FROM added) AS origin_new, destination IN (FROM added) AS destination_new
FROM (SELECT *, false AS appended FROM graph_trades UNION ALL SELECT *, true FROM taken)"""


def load_graph_from_edge_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load the edge files into the country graph, stopping after the first batch and then resuming."""
    graph = _copy_graph(spark, data_dir, "countries")
    previous_version = graph.version()
    lines_path = table_path(data_dir, "edge_csv")
    for stop_after in (1, None):
        graph_loads.load_graph_from_edge_csv(
            spark,
            lines_path,
            graph.folder,
            load="edge-files",
            layout="line-table",
            batches=3,
            stop_after=stop_after,
        )
    return (
        graph.changes_since(previous_version)
        .withColumnRenamed("unit_price", "price")
        .drop("appended")
    )


LOAD_GRAPH_FROM_EDGE_CSV_SQL = f"""
WITH lines AS (SELECT file_name, line_no, {CSV_FIELDS} AS f FROM edge_csv),
texts AS (
    SELECT [nullif(l.f[list_position(h.f, name)], '') FOR name IN ['origin', 'destination', 'price', 'quantity']] AS t
    FROM lines l JOIN lines h USING (file_name) WHERE h.line_no = 1 AND l.line_no <> 1 AND len(l.f) = len(h.f))
SELECT t[1] AS origin, t[2] AS destination, {parse_price_sql("t[3]")} AS price, {parse_integer_sql("t[4]")} AS quantity,
       t[1] NOT IN (SELECT code FROM countries) AS origin_new,
       t[2] NOT IN (SELECT code FROM countries) AS destination_new
FROM texts WHERE {_HAS_ENDPOINTS} AND (t[3] IS NULL OR price IS NOT NULL) AND (t[4] IS NULL OR quantity IS NOT NULL)"""


def merge_site_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge missing edge endpoints into the stored sites and flag the inserted rows."""
    graph = _copy_graph(spark, data_dir, "sites")
    previous_version = graph.vertices.version()
    graph_loads.merge_edge_vertices(
        spark, table_path(data_dir, "priced_edges"), graph.folder
    )
    return graph.vertices.read_flagged("inserted", since=previous_version)


MERGE_SITE_VERTICES_SQL = f"""
SELECT *, false AS inserted FROM sites
UNION ALL BY NAME
SELECT DISTINCT code, true AS inserted FROM {_EDGE_ENDS} ANTI JOIN sites USING (code) WHERE code IS NOT NULL"""


def append_mixed_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append price-only edges to the stored trades and read both back with a unified schema."""
    graph = _copy_graph(spark, data_dir, trades="graph_trades")
    graph_loads.append_priced_edges(
        spark, table_path(data_dir, "priced_edges"), graph.folder
    )
    return graph.edges.read().select(
        "id",
        *ROUTE_COLUMNS,
        "description",
        "total_price",
        "unit_price",
        "quantity",
        "unit",
        "transaction_date",
    )


APPEND_MIXED_EDGES_SQL = f"""
SELECT id, origin, destination, description, price AS total_price, NULL AS unit_price, quantity, unit, transaction_date
FROM graph_trades
UNION ALL BY NAME
SELECT origin, destination, price AS unit_price, quantity FROM priced_edges WHERE {_HAS_ENDPOINTS}"""


def upsert_trades_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all source trades by id and return the stored edges with the action applied to each."""
    graph = _copy_graph(spark, data_dir, trades="graph_trades")
    graph_loads.upsert_trades(spark, table_path(data_dir, "trades"), graph.folder)
    return graph.edges.read().withColumnRenamed("total_price", "price")


UPSERT_TRADES_BY_ID_SQL = f"""
WITH incoming AS (SELECT DISTINCT {_TRADE_COLUMNS} FROM trades WHERE {_HAS_ENDPOINTS})
SELECT *, if(id IN (SELECT id FROM graph_trades), 'replaced', 'inserted') AS action FROM incoming
UNION ALL
SELECT *, 'kept' FROM graph_trades ANTI JOIN incoming USING (id)"""


def compact_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicate edges and return each remaining edge with its occurrence count and id conflict flag."""
    graph = _copy_graph(spark, data_dir, trades="graph_trades")
    graph_loads.compact_edges(spark, graph.folder)
    return graph.edges.read().withColumnRenamed("total_price", "price")


COMPACT_GRAPH_EDGES_SQL = """
SELECT *, count(*) OVER (PARTITION BY id) > 1 AS conflicting
FROM (SELECT *, count(*) AS copies FROM graph_trades GROUP BY ALL)"""


def reload_graph_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill 2016 from the source and return summary statistics for each year partition of the stored edges."""
    folder = new_scratch_folder(spark, "edges-by-year")
    year_slices.save_edges_by_year(spark, table_path(data_dir, "graph_trades"), folder)
    year_slices.reload_year(spark, table_path(data_dir, "trades"), folder, year=2016)
    return (
        year_slices.read_slices(spark, folder)
        .groupBy("slice_name")
        .agg(
            F.count("*").alias("edge_count"),
            F.count_distinct("id").alias("id_count"),
            F.count_distinct(*ROUTE_COLUMNS).alias("route_count"),
            to_amount(F.sum("price")).alias("total_price"),
        )
    )


RELOAD_GRAPH_YEAR_SQL = f"""
SELECT {SLICE_NAME}, count(*) AS edge_count, count(DISTINCT id) AS id_count,
       count(DISTINCT (origin, destination)) AS route_count, sum(price) AS total_price
FROM (FROM graph_trades WHERE year(transaction_date) IS DISTINCT FROM 2016
      UNION ALL
      SELECT {_TRADE_COLUMNS} FROM trades WHERE year(transaction_date) = 2016 AND {_HAS_ENDPOINTS})
GROUP BY ALL"""


def index_and_label_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site edge with its dictionary-encoded vertex ids and the site codes decoded from them."""
    folder = new_scratch_folder(spark, "index")
    dictionaries.index_edges(spark, table_path(data_dir, "priced_edges"), folder)
    edges = dictionaries.read_indexed_edges(spark, folder)
    return edges.select(
        "edge_id", "origin_id", "destination_id", *ROUTE_COLUMNS, "price", "quantity"
    )


INDEX_AND_LABEL_VERTICES_SQL = f"""
WITH numbers AS (SELECT code, row_number() OVER (ORDER BY code) AS n FROM {_EDGE_ENDS} GROUP BY code)
SELECT edge_id, o.n AS origin_id, d.n AS destination_id, origin, destination, price, quantity
FROM priced_edges LEFT JOIN numbers o ON o.code = origin LEFT JOIN numbers d ON d.code = destination"""


def extend_vertex_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vertex dictionary from earlier loads, extend it with the latest load and flag the new entries."""
    edges_path = table_path(data_dir, "priced_edges")
    folder = new_scratch_folder(spark, "index")
    latest_load = spark.read.parquet(edges_path).agg(F.max("load_no")).first()[0] or 0
    dictionary = dictionaries.get_dictionary_table(spark, folder)
    dictionaries.extend_dictionary(spark, edges_path, folder, last_load=latest_load - 1)
    previous_version = dictionary.version()
    dictionaries.extend_dictionary(spark, edges_path, folder, first_load=latest_load)
    return dictionary.read_flagged("added", since=previous_version)


EXTEND_VERTEX_DICTIONARY_SQL = f"""
SELECT code, row_number() OVER (ORDER BY added, code) AS vertex_id, added
FROM (SELECT code, min(load_no) = (SELECT max(load_no) FROM priced_edges) AS added
      FROM {_EDGE_ENDS} WHERE code IS NOT NULL GROUP BY code)"""


def _copy_graph(
    spark: SparkSession,
    data_dir: str,
    vertices: str | None = None,
    trades: str | None = None,
) -> SavedGraph:
    """Copy the named tables into a new scratch graph so that loads never write to the data directory."""
    folder = new_scratch_folder(spark, "graph")
    graph_loads.save_graph(
        spark,
        folder,
        vertices_path=vertices and table_path(data_dir, vertices),
        trades_path=trades and table_path(data_dir, trades),
    )
    return SavedGraph(spark, folder)
