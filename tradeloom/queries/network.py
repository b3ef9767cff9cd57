"""Queries on trade network topology: endpoints, degrees, components, distances and centrality."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.operators import centrality, components, graph, propagation
from tradeloom.operators.edges import filter_complete_edges
from tradeloom.queries.sql_parts import IS_COMPLETE
from tradeloom.sources.tables import read_table


def match_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges whose endpoints both exist in the sites table."""
    return graph.match_endpoints(
        _read_edges(spark, data_dir), read_table(spark, data_dir, "sites")
    )


MATCH_ENDPOINTS_SQL = """
SELECT edge_id, origin, destination, price, quantity
FROM priced_edges WHERE origin IN (SELECT code FROM sites) AND destination IN (SELECT code FROM sites)"""


def edge_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each edge with the name and country of both sites, defaulting to 'unknown' for unmatched sites."""
    return graph.build_triplets(
        _read_edges(spark, data_dir),
        read_table(spark, data_dir, "sites"),
        default="unknown",
    )


EDGE_TRIPLETS_SQL = """
SELECT edge_id, origin, destination, price, quantity,
       if(o.code IS NULL, 'unknown', o.name) AS origin_name,
       if(o.code IS NULL, 'unknown', o.country) AS origin_country,
       if(d.code IS NULL, 'unknown', d.name) AS destination_name,
       if(d.code IS NULL, 'unknown', d.country) AS destination_country
FROM priced_edges LEFT JOIN sites o ON o.code = origin LEFT JOIN sites d ON d.code = destination"""


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute in-degree, out-degree and distinct buyer and seller counts for each site in the dense edge list."""
    return graph.vertex_degrees(read_table(spark, data_dir, "edge_list"))


VERTEX_DEGREES_SQL = """
SELECT code, count(*) FILTER (origin = code) AS out_edges, count(*) FILTER (destination = code) AS in_edges,
       count(DISTINCT nullif(destination, code)) AS buyers, count(DISTINCT nullif(origin, code)) AS sellers
FROM (SELECT *, unnest(list_distinct([origin, destination])) AS code FROM edge_list) GROUP BY code"""


def connected_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the site graph, which can be searched independently."""
    return components.find_connected_components(_read_edges(spark, data_dir))


def trading_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components of the site graph. Every loop lies within a single component."""
    return components.find_strongly_connected_components(
        filter_complete_edges(_read_edges(spark, data_dir)).filter("price > 0")
    )


def trade_blocs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of sites that trade mostly with each other, using ten label propagation iterations."""
    return components.detect_communities(_read_edges(spark, data_dir), steps=10)


def trade_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sites by PageRank, weighted by traded value."""
    return centrality.compute_page_rank(
        _read_edges(spark, data_dir), steps=20, damping=0.85
    )


def transit_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's betweenness centrality per product to identify likely intermediaries."""
    scores = centrality.compute_betweenness(
        read_table(spark, data_dir, "trades"), by="product_category"
    )
    return scores.withColumnRenamed("code", "country")


def cheapest_routes_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum total unit price and minimum hop count from the busiest exporter to each reachable site."""
    edges = _read_edges(spark, data_dir).filter("price > 0 AND origin != destination")
    return propagation.find_cheapest_routes(
        edges, propagation.find_busiest_origin(edges)
    )


def longest_resale_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the longest resale chain with strictly increasing prices starting at each site."""
    return propagation.find_longest_chains(
        filter_complete_edges(_read_edges(spark, data_dir))
    )


LONGEST_RESALE_CHAINS_SQL = f"""
WITH RECURSIVE edges AS MATERIALIZED (FROM priced_edges WHERE {IS_COMPLETE} AND price > 0 AND origin <> destination),
chains AS (
    SELECT origin AS code, destination AS tip, price AS last_price, 1 AS hops FROM edges
    UNION
    SELECT code, destination, price, hops + 1 FROM chains JOIN edges ON origin = tip AND price > last_price)
SELECT code, max(hops) AS max_hops, max(last_price) AS top_price FROM chains GROUP BY code"""


def approx_site_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of other sites reachable from each site within four hops."""
    return propagation.estimate_reach(_read_edges(spark, data_dir), hops=4)


def _read_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "priced_edges").drop("load_no")
