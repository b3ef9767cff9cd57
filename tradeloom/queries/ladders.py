"""Queries on unit prices and per-route price ladders."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.operators import edges, ladders
from tradeloom.queries.sql_parts import IS_COMPLETE, PRICED_TRADES
from tradeloom.schemas import ROUTE_COLUMNS
from tradeloom.sources.tables import read_table

_LADDER = "list({'unit_price': unit_price, 'quantity': quantity} ORDER BY unit_price DESC, quantity DESC) AS ladder"
_DOWN_THE_LADDER = (
    "PARTITION BY origin, destination ORDER BY unit_price DESC, quantity DESC, id"
)


def prepare_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert trades to unit-priced edges with id and category, the input to all per-product searches."""
    return edges.prepare_edges(
        read_table(spark, data_dir, "trades"), keep=["id", "product_category"]
    )


PREPARE_EDGES_SQL = f"""
SELECT origin, destination, unit_price AS price, quantity, id, product_category FROM {PRICED_TRADES}"""


def price_ladders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each country pair's unit prices and quantities into an array, sorted by descending price."""
    return ladders.price_ladders(prepare_edges(spark, data_dir))


PRICE_LADDERS_SQL = f"SELECT origin, destination, count(*) AS entries, {_LADDER} FROM {PRICED_TRADES} GROUP BY ALL"


def price_ladder_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the price ladders into pages of 100 entries to bound row size."""
    return ladders.paginate_ladders(prepare_edges(spark, data_dir), page_size=100)


PRICE_LADDER_PAGES_SQL = f"""
SELECT origin, destination, page, count(*) AS entries, {_LADDER}
FROM (SELECT *, (row_number() OVER ({_DOWN_THE_LADDER}) - 1) // 100 + 1 AS page FROM {PRICED_TRADES})
GROUP BY ALL"""


def running_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade with its position and cumulative quantity in its country pair's price ladder."""
    ranked = ladders.with_running_quantity(
        prepare_edges(spark, data_dir).drop("product_category"), ties=["id"]
    )
    return ranked.selectExpr(
        *ROUTE_COLUMNS,
        "position",
        "id",
        "price AS unit_price",
        "quantity",
        "running_quantity",
    )


RUNNING_QUANTITY_SQL = f"""
SELECT origin, destination, row_number() OVER ladder AS position, id, unit_price, quantity,
       (sum(quantity) OVER ladder)::BIGINT AS running_quantity
FROM {PRICED_TRADES} WINDOW ladder AS ({_DOWN_THE_LADDER} ROWS UNBOUNDED PRECEDING)"""


def ladder_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quantity traded at or above each price level of each site route."""
    return ladders.compute_ladder_depth(read_table(spark, data_dir, "edge_list"))


LADDER_DEPTH_SQL = f"""
SELECT *, (sum(level_quantity) OVER (route ORDER BY price DESC))::BIGINT AS depth_quantity,
       depth_quantity / sum(level_quantity) OVER route AS depth_share
FROM (SELECT origin, destination, price, count(*) AS edge_count, sum(quantity)::BIGINT AS level_quantity
      FROM edge_list WHERE {IS_COMPLETE} AND quantity > 0 GROUP BY ALL)
WINDOW route AS (PARTITION BY origin, destination)"""


def ladder_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the revenue from selling a 10,000-unit lot on each site route, filling the highest prices first."""
    return ladders.ladder_fill(read_table(spark, data_dir, "edge_list"), lot=10_000)


LADDER_FILL_SQL = f"""
SELECT origin, destination, sum(taken)::BIGINT AS filled, sum(price::DECIMAL(38,2) * taken::INT) AS revenue,
       min(price) AS last_price
FROM (SELECT *, least(quantity, 10000 - (sum(quantity) OVER ladder - quantity)) AS taken
      FROM edge_list WHERE {IS_COMPLETE} AND price > 0 AND quantity > 0
      WINDOW ladder AS (PARTITION BY origin, destination ORDER BY price DESC ROWS UNBOUNDED PRECEDING))
WHERE taken > 0 GROUP BY ALL"""


def approx_ladder_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th price percentiles for each site route."""
    return ladders.estimate_ladder_quantiles(
        read_table(spark, data_dir, "edge_list"), {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    )
