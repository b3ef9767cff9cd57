"""Queries on rising-price loops between countries, mostly computed per product."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.functions.loops import (
    first_edge_field,
    concat_edge_field,
    last_edge_field,
)
from tradeloom.models.suspicious_loops import score_loops
from tradeloom.operators import circularity
from tradeloom.operators.edges import (
    prepare_edges,
    drop_nulls,
    build_shipment_transactions,
)
from tradeloom.operators.lineage import checkpoint
from tradeloom.operators.loop_analysis import (
    count_flagged_loops,
    format_loops,
    compute_loop_exposure,
    find_recurring_circuits,
)
from tradeloom.operators.loop_search import find_loops, non_decreasing
from tradeloom.operators.loop_walks import estimate_all_loops
from tradeloom.operators.quality import find_duplicate_trades, flag_trades
from tradeloom.operators.sampling import DEFAULT_SEED
from tradeloom.operators.trade_statistics import find_price_outliers
from tradeloom.plans import loop_reports
from tradeloom.queries.quality import DOUBLE_ENTERED_TRADES_SQL
from tradeloom.queries.sql_parts import (
    PRICED_TRADES,
    TRANSACTION_LINES,
    UNIT_PRICE,
    WIDE_UNIT_PRICE,
    build_loops_cte,
)
from tradeloom.queries.trade_flows import PRICE_OUTLIERS_SQL
from tradeloom.schemas import WIDE_PRICE_TYPE
from tradeloom.sources.folders import new_scratch_folder
from tradeloom.sources.tables import read_table, table_path

_BY_CATEGORY = ["product_category"]

_CATEGORY_EDGES = f"""
    product_category AS graph, id, origin, destination, unit_price AS price, quantity, transaction_date,
    price AS total_price
    FROM {PRICED_TRADES} WHERE product_category IS NOT NULL"""
_DISTINCT_TRADE_LOOPS = build_loops_cte(f"SELECT DISTINCT {_CATEGORY_EDGES}")


def category_loop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a report of all loops in each product category's country graph."""
    return loop_reports.category_loop_report(
        spark, table_path(data_dir, "trades"), new_scratch_folder(spark, "report")
    )


CATEGORY_LOOP_REPORT_SQL = f"""{build_loops_cte(f"SELECT {_CATEGORY_EDGES}")}
SELECT graph AS product_category, root, hops, line FROM loops"""


def csv_to_loop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from raw transaction lines to a loop report, sampling about 300 edges."""
    lines_path = table_path(data_dir, "trade_csv")
    return loop_reports.csv_to_loop_report(
        spark, lines_path, new_scratch_folder(spark, "report"), layout="line-table"
    )


_SAMPLED_LINE_EDGES = f"""
    SELECT 0 AS graph, tid AS id, origin, destination, {UNIT_PRICE} AS price, quantity
    FROM {TRANSACTION_LINES} WHERE fault IS NULL AND quantity <> 0
    QUALIFY ('0x' || md5('9:' || tid)[:12])::BIGINT / 16 ** 12 < 300 / count(*) OVER ()"""

CSV_TO_LOOP_REPORT_SQL = (
    f"{build_loops_cte(_SAMPLED_LINE_EDGES)} SELECT root, hops, line FROM loops"
)


def time_ordered_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chronologically feasible loops: those with a single product and non-decreasing transaction dates."""
    edges = drop_nulls(
        _read_distinct_edges(spark, data_dir, "transaction_date"), "transaction_date"
    )
    loops = find_loops(
        edges,
        by=_BY_CATEGORY,
        carry=["id", "transaction_date"],
        rule=non_decreasing("transaction_date"),
    )
    date_columns = first_edge_field("transaction_date").alias(
        "first_date"
    ), last_edge_field("transaction_date").alias("last_date")
    return loops.select(
        concat_edge_field("id").alias("trade_ids"),
        *_BY_CATEGORY,
        "root",
        "hops",
        *date_columns,
    )


TIME_ORDERED_LOOPS_SQL = f"""{_DISTINCT_TRADE_LOOPS}
SELECT edge_ids AS trade_ids, graph AS product_category, root, hops, dates[1] AS first_date, dates[-1] AS last_date
FROM (SELECT *, [s.transaction_date FOR s IN steps] AS dates FROM loops)
WHERE list_count(dates) = hops AND dates = list_sort(dates)"""


def country_loop_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each country's export trade is part of a loop."""
    edges = _read_distinct_edges(spark, data_dir, "total_price")
    return compute_loop_exposure(
        find_loops(edges, by=_BY_CATEGORY, carry=["id", "total_price"]), edges
    )


COUNTRY_LOOP_EXPOSURE_SQL = f"""{_DISTINCT_TRADE_LOOPS},
visits AS (SELECT origin, count(*) AS visits FROM (SELECT unnest(origins) AS origin FROM loops) GROUP BY origin),
marked AS (SELECT *, id IN (SELECT unnest(steps).id FROM loops) AS on_loop FROM edges)
SELECT origin AS country, count(*) AS export_edges, count(*) FILTER (on_loop) AS loop_edges,
       sum(if(on_loop, total_price, 0)) AS loop_value, coalesce(min(visits), 0) AS loop_count
FROM marked LEFT JOIN visits USING (origin) GROUP BY origin"""


def recurring_loop_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the country circuits that have loops in at least two product categories."""
    return find_recurring_circuits(
        find_loops(_read_distinct_edges(spark, data_dir), by=_BY_CATEGORY),
        min_categories=2,
    )


RECURRING_LOOP_ROUTES_SQL = f"""{_DISTINCT_TRADE_LOOPS}
SELECT array_to_string(origins[start:] || origins[:start - 1], '>') AS circuit, hops,
       count(*) AS loop_count, count(DISTINCT graph) AS category_count
FROM (SELECT *, list_position(origins, list_min(origins)) AS start FROM loops)
GROUP BY ALL HAVING category_count >= 2"""


def loops_from_faulty_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each product's loops that contain a price outlier, a duplicate trade, or neither."""
    trades = read_table(spark, data_dir, "trades")
    trades_by_flag = {
        "mispriced": find_price_outliers(trades, factor=5),
        "double_entered": find_duplicate_trades(trades).filter("id != first_id"),
    }
    edges = checkpoint(
        flag_trades(_read_distinct_edges(spark, data_dir), trades_by_flag)
    )
    return count_flagged_loops(
        find_loops(edges, by=_BY_CATEGORY, carry=list(trades_by_flag)),
        _BY_CATEGORY,
        list(trades_by_flag),
    )


LOOPS_FROM_FAULTY_TRADES_SQL = f"""{_DISTINCT_TRADE_LOOPS},
flagged AS (
    SELECT graph, edge_ids, bool_or(id IN (SELECT id FROM ({PRICE_OUTLIERS_SQL}))) AS mispriced,
           bool_or(id IN (SELECT id FROM ({DOUBLE_ENTERED_TRADES_SQL}) WHERE id <> first_id)) AS double_entered
    FROM (SELECT graph, edge_ids, unnest(steps).id AS id FROM loops) GROUP BY ALL)
SELECT graph AS product_category, count(*) AS loop_count, count(*) FILTER (mispriced) AS mispriced_loops,
       count(*) FILTER (double_entered) AS double_entered_loops,
       count(*) FILTER (NOT mispriced AND NOT double_entered) AS sound_loops
FROM flagged GROUP BY ALL"""


def shipment_loops_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's loops between nations, using trades derived from order data."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("lineitem", "orders", "customer", "supplier", "nation")
    )
    edges = checkpoint(
        prepare_edges(build_shipment_transactions(*tables), keep=["product_id"])
    )
    return format_loops(
        find_loops(edges, by=["product_id"], carry=["quantity"]), ["product_id"]
    )


_SHIPMENT_EDGES = f"""
    SELECT graph, 0 AS id, origin, destination, {UNIT_PRICE} AS price, quantity
    FROM (SELECT l_partkey AS graph, seller.n_name AS origin, buyer.n_name AS destination,
                 TRY_CAST(l_extendedprice AS DECIMAL(18,2)) AS price, TRY_CAST(trunc(l_quantity) AS BIGINT) AS quantity
          FROM lineitem JOIN orders ON o_orderkey = l_orderkey JOIN customer ON c_custkey = o_custkey
          JOIN supplier ON s_suppkey = l_suppkey
          JOIN nation seller ON seller.n_nationkey = s_nationkey JOIN nation buyer ON buyer.n_nationkey = c_nationkey)
    WHERE quantity <> 0"""

SHIPMENT_LOOPS_BY_PRODUCT_SQL = f"{build_loops_cte(_SHIPMENT_EDGES)} SELECT graph AS product_id, root, hops, line FROM loops"


def estimate_country_loop_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of loops of any length starting in each country in the combined graph of all products."""
    return estimate_all_loops(
        prepare_edges(read_table(spark, data_dir, "trades")), DEFAULT_SEED
    )


def whole_graph_loop_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report one shortest loop and its trades per starting route in the combined graph of all products."""
    return loop_reports.loop_evidence_report(
        spark, table_path(data_dir, "trades"), new_scratch_folder(spark, "report")
    )


def net_circular_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's trade per route after netting out circular flows."""
    return circularity.net_circular_trade(read_table(spark, data_dir, "trades"))


def loop_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a permutation test for excess loops per product, using 19 price permutations over the same routes."""
    trades = read_table(spark, data_dir, "trades")
    edges = prepare_edges(
        trades, keep=["id", *_BY_CATEGORY], price_type=WIDE_PRICE_TYPE
    ).distinct()
    return circularity.compute_loop_significance(edges, shuffles=19, seed=DEFAULT_SEED)


_DEALT_EDGES = f"""
    WITH real AS (
        SELECT DISTINCT product_category, id, origin, destination, {WIDE_UNIT_PRICE} AS unit_price
        FROM trades WHERE product_category IS NOT NULL AND origin <> destination AND unit_price > 0),
    prices AS (SELECT product_category, list(unit_price ORDER BY unit_price) AS prices FROM real GROUP BY ALL),
    seats AS (
        SELECT *, row_number() OVER (PARTITION BY product_category, deal ORDER BY md5('9:' || deal || ':' || id)) AS n
        FROM real, range(20) deals(deal))
    SELECT {{'category': product_category, 'deal': deal}} AS graph, 0 AS id, origin, destination,
           if(deal = 0, unit_price, prices[n]) AS price, 0 AS quantity
    FROM seats JOIN prices USING (product_category)"""

LOOP_SIGNIFICANCE_SQL = f"""{build_loops_cte(_DEALT_EDGES)},
counts AS (
    SELECT graph.category, graph.deal, count(root) AS n
    FROM (SELECT DISTINCT graph FROM edges) LEFT JOIN loops USING (graph) GROUP BY ALL)
SELECT category AS product_category, real.n AS loop_count, avg(chance.n) AS chance_mean,
       (count(*) FILTER (chance.n >= real.n) + 1) / 20 AS p_value
FROM counts real JOIN counts chance USING (category)
WHERE real.deal = 0 AND chance.deal > 0 GROUP BY category, real.n"""


def score_suspicious_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each product's loops by anomaly score, based on markup, quantity, timing and route."""
    return score_loops(_read_distinct_edges(spark, data_dir, "transaction_date"))


def _read_distinct_edges(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    """Read trades with a non-null category as deduplicated, unit-priced edges."""
    trades = drop_nulls(read_table(spark, data_dir, "trades"), *_BY_CATEGORY)
    return checkpoint(
        prepare_edges(trades, keep=["id", *_BY_CATEGORY, *keep]).distinct()
    )
