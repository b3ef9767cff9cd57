"""Data quality queries for trades and graph loads."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

from tradeloom.operators import quality
from tradeloom.plans import graph_loads
from tradeloom.schemas import ROUTE_COLUMNS, TRADE_EDGE_COLUMNS
from tradeloom.sources.folders import new_scratch_folder
from tradeloom.sources.tables import read_table, table_path


def reconcile_graph_with_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trade ids that are missing, extra, changed or have mismatched row counts in the stored graph."""
    return quality.reconcile(
        read_table(spark, data_dir, "trades"),
        read_table(spark, data_dir, "graph_trades"),
    )


RECONCILE_GRAPH_WITH_SOURCE_SQL = f"""
WITH changed AS (FROM graph_trades EXCEPT SELECT {", ".join(TRADE_EDGE_COLUMNS)} FROM trades)
SELECT id, status, coalesce(s, 0) AS source_rows, coalesce(g, 0) AS graph_rows
FROM (SELECT *, CASE WHEN g IS NULL THEN 'missing' WHEN s IS NULL THEN 'extra'
                     WHEN id IN (SELECT id FROM changed) THEN 'changed' WHEN s <> g THEN 'count_differs' END AS status
      FROM (SELECT id, count(*) AS s FROM trades GROUP BY id)
      FULL JOIN (SELECT id, count(*) AS g FROM graph_trades GROUP BY id) USING (id))
WHERE status IS NOT NULL"""


def audit_edge_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dangling, incomplete, invalid and duplicate edges in each bulk load."""
    return quality.audit_loads(
        read_table(spark, data_dir, "priced_edges"),
        read_table(spark, data_dir, "sites"),
    )


AUDIT_EDGE_LOADS_SQL = """
SELECT load_no, count(*) AS edge_count,
       count(*) FILTER (origin IS NULL OR destination IS NULL) AS null_endpoint,
       count(*) FILTER (origin IS DISTINCT FROM o.code OR destination IS DISTINCT FROM d.code) AS dangling,
       count(*) FILTER (origin = destination) AS self_edges,
       count(*) FILTER (coalesce(price, 0) <= 0) AS unpriced,
       count(*) FILTER (coalesce(quantity, 0) <= 0) AS bad_quantity,
       count(*) FILTER (edge_id > first_id) AS repeated
FROM (SELECT *, min(edge_id) OVER (PARTITION BY origin, destination, price, quantity) AS first_id FROM priced_edges)
LEFT JOIN sites o ON o.code = origin LEFT JOIN sites d ON d.code = destination
GROUP BY load_no"""


def double_entered_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trades recorded under different ids."""
    return quality.find_duplicate_trades(read_table(spark, data_dir, "trades"))


DOUBLE_ENTERED_TRADES_SQL = """
SELECT id, min(id) OVER alike AS first_id, count(*) OVER alike AS group_size
FROM (SELECT DISTINCT * FROM trades)
WINDOW alike AS (
    PARTITION BY origin, destination, description, price, quantity, unit, transaction_date, product_category)
QUALIFY group_size > 1"""


def unify_country_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each trade's country codes or names to canonical codes, ignoring case and surrounding spaces."""
    folder = new_scratch_folder(spark, "rekeyed")
    graph_loads.unify_country_keys(
        spark, table_path(data_dir, "trades"), table_path(data_dir, "countries"), folder
    )
    normalized_trades = spark.read.parquet(f"{folder}/trades")
    return normalized_trades.selectExpr(
        "id", *ROUTE_COLUMNS, "origin_resolved AND destination_resolved AS resolved"
    )


_FOLDED = f"translate(regexp_replace({{}}, '^ +| +$', '', 'g'), '{ascii_uppercase}', '{ascii_lowercase}')"

UNIFY_COUNTRY_KEYS_SQL = f"""
WITH texts AS (SELECT DISTINCT text, {_FOLDED.format("text")} AS key
               FROM (SELECT unnest([origin, destination]) AS text FROM trades)),
by_code AS (SELECT {_FOLDED.format("code")} AS key, list(code) AS codes FROM countries GROUP BY ALL),
by_name AS (SELECT {_FOLDED.format("name")} AS key, list(code) AS named FROM countries GROUP BY ALL),
matches AS (
    SELECT text, coalesce(codes, named)[1] AS code
    FROM texts LEFT JOIN by_code USING (key) LEFT JOIN by_name USING (key) WHERE len(coalesce(codes, named)) = 1)
SELECT DISTINCT id, coalesce(o.code, origin) AS origin, coalesce(d.code, destination) AS destination,
       o.code IS NOT NULL AND d.code IS NOT NULL AS resolved
FROM trades LEFT JOIN matches o ON o.text = origin LEFT JOIN matches d ON d.text = destination"""
