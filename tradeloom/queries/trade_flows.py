"""Queries that summarise the trades between countries."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.operators import trade_statistics
from tradeloom.operators.sampling import sample_per_route
from tradeloom.queries.sql_parts import PRICED_TRADES
from tradeloom.sources.tables import read_table

_VALUED_TRADES = """(
    SELECT DISTINCT *, price::DOUBLE / quantity AS unit_value
    FROM trades WHERE product_category IS NOT NULL AND price > 0 AND quantity > 0)"""


def route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades into one summary row per (origin, destination) route."""
    return trade_statistics.summarize_routes(read_table(spark, data_dir, "trades"))


ROUTE_SUMMARY_SQL = f"""
SELECT origin, destination, count(*) AS trade_count, sum(price) AS total_price,
       sum(quantity)::BIGINT AS total_quantity, min(unit_price) AS min_unit_price, max(unit_price) AS max_unit_price,
       min(transaction_date) AS first_date, max(transaction_date) AS last_date
FROM {PRICED_TRADES} GROUP BY ALL"""


def country_trade_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exports, imports and trade balance per country and year."""
    return trade_statistics.compute_trade_balance(read_table(spark, data_dir, "trades"))


COUNTRY_TRADE_BALANCE_SQL = """
SELECT country, year(transaction_date)::INT AS trade_year, sum(if(country = origin, price, 0)) AS exports,
       sum(if(country = destination, price, 0)) AS imports, exports - imports AS balance
FROM (SELECT *, unnest([origin, destination]) AS country FROM trades)
WHERE origin <> destination AND price IS NOT NULL AND transaction_date IS NOT NULL
GROUP BY country, trade_year"""


def top_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's top three suppliers per heading, with their share of its imports."""
    return trade_statistics.get_top_suppliers(
        read_table(spark, data_dir, "trades"), count=3
    )


TOP_SUPPLIERS_SQL = """
SELECT destination, heading, (row_number() OVER (market ORDER BY total_price DESC, origin))::INT AS place,
       origin, total_price, total_price::DOUBLE / (sum(total_price) OVER market)::DOUBLE AS share
FROM (SELECT destination, left(product_category, 4) AS heading, origin, sum(price) AS total_price
      FROM trades WHERE product_category IS NOT NULL AND price > 0 AND origin <> destination GROUP BY ALL)
WINDOW market AS (PARTITION BY destination, heading) QUALIFY place <= 3"""


def monthly_unit_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each heading's monthly average unit price and its month-over-month ratio."""
    return trade_statistics.compute_monthly_unit_values(
        read_table(spark, data_dir, "trades")
    )


MONTHLY_UNIT_VALUES_SQL = """
WITH months AS (
    SELECT left(product_category, 4) AS heading, unit, date_trunc('month', transaction_date)::DATE AS month_start,
           count(*) AS trade_count, sum(price)::DOUBLE / sum(quantity) AS unit_value
    FROM trades WHERE price > 0 AND quantity > 0 GROUP BY ALL)
SELECT m.*, m.unit_value / before.unit_value AS ratio
FROM months m LEFT JOIN months before
  ON before.heading = m.heading AND before.unit = m.unit AND before.month_start + INTERVAL 1 MONTH = m.month_start
WHERE m.heading IS NOT NULL AND m.unit IS NOT NULL AND m.month_start IS NOT NULL"""


def region_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up trades by origin and destination region, with subtotals and a grand total."""
    trades = read_table(spark, data_dir, "trades")
    countries = read_table(spark, data_dir, "countries")
    return trade_statistics.rollup_region_flows(trades, countries)


REGION_FLOWS_SQL = """
SELECT (2 - grouping(seller) - grouping(buyer))::INT AS detail, coalesce(seller, 'all') AS origin_region,
       coalesce(buyer, 'all') AS destination_region, count(*) AS trade_count, sum(price) AS total_price
FROM (SELECT coalesce(o.region, 'unknown') AS seller, coalesce(d.region, 'unknown') AS buyer, price
      FROM trades LEFT JOIN countries o ON o.code = origin LEFT JOIN countries d ON d.code = destination)
GROUP BY ROLLUP (seller, buyer)"""


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades whose unit price differs from the product's median by more than a factor of five."""
    return trade_statistics.find_price_outliers(
        read_table(spark, data_dir, "trades"), factor=5
    )


PRICE_OUTLIERS_SQL = f"""
WITH medians AS (
    SELECT product_category, list(unit_value ORDER BY unit_value)[(count(*) + 1) // 2] AS median_value
    FROM {_VALUED_TRADES} GROUP BY ALL)
SELECT id, product_category, unit_value, median_value, if(unit_value > median_value, 'high', 'low') AS direction
FROM {_VALUED_TRADES} JOIN medians USING (product_category)
WHERE unit_value > 5 * median_value OR median_value > 5 * unit_value"""


def reexport_markups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each export to the country's latest prior import of the same product and compute the markup."""
    return trade_statistics.compute_reexport_markups(
        read_table(spark, data_dir, "trades")
    )


REEXPORT_MARKUPS_SQL = f"""
WITH used AS (FROM {_VALUED_TRADES} WHERE origin <> destination)
SELECT e.id, i.id AS import_id, (e.transaction_date - i.transaction_date)::INT AS days_held,
       e.unit_value / i.unit_value AS price_ratio
FROM used e JOIN used i
  ON i.product_category = e.product_category AND i.destination = e.origin AND i.transaction_date < e.transaction_date
QUALIFY row_number() OVER (PARTITION BY e.id ORDER BY i.transaction_date DESC, i.id) = 1"""


def sample_trades_per_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to three weighted trades per route, so rare routes are kept and busy ones do not dominate a search."""
    return sample_per_route(read_table(spark, data_dir, "trades"), per_route=3)


SAMPLE_TRADES_PER_ROUTE_SQL = """
SELECT *, count(*) OVER route / least(count(*) OVER route, 3) AS weight
FROM (SELECT DISTINCT id, origin, destination FROM trades WHERE origin IS NOT NULL AND destination IS NOT NULL)
WINDOW route AS (PARTITION BY origin, destination)
QUALIFY row_number() OVER (route ORDER BY md5('9:' || id), id) <= 3"""


def approx_product_variety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct products each country exports, per year and overall."""
    return trade_statistics.estimate_product_variety(
        read_table(spark, data_dir, "trades")
    )


def approx_heavy_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the (route, heading) combinations that account for at least 0.05% of trades."""
    return trade_statistics.find_frequent_flows(
        read_table(spark, data_dir, "trades"), min_share=0.0005
    )
