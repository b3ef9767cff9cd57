"""Summary statistics for trades between countries. Duplicate rows are counted unless a function states otherwise."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions.prices import to_amount, unit_value
from tradeloom.functions.trades import explode_endpoints, product_heading
from tradeloom.operators.edges import deduplicate_trades, prepare_edges, drop_nulls
from tradeloom.operators.graph import join_endpoints
from tradeloom.operators.lineage import checkpoint
from tradeloom.operators.windows import (
    running_aggregate,
    top_per_group,
    with_group_median,
    with_window_aggregates,
)
from tradeloom.schemas import ROUTE_COLUMNS

UNKNOWN_REGION = "unknown"
ALL = "all"

# 2^14 registers give a standard error of 0.8%.
_VARIETY_SKETCH_BITS = 14
# The error of a frequent-items sketch with m counters is at most this factor times rows / m.
_FREQUENT_ITEMS_ERROR = 3.5
_SKETCH_MERGE_TASKS = 256


def summarize_routes(trades: DataFrame) -> DataFrame:
    """Aggregate trades into one weighted edge per route, with its count, totals, and min/max unit price and date."""
    return (
        prepare_edges(trades, keep=["total_price", "transaction_date"])
        .groupBy(*ROUTE_COLUMNS)
        .agg(
            F.count("*").alias("trade_count"),
            to_amount(F.sum("total_price")).alias("total_price"),
            F.sum("quantity").alias("total_quantity"),
            F.min("price").alias("min_unit_price"),
            F.max("price").alias("max_unit_price"),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
        )
    )


def compute_trade_balance(trades: DataFrame) -> DataFrame:
    """Compute each country's exports, imports and balance per calendar year, excluding self-trades."""
    valid_trades = drop_nulls(trades, "price", "transaction_date").filter(
        "origin != destination"
    )
    endpoints = valid_trades.select(
        explode_endpoints("country"),
        F.year("transaction_date").alias("trade_year"),
        "price",
    )
    exports = F.expr("sum(if(sells, price, 0))")
    imports = F.expr("sum(if(sells, 0, price))")
    return endpoints.groupBy("country", "trade_year").agg(
        to_amount(exports).alias("exports"),
        to_amount(imports).alias("imports"),
        to_amount(exports - imports).alias("balance"),
    )


def get_top_suppliers(trades: DataFrame, count: int) -> DataFrame:
    """Return the top `count` suppliers by value for each destination and heading, with their market `share`."""
    market_keys = ["destination", "heading"]
    supplier_totals = checkpoint(
        drop_nulls(trades, "product_category")
        .filter("price > 0 AND origin != destination")
        .groupBy("destination", product_heading(), "origin")
        .agg(F.sum("price").alias("supplied"))
    )
    market_totals = supplier_totals.groupBy(*market_keys).agg(
        F.sum("supplied").alias("bought")
    )
    top_suppliers = top_per_group(
        supplier_totals, market_keys, [F.desc("supplied"), "origin"], count, "place"
    )
    return top_suppliers.join(market_totals, market_keys).select(
        *market_keys,
        "place",
        "origin",
        to_amount(F.col("supplied")).alias("total_price"),
        F.expr("double(supplied) / double(bought) AS share"),
    )


def compute_monthly_unit_values(trades: DataFrame) -> DataFrame:
    """Compute the average unit price per heading, unit and month, and its `ratio` to the previous calendar month."""
    monthly_values = (
        drop_nulls(trades, "product_category", "unit", "transaction_date")
        .filter("price > 0 AND quantity > 0")
        .groupBy(
            product_heading(),
            "unit",
            F.trunc("transaction_date", "month").alias("month_start"),
        )
        .agg(
            F.count("*").alias("trade_count"),
            F.expr(
                "double(sum(price)) / double(sum(CAST(quantity AS decimal(19,0)))) AS unit_value"
            ),
        )
    )
    # Each window partition has one row per month, regardless of how many trades the heading has.
    month_window = Window.partitionBy("heading", "unit").orderBy("month_start")
    previous = F.lag(F.struct("month_start", "unit_value")).over(month_window)
    ratio = F.expr(
        "if(add_months(before.month_start, 1) = month_start, unit_value / before.unit_value, NULL)"
    )
    return (
        monthly_values.withColumn("before", previous)
        .withColumn("ratio", ratio)
        .drop("before")
    )


def rollup_region_flows(trades: DataFrame, countries: DataFrame) -> DataFrame:
    """Roll up trade count and value by region pair (`detail` 2), by exporting region (1) and overall (0)."""
    routes = trades.groupBy(*ROUTE_COLUMNS).agg(
        F.count("*").alias("trades"), F.sum("price").alias("price")
    )
    region_columns = [f"{end}_region" for end in ROUTE_COLUMNS]
    with_regions = join_endpoints(
        routes, countries.select("code", "region"), "left"
    ).fillna(UNKNOWN_REGION, region_columns)
    # Add a zero-count row so that even an empty input produces a grand total.
    placeholder_row = trades.sparkSession.range(1).select(F.lit(0).alias("trades"))
    levels = with_regions.unionByName(placeholder_row, allowMissingColumns=True).rollup(
        *region_columns
    )
    totals = levels.agg(
        F.expr("2 - grouping(origin_region) - grouping(destination_region) AS detail"),
        F.sum("trades").alias("trade_count"),
        to_amount(F.sum("price")).alias("total_price"),
    )
    filtered_totals = totals.filter("trade_count > 0 OR detail = 0")
    return filtered_totals.fillna(ALL, region_columns).select(
        "detail", *region_columns, "trade_count", "total_price"
    )


def find_price_outliers(trades: DataFrame, factor: float) -> DataFrame:
    """Return the distinct trades whose unit value is more than `factor` times above or below their category's median."""
    valid_trades = drop_nulls(trades, "product_category").filter(
        "price > 0 AND quantity > 0"
    )
    deduplicated = checkpoint(
        deduplicate_trades(
            valid_trades.withColumn("unit_value", unit_value()),
            "product_category",
            "unit_value",
        )
    )
    value = F.col("unit_value")
    median = F.col("median_value")
    direction = F.when(value > factor * median, "high").when(
        median > factor * value, "low"
    )
    with_median = with_group_median(
        deduplicated, ["product_category"], "unit_value", "median_value"
    )
    return with_median.withColumn("direction", direction).filter(
        "direction IS NOT NULL"
    )


def compute_reexport_markups(trades: DataFrame) -> DataFrame:
    """Match each distinct export with its country's latest strictly earlier import of the same category.

    This is a sort-based as-of join: imports and exports share one timeline, and a running aggregate gives
    each export the latest preceding import. Ties between same-day imports are broken by the smallest id.
    """
    valid_trades = drop_nulls(trades, "product_category", "transaction_date").filter(
        "price > 0 AND quantity > 0 AND origin != destination"
    )
    with_unit_values = valid_trades.withColumns(
        {"value": unit_value(), "day": F.unix_date("transaction_date")}
    )
    endpoints = checkpoint(
        deduplicate_trades(
            with_unit_values, *ROUTE_COLUMNS, "product_category", "day", "value"
        )
    ).select("id", "product_category", "day", "value", explode_endpoints("country"))
    latest_import = running_aggregate(
        "min", "if(sells, NULL, struct(-day AS age, id, value))"
    )
    timeline = with_window_aggregates(
        endpoints,
        ["product_category", "country"],
        ["day", F.desc("sells")],
        bought=latest_import,
    )
    return timeline.filter("sells AND bought IS NOT NULL").selectExpr(
        "id",
        "bought.id AS import_id",
        "day + bought.age AS days_held",
        "value / bought.value AS price_ratio",
    )


def estimate_product_variety(trades: DataFrame) -> DataFrame:
    """Estimate the number of distinct categories that each origin exports, per year and across 'all' years.

    The trades are scanned once: the overall estimate merges the yearly HyperLogLog sketches.
    """
    yearly_sketches = (
        drop_nulls(trades, "origin", "product_category", "transaction_date")
        .groupBy("origin", F.year("transaction_date").cast("string").alias("year"))
        .agg(
            F.count("*").alias("trades"),
            F.hll_sketch_agg(
                F.xxhash64("product_category"), _VARIETY_SKETCH_BITS
            ).alias("sketch"),
        )
    )
    return (
        yearly_sketches.withColumn("period", F.explode(F.array("year", F.lit(ALL))))
        .groupBy("origin", "period")
        .agg(
            F.sum("trades").alias("trade_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("category_estimate"),
        )
    )


def find_frequent_flows(trades: DataFrame, min_share: float) -> DataFrame:
    """Find the combinations of route and heading that account for at least `min_share` of the trades.

    Each task keeps a fixed-size frequent-items sketch, so individual flows are never shuffled. The count error is at
    most `min_share` / 5 of all trades, and flows with a share above `min_share` / 2 may appear as false positives.
    """
    num_counters = math.ceil(5 * _FREQUENT_ITEMS_ERROR / min_share)
    flows = drop_nulls(trades, *ROUTE_COLUMNS, "product_category").select(
        F.to_json(F.array(*ROUTE_COLUMNS, product_heading())).alias("flow"),
        (F.spark_partition_id() % _SKETCH_MERGE_TASKS).alias("merger"),
    )
    partial_sketches = flows.groupBy("merger").agg(
        F.count("*").alias("trades"),
        F.expr(f"approx_top_k_accumulate(flow, {num_counters}) AS sketch"),
    )
    merged_sketch = partial_sketches.groupBy(F.lit(ALL)).agg(
        F.sum("trades").alias("trades"),
        F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
    )
    frequent_items = merged_sketch.selectExpr(
        "trades", f"inline(approx_top_k_estimate(sketch, {num_counters}))"
    )
    flow_fields = F.from_json("item", "array<string>")
    return frequent_items.filter(
        F.col("count") >= 0.75 * min_share * F.col("trades")
    ).select(
        *(
            flow_fields[index].alias(name)
            for index, name in enumerate([*ROUTE_COLUMNS, "heading"])
        ),
        F.col("count").alias("count_estimate"),
    )
