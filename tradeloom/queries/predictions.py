"""Queries that train models on historical trades and apply them to later trades."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.functions.trades import product_heading
from tradeloom.models import export_counts
from tradeloom.models.exporters import cluster_profiles, build_export_profiles
from tradeloom.models.headings import HeadingModel
from tradeloom.models.markets import recommend_markets
from tradeloom.models.unit_prices import UnitPriceModel, log_unit_value
from tradeloom.operators.edges import deduplicate_trades, drop_nulls
from tradeloom.operators.lineage import checkpoint
from tradeloom.operators.sampling import DEFAULT_SEED
from tradeloom.sources.tables import read_table

_EARLIER = "transaction_date < DATE'2023-01-01'"


def predict_unit_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted log unit price for each trade from 2023 onward."""
    valid_trades = drop_nulls(
        read_table(spark, data_dir, "trades"), "product_category"
    ).filter("price > 0 AND quantity > 0")
    trades = deduplicate_trades(
        valid_trades, "product_category", "transaction_date", "price", "quantity"
    )
    predictions = UnitPriceModel.fit(trades.filter(_EARLIER)).predict(
        checkpoint(trades.filter(f"NOT {_EARLIER}"))
    )
    return predictions.select("id", log_unit_value().alias("actual"), "predicted")


def classify_trade_heading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the product heading from the description of each recent, undated or uncategorized trade."""
    trades_with_description = (
        read_table(spark, data_dir, "trades")
        .filter("description != ''")
        .select("*", product_heading())
    )
    trades = deduplicate_trades(
        trades_with_description, "description", "heading", "transaction_date"
    )
    training_filter = f"heading IS NOT NULL AND {_EARLIER}"
    model = HeadingModel.fit(trades.filter(training_filter))
    return model.predict(trades.filter(f"({training_filter}) IS NOT TRUE")).select(
        "id", "heading", "predicted"
    )


def cluster_exporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group countries into six clusters by export product mix."""
    profiles = build_export_profiles(
        read_table(spark, data_dir, "trades"), read_table(spark, data_dir, "countries")
    )
    return cluster_profiles(profiles, clusters=6, seed=DEFAULT_SEED)


def predict_new_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the five most likely new destination countries for each product from 2023 onward."""
    return recommend_markets(
        read_table(spark, data_dir, "trades").filter(_EARLIER), count=5
    )


def forecast_export_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's forecast and actual monthly export trade counts for 2024."""
    return export_counts.forecast_export_counts(
        read_table(spark, data_dir, "trades"), first_year=2015, year=2024
    )
