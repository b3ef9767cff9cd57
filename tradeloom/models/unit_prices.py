"""Estimate a trade's expected unit price as a baseline for detecting over- and under-invoicing."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.prices import unit_value
from tradeloom.functions.trades import product_heading
from tradeloom.operators.lineage import checkpoint, save_with_metrics
from tradeloom.operators.skew import lookup_join

# Prior weights, as pseudo-counts of trades, that shrink a group's level toward its parent's.
_HEADING_PRIOR = 0.1
_CATEGORY_PRIOR = 0.5
# Residuals are clipped to this magnitude, on the natural log scale.
_MAX_RESIDUAL = 0.5
_MAX_EXTRAPOLATION_DAYS = 730


def log_unit_value() -> Column:
    """Return the model target: the natural logarithm of price / quantity."""
    return F.log(unit_value())


@dataclass(frozen=True)
class UnitPriceModel:
    """Model log(unit price) as category level + time trend, shrinking sparse categories toward their heading.

    Levels are stored as DataFrames rather than a weight vector because the number of categories grows with the data.
    """

    mean: Column
    trend: Column
    headings: DataFrame
    categories: DataFrame

    @classmethod
    def fit(cls, trades: DataFrame) -> "UnitPriceModel":
        """Fit the model on trades with a date, a category, and a positive price and quantity.

        Each term is fitted to the residuals of the previous terms. A final pass adjusts the category levels
        using clipped residuals, which corrects the bias from outlier prices that are off by orders of magnitude.
        """
        training_data = checkpoint(
            trades.select(
                "product_category", "transaction_date", log_unit_value().alias("target")
            )
        )
        category_stats, metrics = save_with_metrics(
            training_data.groupBy("product_category", product_heading()).agg(
                *_decimal_aggregates(F.col("target"))
            ),
            mean="coalesce(double(sum(total)) / sum(trades), 0)",
        )
        mean = F.lit(metrics["mean"])
        heading_stats = category_stats.groupBy("heading").agg(
            F.sum("total").alias("total"), F.sum("trades").alias("trades")
        )
        headings = heading_stats.select(
            "heading", _smoothed_mean(mean, _HEADING_PRIOR).alias("heading_level")
        )
        initial_levels = lookup_join(category_stats, headings, ["heading"]).select(
            "product_category",
            _smoothed_mean(F.col("heading_level"), _CATEGORY_PRIOR).alias("level"),
        )

        residuals = checkpoint(
            lookup_join(training_data, initial_levels, ["product_category"]).withColumn(
                "residual", F.expr("target - level")
            )
        )
        trend = _fit_residual_trend(residuals)
        clipped_residual = F.greatest(
            F.lit(-_MAX_RESIDUAL),
            F.least(F.col("residual") - trend, F.lit(_MAX_RESIDUAL)),
        )
        corrected_level = F.col("level") + _smoothed_mean(F.lit(0), _CATEGORY_PRIOR)
        categories = residuals.groupBy("product_category", "level").agg(
            *_decimal_aggregates(clipped_residual)
        )
        return cls(
            mean,
            trend,
            headings,
            categories.select(
                "product_category", corrected_level.alias("category_level")
            ),
        )

    def predict(self, trades: DataFrame) -> DataFrame:
        """Add `predicted`. Unseen categories fall back to their heading, and unseen headings to the global mean."""
        joined = lookup_join(
            trades.withColumn("heading", product_heading()),
            self.headings,
            ["heading"],
            "left",
        )
        joined = lookup_join(joined, self.categories, ["product_category"], "left")
        predicted = (
            F.coalesce("category_level", "heading_level", self.mean) + self.trend
        )
        return joined.select(*trades.columns, predicted.alias("predicted"))


def _decimal_aggregates(value: Column) -> list[Column]:
    """Return sum (`total`) and count (`trades`) aggregates. Decimal sums are order-independent, unlike double sums."""
    return [
        F.sum(value.cast("decimal(8,6)")).alias("total"),
        F.count("*").alias("trades"),
    ]


def _smoothed_mean(prior_mean: Column, prior_weight: float) -> Column:
    """Return the group mean, smoothed with `prior_weight` pseudo-observations of `prior_mean`."""
    return (F.col("total").cast("double") + prior_weight * prior_mean) / (
        F.col("trades") + prior_weight
    )


def _fit_residual_trend(residuals: DataFrame) -> Column:
    """Fit a linear trend to the residuals. Dates are clipped by percentile so placeholders do not flatten the slope."""
    day = F.unix_date("transaction_date")
    p01_day, median_day, p99_day = residuals.select(
        F.percentile(day, [0.01, 0.5, 0.99])
    ).first()[0] or (0, 0, 0)
    years = (
        F.greatest(
            F.lit(p01_day), F.least(day, F.lit(p99_day + _MAX_EXTRAPOLATION_DAYS))
        )
        - median_day
    ) / 365
    slope = residuals.select(F.round(F.regr_slope("residual", years), 6)).first()[0]
    return (slope or 0.0) * years
