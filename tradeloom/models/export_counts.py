"""Forecast each country's monthly export trade count."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.operators.edges import filter_transactions, drop_nulls
from tradeloom.operators.lineage import checkpoint

# Exponential decay factor applied per year when computing a country's share of trades.
_YEARLY_DECAY = 0.8


def forecast_export_counts(trades: DataFrame, first_year: int, year: int) -> DataFrame:
    """Return monthly `forecast` and `actual` counts for `year`, trained on `first_year` through `year - 1`.

    Most countries have too few trades to estimate their own trend or seasonality. Both are therefore
    fitted on all countries combined, and the forecast is scaled by each country's recency-weighted share.
    """
    filtered_trades = filter_transactions(
        drop_nulls(trades, "origin"),
        start=date(first_year, 1, 1),
        end=date(year, 12, 31),
    )
    period_cols = F.year("transaction_date").alias("year"), F.month(
        "transaction_date"
    ).alias("month")
    monthly_counts = checkpoint(filtered_trades.groupBy("origin", *period_cols).count())
    history = monthly_counts.filter(F.col("year") < year)

    monthly_totals = np.zeros((year - first_year, 12))
    for past_year, month, count in (
        history.groupBy("year", "month").sum("count").collect()
    ):
        monthly_totals[past_year - first_year, month - 1] = count
    weighted_total = monthly_totals.sum(axis=1) @ _YEARLY_DECAY ** np.arange(
        len(monthly_totals), 0, -1
    )
    monthly_rates = _forecast_next_year(monthly_totals) / (weighted_total or 1)

    weight = F.pow(F.lit(_YEARLY_DECAY), year - F.col("year")).cast("decimal(12,12)")
    levels = history.groupBy("origin").agg(
        F.sum(weight * F.col("count")).cast("double").alias("level")
    )
    forecasts = levels.select(
        "*", F.posexplode(F.lit(monthly_rates.tolist())).alias("month", "rate")
    ).selectExpr("origin", "month + 1 AS month", "level * rate AS forecast")
    return forecasts.join(
        monthly_counts.filter(F.col("year") == year), ["origin", "month"], "left"
    ).selectExpr(
        "origin",
        f"make_date({year}, month, 1) AS month_start",
        "coalesce(count, 0) AS actual",
        "forecast",
    )


def _forecast_next_year(monthly_totals: np.ndarray) -> np.ndarray:
    """Forecast the next 12 months from a year-by-month matrix, as a linear trend times average seasonality."""
    yearly_totals = np.trim_zeros(monthly_totals.sum(axis=1), "f")
    if not len(yearly_totals):
        return np.zeros(12)
    trend_coeffs = np.polyfit(
        np.arange(len(yearly_totals)), yearly_totals, deg=min(1, len(yearly_totals) - 1)
    )
    return (
        max(np.polyval(trend_coeffs, len(yearly_totals)), 0)
        * monthly_totals.sum(axis=0)
        / monthly_totals.sum()
    )
