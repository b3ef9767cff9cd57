"""Recommend new destination countries for each product category."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.trades import product_heading
from tradeloom.operators.edges import drop_nulls
from tradeloom.operators.lineage import checkpoint, save_with_metrics
from tradeloom.operators.skew import lookup_join
from tradeloom.operators.windows import (
    ROW_NUMBER,
    number_rows,
    top_per_group,
    with_window_aggregates,
)

# Weight of the global popularity prior, as a pseudo-count of categories in the same heading.
_PRIOR_CATEGORIES = 50
_MARKET_KEYS = ["product_category", "destination"]


def recommend_markets(trades: DataFrame, count: int) -> DataFrame:
    """Return the top `count` destinations that each category has not yet been sold to, ranked by `place`.

    A destination's score is the number of categories it imports in the same heading, smoothed by the number
    it imports overall. All categories in a heading therefore share one ranking, and a category with s existing
    destinations only needs the top s + `count` entries. This avoids a cross join between products and
    countries.
    """
    existing_markets = checkpoint(
        drop_nulls(trades, *_MARKET_KEYS).select(*_MARKET_KEYS).distinct()
    )
    depths = existing_markets.groupBy("product_category", product_heading()).agg(
        (F.count("*") + count).alias("depth")
    )
    categories, metrics = save_with_metrics(depths, total="greatest(count(*), 1)")
    ranking = _rank_destinations_per_heading(
        existing_markets, categories, metrics["total"]
    )
    candidates = lookup_join(
        categories.select("product_category", "heading", _explode_ranks()),
        ranking,
        ["heading", "rank"],
    )
    top_markets = top_per_group(
        candidates.join(existing_markets, _MARKET_KEYS, "left_anti"),
        ["product_category"],
        ["rank"],
        count,
        "place",
    )
    return top_markets.select("product_category", "place", "destination")


def _rank_destinations_per_heading(
    existing_markets: DataFrame, categories: DataFrame, total_categories: int
) -> DataFrame:
    """Rank each heading's existing destinations along with enough globally popular ones to cover its maximum `depth`."""
    popularity = number_rows(
        existing_markets.groupBy("destination").count(),
        [F.desc("count"), "destination"],
        "rank",
    )
    required_ranks = (
        categories.groupBy("heading")
        .agg(F.max("depth").alias("depth"))
        .select("heading", _explode_ranks())
    )
    fallbacks = required_ranks.join(popularity, "rank").selectExpr(
        "heading", "destination", "0 AS votes"
    )
    buyers = existing_markets.select(
        product_heading(), "destination", F.lit(1).alias("votes")
    )
    votes = (
        buyers.union(fallbacks)
        .groupBy("heading", "destination")
        .agg(F.sum("votes").alias("votes"))
    )

    score = F.col("votes") + F.col("count") * _PRIOR_CATEGORIES / total_categories
    scored = checkpoint(
        votes.join(popularity, "destination").select(
            "heading", "destination", score.alias("score")
        )
    )
    return with_window_aggregates(
        scored, ["heading"], [F.desc("score"), "destination"], rank=ROW_NUMBER
    )


def _explode_ranks() -> Column:
    return F.expr("explode(sequence(1L, depth)) AS rank")
