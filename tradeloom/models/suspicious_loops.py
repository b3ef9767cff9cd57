"""Rank trade loops using unsupervised anomaly detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions.loops import (
    first_edge_field,
    concat_edge_field,
    last_edge_field,
)
from tradeloom.operators.lineage import checkpoint
from tradeloom.operators.loop_search import find_loops
from tradeloom.operators.windows import number_rows, with_group_totals
from tradeloom.schemas import ROUTE_COLUMNS

# Features are log-scaled to bound the number of histogram bins. Higher values are more suspicious.
_FEATURE_EXPRS = {
    "markup": "ln(markup)",
    "quantity": "-ln(quantity_ratio)",
    "timing": "-ln(span_days + 1)",
    "route": "-ln(route_trades)",
}
_BINS_PER_UNIT = 50
# Loops with at least this many hops are rare, so they share one peer group.
_LONG_LOOP_HOPS = 4


def score_loops(edges: DataFrame) -> DataFrame:
    """Find each category's loops and rank them by anomaly `score`, with the highest at `place` 1.

    Fraudulent loops tend to have a high `markup`, a near-constant quantity (`quantity_ratio` near 1),
    low `span_days` and rarely used routes (`route_trades`, the geometric mean of trades per route).
    Each feature's distribution is estimated from loops of similar length. The score is the negative log
    of the empirical upper-tail probability, summed over the four features (as in ECOD, Li et al., 2022), and
    `main_reason` names the largest term. `edges` must be distinct unit-priced trades with id, date and category.
    """
    enriched_edges = checkpoint(
        with_group_totals(edges, ROUTE_COLUMNS, route_trades=F.count("*"))
    )
    loops = find_loops(
        enriched_edges,
        by=["product_category"],
        carry=["id", "quantity", "transaction_date", "route_trades"],
    )
    features = checkpoint(_extract_loop_features(loops))

    stack_args = ", ".join(
        f"'{name}', floor({expr} * {_BINS_PER_UNIT})"
        for name, expr in _FEATURE_EXPRS.items()
    )
    binned = features.selectExpr(
        "trade_ids",
        f"least(hops, {_LONG_LOOP_HOPS}) AS length",
        f"stack({len(_FEATURE_EXPRS)}, {stack_args}) AS (signal, bin)",
    ).filter("bin IS NOT NULL")
    peer_window = Window.partitionBy("length", "signal")
    inverse_tail_prob = F.sum("count").over(peer_window) / F.sum("count").over(
        peer_window.orderBy(F.desc("bin"))
    )
    surprisal = F.log(inverse_tail_prob).cast("decimal(12,9)")
    histograms = (
        binned.groupBy("length", "signal", "bin")
        .count()
        .withColumn("surprise", surprisal)
    )

    scores = (
        binned.join(F.broadcast(histograms), ["length", "signal", "bin"])
        .groupBy("trade_ids")
        .agg(
            F.expr("double(sum(surprise)) AS score"),
            F.expr("max(struct(surprise, signal)).signal AS main_reason"),
        )
    )
    ranked = number_rows(
        features.join(scores, "trade_ids"), [F.desc("score"), "trade_ids"], "place"
    )
    return ranked.select("place", *features.columns, "score", "main_reason")


def _extract_loop_features(loops: DataFrame) -> DataFrame:
    quantities = F.expr("transform(steps.quantity, quantity -> abs(double(quantity)))")
    return loops.select(
        concat_edge_field("id").alias("trade_ids"),
        "product_category",
        "root",
        "hops",
        (
            last_edge_field("price").cast("double")
            / first_edge_field("price").cast("double")
        ).alias("markup"),
        (F.array_max(quantities) / F.array_min(quantities)).alias("quantity_ratio"),
        F.datediff(
            F.array_max("steps.transaction_date"), F.array_min("steps.transaction_date")
        ).alias("span_days"),
        F.expr(
            "exp(aggregate(steps.route_trades, 0D, (total, trades) -> total + ln(trades)) / hops) AS route_trades"
        ),
    )
