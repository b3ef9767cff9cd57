"""Iterative value propagation along edges: cheapest routes, longest chains and neighbourhood sizes."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.prices import to_amount
from tradeloom.functions.trades import explode_endpoints
from tradeloom.operators.edges import drop_nulls
from tradeloom.operators.graph import find_hot_vertices, join_endpoints
from tradeloom.operators.lineage import (
    Step,
    bucketed,
    checkpoint,
    iterate,
    save_with_metrics,
    union_all,
)
from tradeloom.operators.skew import JoinTable, total_bytes_sql
from tradeloom.operators.windows import running_aggregate, with_window_aggregates
from tradeloom.schemas import ROUTE_COLUMNS
from tradeloom.session import get_broadcast_threshold
from tradeloom.sources.bucketed import merge_bucketed

# 2^11 registers give a standard error of 2.3%; cardinalities up to a few hundred are almost exact.
_REACH_SKETCH_BITS = 11
_HOPS_PER_MERGE = 8


def propagate_min_values(
    initial: DataFrame, keys: Sequence[str], get_candidates: Step
) -> DataFrame:
    """Minimize each non-null key's `value` by Bellman-Ford-style relaxation until convergence.

    `get_candidates` takes the rows improved in the last iteration, with the columns `keys`, `value` and `hops`,
    and returns the candidates for the next hop in the same columns, leaving `hops` unchanged. The result has
    `keys`, the minimum `value`, and `min_hops`, the hop at which the key was first reached.

    Each iteration saves only its improved rows and shuffles only its candidates. The accumulated state is
    broadcast while its measured size is within the threshold, and is bucketed by key after that.
    """
    value_type = initial.schema["value"].dataType
    broadcast_threshold = get_broadcast_threshold(initial.sparkSession)
    is_dominated = F.expr(
        " AND ".join([*(f"{key} = held_{key}" for key in keys), "held_value <= value"])
    )
    save_bucketed = partial(bucketed, keys=keys)
    min_aggs = F.min("value").cast(value_type).alias("value"), F.min("hops").alias(
        "hops"
    )

    improved, state_parts, state_bytes, save = (
        initial.selectExpr(*keys, "value", "0 AS hops"),
        [],
        0,
        checkpoint,
    )
    while True:
        improved, metrics = save_with_metrics(
            improved, save, bytes=total_bytes_sql(improved)
        )
        state_parts.append(improved)
        if not metrics["bytes"]:
            return checkpoint(
                merge_bucketed(state_parts, keys, *min_aggs).withColumnRenamed(
                    "hops", "min_hops"
                )
            )
        state_bytes += metrics["bytes"]
        next_save = checkpoint if state_bytes <= broadcast_threshold else save_bucketed
        if next_save is not save or len(state_parts) > _HOPS_PER_MERGE:
            save, state_parts = next_save, [
                next_save(merge_bucketed(state_parts, keys, *min_aggs))
            ]
        hinted_parts = (
            [F.broadcast(union_all(state_parts))]
            if save is checkpoint
            else [part.hint("merge") for part in state_parts]
        )
        improved = (
            get_candidates(improved)
            .groupBy(*keys)
            .agg(*min_aggs)
            .withColumn("hops", F.col("hops") + 1)
        )
        for part in hinted_parts:
            improved = improved.join(
                part.toDF(*(f"held_{name}" for name in part.columns)),
                is_dominated,
                "left_anti",
            )


def find_busiest_origin(edges: DataFrame) -> DataFrame:
    """Return the `code` with the highest out-degree, breaking ties by the smallest code."""
    return (
        edges.groupBy(F.col("origin").alias("code"))
        .count()
        .orderBy(F.desc("count"), "code")
        .limit(1)
        .select("code")
    )


def find_cheapest_routes(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute the minimum total price and minimum hop count from the codes in `sources` to each reachable vertex.

    Only edges with a positive price are traversed. Prices need not rise along a path.
    """
    cheapest_edges = (
        edges.filter("price > 0 AND origin != destination")
        .groupBy(*ROUTE_COLUMNS)
        .agg(F.min("price").alias("price"))
    )
    routes = JoinTable(cheapest_edges.withColumnRenamed("origin", "code"), ["code"])
    reached = propagate_min_values(
        checkpoint(sources.selectExpr("code", "CAST(0 AS decimal(36,2)) AS value")),
        ["code"],
        lambda improved: routes.join(improved).selectExpr(
            "destination AS code", "value + price AS value", "hops"
        ),
    )
    return reached.select("code", to_amount(F.col("value")).alias("cost"), "min_hops")


def find_longest_chains(edges: DataFrame) -> DataFrame:
    """Compute the maximum length and maximum final price over the rising chains that start at each origin.

    A chain may revisit vertices. Chains are never enumerated: iteration k keeps the edges that start a chain of
    length k, each with its highest final price, and requires one sort of each vertex's purchases and sales.
    """
    valid_edges = edges.filter("price > 0 AND origin != destination")
    one_hop_chains = checkpoint(
        valid_edges.selectExpr(
            *ROUTE_COLUMNS, "price", "price AS top_price", "1 AS hops"
        ).distinct()
    )
    hot_keys = find_hot_vertices(one_hop_chains)

    def extend_chains(chains: DataFrame) -> DataFrame:
        nonlocal hot_keys
        hot_keys = hot_keys and find_hot_vertices(chains)
        endpoints = chains.select("*", explode_endpoints("vertex"))
        max_top_price = running_aggregate("max", "if(sells, top_price, NULL)")
        windowed = with_window_aggregates(
            endpoints,
            ["vertex"],
            [F.desc("price"), "sells"],
            hot_keys,
            best=max_top_price,
        )
        extendable = windowed.filter("NOT sells AND best IS NOT NULL")
        return extendable.selectExpr(
            *ROUTE_COLUMNS, "price", "best AS top_price", "hops + 1 AS hops"
        )

    return (
        union_all([one_hop_chains, *iterate(one_hop_chains, extend_chains)])
        .groupBy(F.col("origin").alias("code"))
        .agg(F.max("hops").alias("max_hops"), F.max("top_price").alias("top_price"))
    )


def estimate_reach(edges: DataFrame, hops: int) -> DataFrame:
    """Estimate the number of other vertices reachable from each vertex within `hops` edges.

    Each vertex holds a HyperLogLog sketch of its neighbourhood and merges its out-neighbours' sketches once
    per hop (HyperANF), so even a hub needs only a fixed-size sketch and reachable pairs are never enumerated.
    """
    if hops < 1:
        raise ValueError("The reach needs at least one hop.")
    with_self_edges = drop_nulls(edges, *ROUTE_COLUMNS).selectExpr(
        "stack(3, origin, destination, origin, origin, destination, destination) AS (seller, code)"
    )
    links = JoinTable(with_self_edges.distinct(), ["code"])
    seller = F.col("seller").alias("code")
    sketches = links.rows.groupBy(seller).agg(
        F.hll_sketch_agg(F.xxhash64("code"), _REACH_SKETCH_BITS).alias("sketch")
    )
    for _ in range(hops - 1):
        sketches = (
            links.join(sketches)
            .groupBy(seller)
            .agg(F.hll_union_agg("sketch").alias("sketch"))
        )
    return sketches.select(
        "code", (F.hll_sketch_estimate("sketch") - 1).alias("reach_estimate")
    )


def build_bidirectional_links(edges: DataFrame) -> DataFrame:
    """Expand each edge eligible for a rising chain into two links, each from `code` to `next` with a `cost`.

    The `forward` link uses the price and the backward link negates it, so costs rise in both directions.
    """
    directions_sql = (
        "stack(2, true, origin, destination, price, false, destination, origin, -price)"
    )
    valid_edges = edges.filter("price > 0 AND origin != destination")
    return valid_edges.selectExpr(
        "*", f"{directions_sql} AS (forward, code, next, cost)"
    )


def compute_chain_bounds(first_links: DataFrame, join_next_links: Step) -> DataFrame:
    """Compute, per direction and `code`, the minimum arrival cost (`value`) of any chain from `first_links`.

    `join_next_links` joins these rows to their code's outgoing links that have a higher cost.
    """
    keys = ["forward", "code"]
    candidate_exprs = ["forward", "next AS code", "cost AS value"]
    initial = (
        first_links.selectExpr(*candidate_exprs)
        .groupBy(*keys)
        .agg(F.min("value").alias("value"))
    )
    return propagate_min_values(
        initial,
        keys,
        lambda improved: join_next_links(improved).selectExpr(*candidate_exprs, "hops"),
    )


def filter_edges_on_marked_chains(edges: DataFrame, flag_column: str) -> DataFrame:
    """Return the edges that share a rising chain with an edge whose boolean `flag_column` is true."""
    valid_edges = edges.filter("price > 0 AND origin != destination")
    links = JoinTable(
        build_bidirectional_links(edges).select(
            flag_column, "forward", "code", "next", "cost"
        ),
        ["forward", "code"],
    )
    reached = compute_chain_bounds(
        links.rows.filter(flag_column),
        lambda improved: links.join(improved, F.expr("cost > value")),
    )
    price_bounds = reached.groupBy("code").agg(
        F.expr("min(value) FILTER (WHERE forward) AS floor"),
        F.expr("-min(value) FILTER (WHERE NOT forward) AS ceiling"),
    )
    is_on_marked_chain = (
        f"{flag_column} OR price > origin_floor OR price < destination_ceiling"
    )
    return (
        join_endpoints(valid_edges, price_bounds, "left")
        .filter(is_on_marked_chain)
        .select(*edges.columns)
    )
