"""Vertex centrality measures: value-weighted PageRank and betweenness."""

import itertools

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.operators.edges import drop_nulls
from tradeloom.operators.kernels import compute_matrix_betweenness, factorize_endpoints
from tradeloom.operators.lineage import (
    checkpoint,
    iterate,
    save_with_metrics,
    union_all,
    written,
)
from tradeloom.operators.skew import JoinTable, apply_to_small_groups, lookup_join
from tradeloom.operators.windows import with_group_totals
from tradeloom.schemas import ROUTE_COLUMNS

MAX_MATRIX_VERTICES = 512

_PAGE_RANK_CHECKPOINT_INTERVAL = 5


def compute_page_rank(edges: DataFrame, steps: int, damping: float) -> DataFrame:
    """Compute each vertex's PageRank `score` after `steps` iterations, weighting edges by price times quantity.

    In each iteration, every vertex receives the same base score: the teleport term plus the redistributed
    score of dangling vertices. The final score is thus the sum of all base scores, each multiplied by the `flow`
    that a unit base score yields over the remaining iterations. Flows need no global aggregate, so several
    iterations run as one job. The base scores are derived afterwards from the constraint that scores sum to 1.
    """
    transitions = JoinTable(_compute_sales_shares(edges), ["code"])
    state, flow_totals = save_with_metrics(
        transitions.rows.filter("code = buyer").selectExpr("code", "1D AS flow_0"),
        flow_0="sum(flow_0)",
    )
    if flow_totals["flow_0"] is None:
        return state.toDF("code", "score")

    checkpoints = [state]
    for batch in itertools.batched(range(1, steps + 1), _PAGE_RANK_CHECKPOINT_INTERVAL):
        for step in batch:
            previous_flows = (
                F.expr(f"sum(if(code = buyer, flow_{k}, 0)) AS flow_{k}")
                for k in range(batch[0], step)
            )
            flow = F.expr(f"{damping}D * sum(flow_{step - 1} * share) AS flow_{step}")
            state = (
                transitions.join(state)
                .groupBy(F.col("buyer").alias("code"))
                .agg(*previous_flows, flow)
            )
        state, metrics = save_with_metrics(
            state, **{f"flow_{step}": f"sum(flow_{step})" for step in batch}
        )
        checkpoints.append(state)
        flow_totals |= metrics

    base_scores: list[float] = []
    for _ in range(steps + 1):
        propagated_mass = sum(
            base_score * flow_totals[f"flow_{lag}"]
            for lag, base_score in enumerate(base_scores, 1)
        )
        base_scores.insert(0, (1 - propagated_mass) / flow_totals["flow_0"])
    terms = {
        f"flow_{lag}": f"{base_score}D * flow_{lag}"
        for lag, base_score in enumerate(base_scores)
    }
    partial_scores = (
        df.selectExpr("code", " + ".join(map(terms.get, df.columns[1:])) + " AS score")
        for df in checkpoints
    )
    return union_all(partial_scores).groupBy("code").agg(F.sum("score").alias("score"))


def _compute_sales_shares(edges: DataFrame) -> DataFrame:
    """Compute the `share` of each vertex's sales per `buyer`, adding a zero-weight self-loop to every vertex."""
    weighted_edges = edges.filter(
        "price > 0 AND quantity > 0 AND origin != destination"
    ).selectExpr(
        "stack(3, origin, destination, double(price) * quantity, origin, origin, 0D, destination, destination, 0D) "
        "AS (code, buyer, weight)"
    )
    routes = checkpoint(
        weighted_edges.groupBy("code", "buyer").agg(F.sum("weight").alias("weight"))
    )
    sales = with_group_totals(routes, ["code"], sold=F.sum("weight"))
    return sales.selectExpr("code", "buyer", "if(sold = 0, 0, weight / sold) AS share")


def compute_betweenness(
    edges: DataFrame, by: str, max_matrix_vertices: int = MAX_MATRIX_VERTICES
) -> DataFrame:
    """Compute exact, unnormalized `betweenness` per `code` in each `by` group's graph, omitting zero scores.

    Parallel edges are deduplicated. Both implementations follow Brandes (2001): count shortest paths
    from every source, then accumulate dependencies in reverse. Graphs with at most `max_matrix_vertices`
    vertices are solved with in-memory matrices within a task; larger graphs use distributed joins.
    """
    distinct_edges = (
        drop_nulls(edges, by)
        .filter("origin != destination")
        .select(by, *ROUTE_COLUMNS)
        .distinct()
    )
    links, link_metrics = save_with_metrics(distinct_edges, links="count(*)")
    vertex_counts = (
        links.selectExpr(by, "explode(array(origin, destination)) AS code")
        .distinct()
        .groupBy(by)
        .count()
    )
    large_graphs, large_metrics = save_with_metrics(
        vertex_counts.filter(F.col("count") > max_matrix_vertices).select(by),
        graphs="count(*)",
    )

    small_graph_links = (
        lookup_join(links, large_graphs, [by], "left_anti")
        if large_metrics["graphs"]
        else links
    )
    result = _betweenness_by_matrices(small_graph_links, by, link_metrics["links"])
    if large_metrics["graphs"]:
        result = result.unionByName(
            _betweenness_by_joins(
                lookup_join(links, large_graphs, [by], "left_semi"), by
            )
        )
    return result.filter("betweenness > 0")


def _betweenness_by_matrices(links: DataFrame, by: str, link_count: int) -> DataFrame:
    def solve_batch(batch: pa.Table) -> pa.Table:
        remaining, results = batch.sort_by(by), []
        for size in remaining[by].value_counts().field("counts").to_pylist():
            graph = remaining[:size]
            remaining = remaining[size:]
            codes, origins, destinations = factorize_endpoints(graph)
            scores = compute_matrix_betweenness(len(codes), origins, destinations)
            results.append(
                pa.table(
                    {
                        by: pa.repeat(graph[by][0], len(codes)),
                        "code": codes,
                        "betweenness": scores,
                    }
                )
            )
        return pa.concat_tables(results).combine_chunks()

    schema = links.selectExpr(
        by, "origin AS code", "0D AS betweenness"
    ).schema.toNullable()
    return apply_to_small_groups(links, by, link_count, solve_batch, schema)


def _betweenness_by_joins(links: DataFrame, by: str) -> DataFrame:
    pair_keys = [by, "source", "code"]
    forward = JoinTable(
        links.selectExpr(by, "origin AS code", "destination AS next"), [by, "code"]
    )
    backward = JoinTable(
        links.selectExpr(by, "destination AS code", "origin AS next"), [by, "code"]
    )
    levels = [
        forward.rows.selectExpr(by, "code AS source", "next AS code", "1D AS paths")
    ]

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        successors = forward.join_skewed(frontier, F.expr("next != source"))
        candidates = successors.selectExpr(by, "source", "next AS code", "paths")
        return (
            candidates.groupBy(*pair_keys)
            .agg(F.sum("paths").alias("paths"))
            .join(union_all(levels), pair_keys, "left_anti")
        )

    for level in iterate(levels[0], expand_frontier):
        levels.append(level)

    dependencies = [levels.pop().withColumn("dependency", F.lit(0.0))]
    for level in reversed(levels):
        predecessors = backward.join_skewed(dependencies[-1])
        contributions = predecessors.selectExpr(
            by, "source", "next AS code", "(1 + dependency) / paths AS pull"
        )
        accumulated = level.join(
            contributions.groupBy(*pair_keys).agg(F.sum("pull").alias("pull")),
            pair_keys,
            "left",
        )
        dependencies.append(
            written(
                accumulated.selectExpr(
                    *pair_keys, "paths", "paths * coalesce(pull, 0) AS dependency"
                )
            )
        )
    return (
        union_all(dependencies)
        .groupBy(by, "code")
        .agg(F.sum("dependency").alias("betweenness"))
    )
