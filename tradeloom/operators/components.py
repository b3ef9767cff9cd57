"""Connected components, strongly connected components and community detection."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.operators.edges import drop_nulls
from tradeloom.operators.graph import (
    distinct_vertices,
    encode_vertices,
    join_endpoints,
    vertex_degrees,
)
from tradeloom.operators.kernels import factorize_endpoints, compute_strong_components
from tradeloom.operators.lineage import (
    checkpoint,
    converge,
    save_with_metrics,
    union_all,
    written,
)
from tradeloom.operators.propagation import propagate_min_values
from tradeloom.operators.skew import JoinTable, apply_to_small_groups, find_hot_keys
from tradeloom.operators.windows import number_rows, with_group_totals
from tradeloom.schemas import ROUTE_COLUMNS

MAX_TASK_LINKS = 200_000

_LABEL_CHECKPOINT_INTERVAL = 5


def find_component_roots(links: DataFrame) -> DataFrame:
    """Map each `member` of the two-column edge list `links` to the `smallest` value in its connected component.

    Component roots have no row of their own. Large-star and small-star steps (Kiveris et al., 2014)
    alternate until every component is a star. This converges in a logarithmic number of iterations even
    on a long chain, and the number of links never grows.
    """

    def contract_stars(pairs: DataFrame) -> DataFrame:
        hot_keys = find_hot_keys(pairs, ["high"], ["low"])
        bidirectional = pairs.selectExpr(
            "stack(2, high, low, low, high) AS (vertex, neighbour)"
        )
        large_star = (
            with_group_totals(
                bidirectional, ["vertex"], hot_keys, lowest=F.min("neighbour")
            )
            .filter("neighbour > vertex")
            .selectExpr(
                "neighbour AS high",
                "least(vertex, lowest) AS low",
                "lowest < vertex AS moved",
            )
        )
        small_star = with_group_totals(
            large_star, ["high"], hot_keys, lowest=F.min("low")
        ).selectExpr(
            "if(low = lowest, high, low) AS high",
            "lowest AS low",
            "moved OR low != lowest AS moved",
        )
        return small_star.groupBy("high", "low").agg(F.bool_or("moved").alias("moved"))

    ordered_pairs = (
        links.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    return converge(
        checkpoint(ordered_pairs.distinct()), contract_stars, "moved"
    ).selectExpr("high AS member", "low AS smallest")


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each vertex's `market` (the smallest code in its weakly connected component) and the component size."""
    routes = checkpoint(
        drop_nulls(edges, *ROUTE_COLUMNS)
        .groupBy(*ROUTE_COLUMNS)
        .agg(F.count("*").alias("edges"))
    )
    out_edge_counts = routes.selectExpr(
        "stack(2, origin, edges, destination, 0L) AS (member, edges)"
    )
    members = checkpoint(
        out_edge_counts.groupBy("member")
        .agg(F.sum("edges").alias("edges"))
        .join(find_component_roots(routes.select(*ROUTE_COLUMNS)), "member", "left")
        .selectExpr("member AS code", "coalesce(smallest, member) AS market", "edges")
    )
    return with_group_totals(
        members, ["market"], vertex_count=F.count("*"), edge_count=F.sum("edges")
    ).drop("edges")


def find_strongly_connected_components(
    edges: DataFrame, max_task_links: int = MAX_TASK_LINKS
) -> DataFrame:
    """Return each vertex's `circle` (the smallest code in its strongly connected component) and the component size.

    Each vertex is labeled with its minimum ancestor ID and minimum descendant ID. If the two are equal,
    that ID identifies its component. Otherwise it can only share a component with vertices that have the
    same label, which splits the graph into subgraphs. Subgraphs with at most `max_task_links` links are
    solved within a task, and larger ones are split again. High-degree vertices get the lowest IDs, so
    large components are resolved first.
    """
    routes = checkpoint(
        drop_nulls(edges, *ROUTE_COLUMNS).select(*ROUTE_COLUMNS).distinct()
    )
    degree_order = [F.desc(F.least("buyers", "sellers")), F.xxhash64("code"), "code"]
    vertex_ids = number_rows(vertex_degrees(routes), degree_order, "vertex_id").select(
        "code", "vertex_id"
    )
    links = checkpoint(
        encode_vertices(routes.filter("origin != destination"), vertex_ids).toDF(
            *ROUTE_COLUMNS
        )
    )

    resolved = []
    while True:
        labels = _propagate_min_labels(links)
        is_resolved = F.expr("label.ancestor = label.descendant")
        internal_links = join_endpoints(links, labels.filter(~is_resolved)).filter(
            "origin_label = destination_label"
        )
        subgraphs = written(
            internal_links.selectExpr(*ROUTE_COLUMNS, "origin_label AS piece")
        )
        sized_subgraphs = with_group_totals(subgraphs, ["piece"], links=F.count("*"))
        sized_subgraphs, metrics = save_with_metrics(
            sized_subgraphs, total="count(*)", largest="max(links)"
        )
        resolved.append(
            labels.filter(is_resolved).selectExpr(
                "code AS vertex_id", "label.ancestor AS component"
            )
        )
        resolved.append(
            _solve_small_subgraphs(
                sized_subgraphs.filter(F.col("links") <= max_task_links),
                metrics["total"],
            )
        )
        if (metrics["largest"] or 0) <= max_task_links:
            break
        links = sized_subgraphs.filter(F.col("links") > max_task_links).select(
            *ROUTE_COLUMNS
        )

    assignments = vertex_ids.join(union_all(resolved), "vertex_id", "left")
    members = checkpoint(
        assignments.selectExpr("code", "coalesce(component, vertex_id) AS component")
    )
    return with_group_totals(
        members, ["component"], circle=F.min("code"), vertex_count=F.count("*")
    ).drop("component")


def _solve_small_subgraphs(subgraphs: DataFrame, total_links: int) -> DataFrame:
    """Find strongly connected components in small subgraphs. They are disjoint, so a task solves many as one graph."""

    def solve_batch(links: pa.Table) -> pa.Table:
        vertices, origins, destinations = factorize_endpoints(links)
        components = vertices.take(
            compute_strong_components(len(vertices), origins, destinations)
        )
        return pa.table({"vertex_id": vertices, "component": components})

    return apply_to_small_groups(
        subgraphs,
        "piece",
        total_links,
        solve_batch,
        "vertex_id bigint, component bigint",
    )


def _propagate_min_labels(links: DataFrame) -> DataFrame:
    """Return a `label` per vertex holding its minimum ancestor and descendant IDs, including the vertex itself."""
    join_keys = ["forward", "code"]
    stack_sql = "stack(2, true, origin, destination, false, destination, origin) AS (forward, code, next)"
    bidirectional = JoinTable(links.selectExpr(stack_sql), join_keys)

    def send_messages(updated: DataFrame) -> DataFrame:
        return bidirectional.join(updated, F.expr("value < next")).selectExpr(
            "forward", "next AS code", "value", "hops"
        )

    initial_values = distinct_vertices(links).selectExpr(
        "explode(array(true, false)) AS forward", "code", "code AS value"
    )
    min_values = propagate_min_values(initial_values, join_keys, send_messages)
    label = F.struct(
        F.expr("min(value) FILTER (WHERE forward) AS ancestor"),
        F.expr("min(value) FILTER (WHERE NOT forward) AS descendant"),
    )
    return min_values.groupBy("code").agg(label.alias("label"))


def detect_communities(edges: DataFrame, steps: int) -> DataFrame:
    """Return each vertex's community (`bloc`) and its size after `steps` iterations of synchronous label propagation.

    A vertex casts one vote for its own label and one per incident edge, in either direction, for the neighbor's
    label. Ties go to the smallest label. Votes are pre-aggregated before being shuffled to high-degree vertices.
    """
    bidirectional = edges.filter("origin != destination").selectExpr(
        "stack(4, origin, destination, destination, origin, origin, origin, destination, destination) AS (code, voter)"
    )
    weight = F.expr("if(code = voter, 1, count(*)) AS votes")
    weighted_edges = JoinTable(
        bidirectional.groupBy("code", "voter").agg(weight), ["code"]
    )
    labels = weighted_edges.rows.filter("code = voter").selectExpr(
        "code", "code AS bloc"
    )
    for step in range(1, steps + 1):
        votes = (
            weighted_edges.join(labels)
            .groupBy("voter", "bloc")
            .agg(F.sum("votes").alias("votes"))
        )
        labels = votes.groupBy(F.col("voter").alias("code")).agg(
            F.expr("min(struct(-votes, bloc)).bloc AS bloc")
        )
        if step % _LABEL_CHECKPOINT_INTERVAL == 0 or step == steps:
            labels = checkpoint(labels)
    return with_group_totals(labels, ["bloc"], bloc_size=F.count("*"))
