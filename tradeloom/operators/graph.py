"""Operators on a directed multigraph: vertices keyed by `code`, and edges from `origin` to `destination`.

Codes are matched exactly, and null endpoints are not treated as vertices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.trades import explode_endpoints
from tradeloom.operators.skew import (
    HotKeys,
    find_hot_keys,
    lookup_join,
    save_and_check_broadcast,
)
from tradeloom.operators.windows import number_rows
from tradeloom.schemas import ROUTE_COLUMNS


def find_hot_vertices(edges: DataFrame) -> HotKeys:
    """Find the hot keys in the `origin` and `destination` columns."""
    return find_hot_keys(edges, ["origin"], ["destination"])


def join_endpoints(
    edges: DataFrame, vertices: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join both endpoints of each edge to `vertices`, adding each property `x` as `origin_x` and `destination_x`."""
    materialized, can_broadcast = save_and_check_broadcast(vertices, joins_per_job=2)
    vertices, hot_keys = (
        (F.broadcast(materialized), [])
        if can_broadcast
        else (materialized, find_hot_vertices(edges))
    )
    joined = edges
    for endpoint in ROUTE_COLUMNS:
        column_names = (
            endpoint if name == "code" else f"{endpoint}_{name}"
            for name in vertices.columns
        )
        joined = lookup_join(
            joined, vertices.toDF(*column_names), [endpoint], how, hot_keys
        )
    return joined.select(*dict.fromkeys(edges.columns + joined.columns))


def distinct_vertices(edges: DataFrame) -> DataFrame:
    """Return the distinct non-null edge endpoints as `code`."""
    return (
        edges.select(F.explode(F.array(*ROUTE_COLUMNS)).alias("code"))
        .filter("code IS NOT NULL")
        .distinct()
    )


def find_new_vertices(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming vertices that are not in `existing`, deduplicated by code."""
    return (
        incoming.filter("code IS NOT NULL")
        .dropDuplicates(["code"])
        .join(existing.select("code"), "code", "left_anti")
    )


def append_edges(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union both edge tables without deduplicating, filling missing columns with nulls."""
    return existing.unionByName(incoming, allowMissingColumns=True)


def match_endpoints(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Keep edges whose endpoints both exist in `vertices`."""
    return join_endpoints(edges, vertices.select("code"), "left_semi")


def build_triplets(
    edges: DataFrame, vertices: DataFrame, default: object = None
) -> DataFrame:
    """Return every edge with the properties of both endpoints.

    `default` fills the properties of a missing vertex; null properties of an existing vertex stay null.
    """
    properties = [name for name in vertices.columns if name != "code"]
    joined = join_endpoints(
        edges, vertices.select("code", F.struct(*properties).alias("vertex")), "left"
    )

    def get_property(endpoint: str, name: str) -> Column:
        vertex = F.col(f"{endpoint}_vertex")
        return (
            F.when(vertex.isNull(), F.lit(default))
            .otherwise(vertex[name])
            .alias(f"{endpoint}_{name}")
        )

    return joined.select(
        *edges.columns,
        *(
            get_property(endpoint, name)
            for endpoint in ROUTE_COLUMNS
            for name in properties
        ),
    )


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """Count each vertex's edges and distinct neighbours in both directions. Neighbours exclude the vertex itself."""
    routes = edges.groupBy(*ROUTE_COLUMNS).agg(F.count("*").alias("edges"))
    endpoints = routes.select(
        "edges", F.expr("origin != destination AS partner"), explode_endpoints("code")
    )
    return (
        endpoints.filter("code IS NOT NULL")
        .groupBy("code")
        .agg(
            F.expr("sum(if(sells, edges, 0)) AS out_edges"),
            F.expr("sum(if(sells, 0, edges)) AS in_edges"),
            F.expr("count_if(partner AND sells) AS buyers"),
            F.expr("count_if(partner AND NOT sells) AS sellers"),
        )
    )


def build_vertex_dictionary(vertices: DataFrame, start_id: int = 1) -> DataFrame:
    """Build a lookup table that maps codes to consecutive `vertex_id`s in code point order.

    Consecutive IDs avoid the collisions that 64-bit hashes start to produce at a few billion vertices.
    """
    return number_rows(vertices.select("code"), ["code"], "vertex_id", start_id)


def encode_vertices(edges: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Replace each edge's endpoint codes with `origin_id` and `destination_id`."""
    return join_endpoints(
        edges, dictionary.selectExpr("code", "vertex_id AS id"), "left"
    ).drop(*ROUTE_COLUMNS)


def decode_vertices(
    df: DataFrame, dictionary: DataFrame, columns: Sequence[str] = ROUTE_COLUMNS
) -> DataFrame:
    """Restore each code column in `columns` from its vertex ID in `<column>_id`."""
    hot_keys = find_hot_keys(df, *([f"{name}_id"] for name in columns))
    decoded = df
    for name in columns:
        codes = dictionary.selectExpr(f"vertex_id AS {name}_id", f"code AS {name}")
        decoded = lookup_join(decoded, codes, [f"{name}_id"], "left", hot_keys)
    return decoded.select(*df.columns, *columns)
