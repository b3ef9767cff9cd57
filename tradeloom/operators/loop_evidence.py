"""Find one example loop per starting route, for graphs with too many loops to enumerate."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.prices import to_cents
from tradeloom.operators.lineage import (
    checkpoint,
    save_with_metrics,
    union_all,
    written,
)
from tradeloom.operators.price_index import next_price_sql, build_price_pages
from tradeloom.operators.skew import JoinTable, lookup_join
from tradeloom.schemas import ROUTE_COLUMNS

_SEARCH_KEYS = ("root", "partner", "dearest_in")


def find_shortest_loops(edges: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return the `hops` and `steps` of a shortest loop for each `root` and first destination (`partner`).

    Runs a breadth-first search from each route's lowest-priced edge, always taking the next higher price on a
    route, because a path arriving at a lower price can follow any edge that one at a higher price can. Only paths
    that improve on the lowest price seen at their tip are kept, so no path revisits a vertex. Each search stops
    at the first length that closes a loop. Price ties are broken by the smallest `carry` values.
    """
    edges = checkpoint(edges.select(*ROUTE_COLUMNS, "price", *carry))
    outgoing_pages = JoinTable(
        build_price_pages(edges).drop("counts").withColumnRenamed("origin", "tip"),
        ["tip"],
    )
    closing_pages = JoinTable(
        outgoing_pages.rows.withColumnRenamed("destination", "root"), ["tip", "root"]
    )
    routes = outgoing_pages.rows.filter("page = 0")
    max_incoming_prices = routes.groupBy(F.col("destination").alias("root")).agg(
        F.max("route_top").alias("dearest_in")
    )
    initial_paths = lookup_join(
        routes.withColumnRenamed("tip", "root"), max_incoming_prices, ["root"]
    ).selectExpr(
        "root",
        "destination AS partner",
        "dearest_in",
        "destination AS tip",
        "prices[0] AS value",
        "array(struct(root AS origin, prices[0] AS cents)) AS legs",
    )

    has_higher_price = "low <= value AND value < least(high, route_top)"
    append_leg_sql = f"array_append(legs, struct(tip AS origin, {next_price_sql('value')} AS cents)) AS legs"
    paths = checkpoint(initial_paths.filter("value < dearest_in"))
    visited = []
    loops = []
    while True:
        closed = closing_pages.join_skewed(paths, F.expr(has_higher_price)).selectExpr(
            "root", "partner", append_leg_sql
        )
        loops.append(
            checkpoint(
                closed.groupBy("root", "partner").agg(F.min("legs").alias("legs"))
            )
        )
        unresolved = checkpoint(
            lookup_join(paths, loops[-1].drop("legs"), ["root", "partner"], "left_anti")
        )
        visited.append(
            unresolved.selectExpr(
                "struct(root, partner, tip) AS place", "value AS earlier"
            )
        )
        candidates = (
            outgoing_pages.join_skewed(unresolved, F.expr(has_higher_price))
            .selectExpr(*_SEARCH_KEYS, "destination AS tip", append_leg_sql)
            .groupBy(*_SEARCH_KEYS, "tip")
            .agg(
                F.expr("min(struct(element_at(legs, -1).cents AS value, legs)) AS best")
            )
            .select(*_SEARCH_KEYS, "tip", "best.*")
        )
        is_dominated = F.expr("place = struct(root, partner, tip) AND earlier <= value")
        improved = candidates.filter("value < dearest_in").join(
            union_all(visited), is_dominated, "left_anti"
        )
        paths, metrics = save_with_metrics(improved, written, paths="count(*)")
        if not metrics["paths"]:
            return _resolve_legs_to_edges(union_all(loops), edges, carry)


def _resolve_legs_to_edges(
    loops: DataFrame, edges: DataFrame, carry: Sequence[str]
) -> DataFrame:
    """Join each loop's `legs` (origin and price pairs) back to `edges` to build its `steps`."""
    price_groups = edges.groupBy(
        *ROUTE_COLUMNS, to_cents(F.col("price")).alias("cents")
    )
    step_lookup = price_groups.agg(
        F.min(F.struct("origin", "price", *carry)).alias("step")
    )
    legs = loops.selectExpr("*", "posexplode(legs) AS (place, leg)").selectExpr(
        "root",
        "partner",
        "place",
        "leg.*",
        "coalesce(get(legs, place + 1).origin, root) AS destination",
    )
    return (
        lookup_join(legs, step_lookup, [*ROUTE_COLUMNS, "cents"])
        .groupBy("root", "partner")
        .agg(
            F.expr("int(count(*)) AS hops"),
            F.expr("sort_array(collect_list(struct(place, step))).step AS steps"),
        )
    )
