"""Operators for paths with strictly increasing unit prices.

A paths DataFrame has the columns

* `root` and `tip`: the first origin and the last destination,
* `hops` and `last_price`,
* `steps`: one struct per edge with its `origin`, its `price` and the columns named in `carry`,
* `copies`: the number of paths the row represents, because identical edges are deduplicated,
* `onward`: the number of higher-priced edges leaving the tip,

and the grouping columns `by`, which split the edges into independent graphs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.trades import explode_endpoints
from tradeloom.operators.edges import drop_nulls
from tradeloom.operators.lineage import checkpoint, save_with_metrics, union_all
from tradeloom.operators.skew import (
    HotKeys,
    JoinTable,
    find_hot_keys_and_count,
    is_hot_key,
    repartition_by_keys,
)
from tradeloom.operators.windows import (
    group_aggregate,
    running_aggregate,
    with_window_aggregates,
)
from tradeloom.schemas import ROUTE_COLUMNS

BAND_SIZE = 64
_MIN_PATHS_PER_TASK = 100
_MAX_PATHS_PER_TASK = 250_000


def rank_edges(
    edges: DataFrame, by: Sequence[str] = (), carry: Sequence[str] = ()
) -> DataFrame:
    """Rank the edges priced above 0 so that a tip's higher-priced outgoing edges can be found with an equi-join.

    Each vertex's outgoing and incoming edges are sorted together by descending price. This assigns each edge to
    a `band` of `BAND_SIZE` outgoing edges of its origin, and counts the higher-priced edges leaving its
    destination (`edge_onward`), which occupy the first bands there. A high-degree vertex is thus split across
    many small join keys, and a path is compared with at most one band of edges that it cannot follow.

    The same pass computes `cheapest_in` and `dearest_in`, the minimum and maximum prices into the origin, and
    `cheapest_out`, the minimum price out of the destination.
    """
    hot_keys, edge_count = find_hot_keys_and_count(
        edges, *([by] if by else []), *([*by, endpoint] for endpoint in ROUTE_COLUMNS)
    )
    if not by:
        return _compute_edge_ranks(edges, by, carry, hot_keys)
    # Each small graph is ranked within one partition, with no further shuffle. Each edge explodes into two rows.
    small_graphs = _compute_edge_ranks(
        repartition_by_keys(
            edges.filter(~is_hot_key(by, hot_keys)), by, 2 * edge_count
        ),
        by,
        carry,
        [],
    )
    return (
        small_graphs.union(
            _compute_edge_ranks(
                edges.filter(is_hot_key(by, hot_keys)), by, carry, hot_keys
            )
        )
        if hot_keys
        else small_graphs
    )


def _compute_edge_ranks(
    edges: DataFrame, by: Sequence[str], carry: Sequence[str], hot_keys: HotKeys
) -> DataFrame:
    step_columns = ["origin", "price", *carry]
    valid_edges = drop_nulls(edges, *by, *ROUTE_COLUMNS).filter("price > 0")
    endpoint_stats = with_window_aggregates(
        valid_edges.select(
            *by, "destination", *step_columns, explode_endpoints("vertex")
        ),
        [*by, "vertex"],
        [F.desc("price"), "sells"],
        hot_keys,
        sales=running_aggregate("sum", "int(sells)"),
        cheapest_in=group_aggregate("min", "if(sells, NULL, price)"),
        dearest_in=group_aggregate("max", "if(sells, NULL, price)"),
        cheapest_out=group_aggregate("min", "if(sells, price, NULL)"),
    )
    ranked = endpoint_stats.groupBy(*by, "destination", *step_columns).agg(
        F.expr("count_if(sells) AS edge_copies"),
        F.expr(f"(min(sales) FILTER (WHERE sells) - 1) div {BAND_SIZE} AS band"),
        F.expr("min(sales) FILTER (WHERE NOT sells) AS edge_onward"),
        F.expr("min(cheapest_in) FILTER (WHERE sells) AS cheapest_in"),
        F.expr("min(dearest_in) FILTER (WHERE sells) AS dearest_in"),
        F.expr("min(cheapest_out) FILTER (WHERE NOT sells) AS cheapest_out"),
    )
    return ranked.withColumn("step", F.struct(*step_columns)).drop(*step_columns)


def seed_paths(ranked: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Create a one-hop path for each edge from `rank_edges`, retaining its `extra_columns`."""
    return ranked.selectExpr(
        *extra_columns,
        "step.origin AS root",
        "destination AS tip",
        "1 AS hops",
        "step.price AS last_price",
        "array(step) AS steps",
        "edge_copies AS copies",
        "edge_onward AS onward",
    )


def build_successor_table(
    ranked: DataFrame,
    by: Sequence[str] = (),
    hops_per_job: int = 1,
    size_bytes: int | None = None,
) -> JoinTable:
    """Build a join table of the edges from `rank_edges` that can follow another edge, keyed by `by`, `tip` and `band`."""
    successors = ranked.filter("cheapest_in < step.price").selectExpr(
        *by,
        "step.origin AS tip",
        "band",
        "destination",
        "step",
        "edge_copies",
        "edge_onward",
    )
    return JoinTable(successors, [*by, "tip", "band"], hops_per_job, size_bytes)


def onward_bands() -> Column:
    """Return the bands containing the higher-priced edges that leave a path's tip. Requires `onward > 0`."""
    return F.expr(f"sequence(0L, (onward - 1) div {BAND_SIZE})")


def path_update_exprs() -> dict[str, str]:
    """Return SQL expressions for the columns that change when a path is extended by its joined edge."""
    return {
        "tip": "destination",
        "hops": "hops + 1",
        "last_price": "step.price",
        "steps": "array_append(steps, step)",
        "copies": "copies * edge_copies",
        "onward": "edge_onward",
    }


def extend_paths(paths: DataFrame, edges: JoinTable) -> DataFrame:
    """Extend each path by one hop along every higher-priced edge from `build_successor_table` that leaves its tip."""
    banded_paths = paths.filter("onward > 0").withColumn(
        "band", F.explode(onward_bands())
    )
    updates = path_update_exprs()
    joined = edges.join_skewed(banded_paths, F.expr("step.price > last_price"))
    return joined.selectExpr(
        *(f"{updates.get(name, name)} AS {name}" for name in paths.columns)
    )


def is_closed() -> Column:
    """Return whether a path has two or more hops and ends at its root."""
    return F.expr("hops >= 2 AND tip = root")


def is_open() -> Column:
    """Return whether a path ends at a vertex that it has not visited before."""
    return F.expr("NOT array_contains(steps.origin, tip)")


def filter_closed_paths(paths: DataFrame) -> DataFrame:
    """Return the paths that form loops."""
    return paths.filter(is_closed())


def filter_open_paths(paths: DataFrame) -> DataFrame:
    """Return the paths that are eligible for extension."""
    return paths.filter(is_open())


def repartition_paths(paths: DataFrame, path_count: int, edges: JoinTable) -> DataFrame:
    """Evenly repartition approximately `path_count` paths before a broadcast join with `edges`.

    A broadcast join does not shuffle the paths, so all extensions of one path would otherwise stay in one task.
    """
    if not edges.is_broadcast:
        return paths
    parallelism = paths.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        2,
        min(parallelism, path_count // _MIN_PATHS_PER_TASK),
        path_count // _MAX_PATHS_PER_TASK,
    )
    return paths.repartition(num_partitions, "steps", "tip")


def find_rising_chains(
    edges: DataFrame, max_hops: int, by: Sequence[str] = (), carry: Sequence[str] = ()
) -> DataFrame:
    """Return all paths of up to `max_hops` edges, with a `state` of 'open', 'closed' or 'revisit'.

    Only open paths are extended, so a path that revisits a vertex is included but not extended further.
    """
    ranked = checkpoint(rank_edges(edges, by, carry))
    successors = build_successor_table(ranked, by)
    levels = [seed_paths(ranked, by)]
    while len(levels) < max_hops:
        frontier, metrics = save_with_metrics(
            filter_open_paths(levels[-1]).filter("onward > 0"), paths="count(*)"
        )
        if not metrics["paths"]:
            break
        levels.append(
            extend_paths(
                repartition_paths(frontier, metrics["paths"], successors), successors
            )
        )
    state = F.when(is_closed(), "closed").when(is_open(), "open").otherwise("revisit")
    return union_all(levels).withColumn("state", state)


def profile_search(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the open paths and loops at each length, including paths that can never close."""
    ranked, metrics = save_with_metrics(
        rank_edges(edges.filter("origin != destination"), by), paths="count(*)"
    )
    successors = build_successor_table(ranked, by)
    levels = [seed_paths(ranked, by)]
    while metrics["paths"]:
        frontier = repartition_paths(
            levels[-1].filter("tip != root AND onward > 0"),
            metrics["paths"],
            successors,
        )
        extended = extend_paths(frontier, successors).filter(is_closed() | is_open())
        level, metrics = save_with_metrics(
            extended, paths="count_if(tip != root AND onward > 0)"
        )
        levels.append(level)
    return (
        union_all(levels)
        .groupBy(*by, "hops")
        .agg(
            F.expr("sum(if(tip = root, 0, copies)) AS open_paths"),
            F.expr("sum(if(tip = root, copies, 0)) AS loops"),
        )
    )
