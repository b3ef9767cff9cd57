"""Exact loop statistics for graphs too dense to enumerate their loops."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.prices import from_cents
from tradeloom.operators.graph import distinct_vertices, join_endpoints
from tradeloom.operators.lineage import checkpoint, save_with_metrics
from tradeloom.operators.price_index import (
    cumulative_edge_count_sql,
    next_price_sql,
    build_price_pages,
)
from tradeloom.operators.propagation import propagate_min_values
from tradeloom.operators.skew import (
    HotKeys,
    JoinTable,
    aggregate_groups,
    find_hot_keys,
    lookup_join,
    transform_groups,
)
from tradeloom.operators.windows import (
    group_aggregate,
    running_aggregate,
    with_window_aggregates,
)
from tradeloom.schemas import EDGE_COLUMNS, PRICE_TYPE, ROUTE_COLUMNS
from tradeloom.session import get_shuffle_partitions

# Each route of a circuit, with the range of middle prices covered by one of its index pages. Each joined row is
# restricted to the intersection of its three ranges, so a circuit's rows cover each possible middle price once.
_TRIANGLE_LEGS = (
    ("middle", "via_1", "via_2", "entry.prices[0]", "element_at(entry.prices, -1) + 1"),
    ("opening", "root", "via_1", "entry.prices[0]", "entry.high"),
    ("closing", "via_2", "root", "entry.low", "least(entry.high, entry.route_top)"),
)


def count_round_trips(edges: DataFrame) -> DataFrame:
    """Return the two-hop loop count and maximum spread for each `root` and `partner`.

    Both directions of a vertex pair are sorted together by price, and a running sum gives the number of
    lower-priced outbound edges for each return edge. This avoids a self-join on edges.
    """
    pair_keys = ["first", "second"]
    valid_edges = edges.filter("price > 0 AND origin != destination").withColumns(
        {"first": F.least(*ROUTE_COLUMNS), "second": F.greatest(*ROUTE_COLUMNS)}
    )
    levels = valid_edges.groupBy(*pair_keys, "price").agg(
        F.expr("count_if(origin < destination) AS there"),
        F.expr("count_if(origin > destination) AS back"),
    )
    running_totals = {
        "there_upto": running_aggregate("sum", "there"),
        "back_upto": running_aggregate("sum", "back"),
    }
    cumulative_counts = with_window_aggregates(
        levels,
        pair_keys,
        ["price"],
        find_hot_keys(valid_edges, pair_keys),
        **running_totals,
    )

    def aggregate_direction(
        root: str, partner: str, outbound: str, inbound: str
    ) -> Column:
        max_spread = F.expr(
            f"max(if({inbound} > 0, price, NULL)) - min(if({outbound} > 0, price, NULL))"
        )
        return F.struct(
            F.col(root).alias("root"),
            F.col(partner).alias("partner"),
            F.expr(f"sum({inbound} * ({outbound}_upto - {outbound})) AS loop_count"),
            max_spread.cast(PRICE_TYPE).alias("widest_spread"),
        )

    both_directions = F.array(
        aggregate_direction("first", "second", "there", "back"),
        aggregate_direction("second", "first", "back", "there"),
    )
    return (
        cumulative_counts.groupBy(*pair_keys)
        .agg(both_directions.alias("trips"))
        .select(F.inline("trips"))
        .filter("loop_count > 0")
    )


def find_route_triangles(routes: DataFrame) -> DataFrame:
    """Return each directed cycle `a` -> `b` -> `c` -> `a` in the distinct `routes` exactly once.

    Each triangle is built from its lowest-degree vertex. A vertex has at most sqrt(2 * route count)
    higher-degree neighbours, which avoids generating every pair of a hub's routes.
    """
    degrees = (
        routes.selectExpr("explode(array(origin, destination)) AS code")
        .groupBy("code")
        .count()
    )
    is_ascending = F.expr("(origin_count, origin) < (destination_count, destination)")
    ranked = checkpoint(
        join_endpoints(routes, degrees).select(
            *ROUTE_COLUMNS, is_ascending.alias("uphill")
        )
    )
    outgoing = ranked.filter("uphill").selectExpr("origin AS a", "destination AS b")
    incoming = ranked.filter("NOT uphill").selectExpr("origin AS c", "destination AS a")
    connecting = ranked.selectExpr("origin AS b", "destination AS c")
    return outgoing.join(incoming, "a").join(connecting, ["b", "c"], "left_semi")


def count_triangle_loops(edges: DataFrame) -> DataFrame:
    """Count the three-hop loops on each circuit `root` -> `via_1` -> `via_2`.

    For each price on the middle route, its edge count is multiplied by the counts of lower-priced edges on
    the first route and higher-priced edges on the last. Both counts are looked up in the price index.
    """
    pages = build_price_pages(edges)
    index = JoinTable(
        pages.select(
            *ROUTE_COLUMNS, F.struct(*pages.drop(*ROUTE_COLUMNS).columns).alias("entry")
        ),
        ROUTE_COLUMNS,
    )
    circuits = checkpoint(
        find_route_triangles(index.rows.filter("entry.page = 0").select(*ROUTE_COLUMNS))
        .selectExpr("stack(3, a, b, c, b, c, a, c, a, b) AS (root, via_1, via_2)")
        .repartition(
            get_shuffle_partitions(edges.sparkSession), "root", "via_1", "via_2"
        )
        .selectExpr("*", "0L AS low", "CAST(NULL AS bigint) AS high")
    )
    hot_keys = index.crowded_keys(
        circuits.selectExpr("root AS origin", "via_1 AS destination")
    )
    for leg, origin, destination, low_sql, high_sql in _TRIANGLE_LEGS:
        keyed_circuits = circuits.withColumns(
            {"origin": F.col(origin), "destination": F.col(destination)}
        )
        low = F.expr(f"greatest(low, {low_sql})")
        high = F.expr(f"least(high, {high_sql})")
        joined = index.join(keyed_circuits, low < high, crowded=hot_keys)
        circuits = joined.withColumns({"low": low, "high": high}).withColumnRenamed(
            "entry", leg
        )
    loop_count_sql = (
        "CAST(middle.counts[i + 1] - middle.counts[i] AS decimal(38,0))"
        f" * {cumulative_edge_count_sql('p - 1', 'opening')} * (closing.route_edges - {cumulative_edge_count_sql('p', 'closing')})"
    )
    counts_per_price_sql = f"transform(middle.prices, (p, i) -> if(p >= low AND p < high, {loop_count_sql}, 0))"
    loop_count = F.expr(
        f"sum(aggregate({counts_per_price_sql}, CAST(0 AS decimal(38,0)), (sum, part) -> sum + part)) AS loop_count"
    )
    return (
        circuits.groupBy("root", "via_1", "via_2")
        .agg(loop_count)
        .filter("loop_count > 0")
    )


def compute_short_loop_counts(edges: DataFrame) -> DataFrame:
    """Return each distinct edge with its number of `copies` and its `two_hop_loops` and `three_hop_loops` per copy.

    A circuit's routes are sorted together by price. Running totals count the other routes' edges, and their
    increasing-price edge pairs, below and above each price. This avoids a self-join on edges.
    """
    level_keys = [*ROUTE_COLUMNS, "price"]
    distinct_edges, metrics = save_with_metrics(
        aggregate_groups(edges, EDGE_COLUMNS, F.count("*").alias("copies")),
        rows="count(*)",
    )
    valid_edges = distinct_edges.filter("price > 0 AND origin != destination")
    levels = checkpoint(
        aggregate_groups(valid_edges, level_keys, F.sum("copies").alias("edges"))
    )
    routes = checkpoint(
        levels.groupBy(*ROUTE_COLUMNS).agg(F.sum("edges").alias("edges"))
    )

    # Two edges in opposite directions form a loop unless their prices are equal.
    swapped_endpoints = {"origin": F.col("destination"), "destination": F.col("origin")}
    reverse_routes = routes.withColumns({**swapped_endpoints, "two": F.col("edges")})
    reverse_counts = lookup_join(
        levels.drop("edges"), reverse_routes, ROUTE_COLUMNS, row_count=metrics["rows"]
    )
    tie_corrections = levels.withColumns({**swapped_endpoints, "two": -F.col("edges")})
    partial_counts = reverse_counts.unionByName(tie_corrections).unionByName(
        _count_triangle_loops_per_level(levels, routes), allowMissingColumns=True
    )
    sums = F.sum("two").alias("two"), F.sum("three").alias("three")
    counts = aggregate_groups(
        checkpoint(partial_counts.drop("edges")), level_keys, *sums
    )
    return lookup_join(
        distinct_edges, counts, level_keys, "left", row_count=metrics["rows"]
    ).selectExpr(
        *distinct_edges.columns,
        "zeroifnull(two) AS two_hop_loops",
        "zeroifnull(three) AS three_hop_loops",
    )


def _count_triangle_loops_per_level(levels: DataFrame, routes: DataFrame) -> DataFrame:
    """Count the loops (`three`) through a single edge for each route, price and triangle."""
    triangles = find_route_triangles(routes.select(*ROUTE_COLUMNS))
    sides = triangles.selectExpr(
        "*", "stack(3, a, b, b, c, c, a) AS (origin, destination)"
    )
    triangle_levels = JoinTable(sides, ROUTE_COLUMNS).join_skewed(levels)
    return transform_groups(
        triangle_levels, triangles.columns, _aggregate_triangle_counts, growth=3
    )


def _aggregate_triangle_counts(met: DataFrame, heavy: HotKeys) -> DataFrame:
    """Compute per-edge loop counts from `met`, the price levels joined to their triangles `a` -> `b` -> `c`."""
    vertex_columns = ["a", "b", "c"]
    rotations = [vertex_columns[shift:] + vertex_columns[:shift] for shift in range(3)]
    side_counts = (
        F.expr(f"sum(if(origin = {vertex}, edges, 0)) AS from_{vertex}")
        for vertex in vertex_columns
    )
    counts = met.groupBy(*vertex_columns, "price").agg(*side_counts)

    def count_below_sql(vertex: str) -> str:
        return f"(upto_{vertex} - from_{vertex})"

    def count_above_sql(vertex: str) -> str:
        return f"(all_{vertex} - upto_{vertex})"

    edge_aggregates, pair_aggregates = {}, {}
    for first, second, third in rotations:
        edge_aggregates |= {
            f"upto_{first}": running_aggregate("sum", f"from_{first}"),
            f"all_{first}": group_aggregate("sum", f"from_{first}"),
        }
        pairs_ending = f"from_{third} * {count_below_sql(second)}"
        pairs_starting = f"from_{second} * {count_above_sql(third)}"
        pair_aggregates[f"ended_{first}"], pair_aggregates[f"started_{first}"] = (
            running_aggregate("sum", pairs_ending),
            running_aggregate("sum", pairs_starting),
        )
        pair_aggregates[f"pairs_{first}"] = group_aggregate("sum", pairs_starting)
    for aggregates in (edge_aggregates, pair_aggregates):
        counts = with_window_aggregates(
            counts, vertex_columns, ["price"], heavy, **aggregates
        )

    def build_side_sql(first: str, second: str, third: str) -> str:
        loops_opened = f"pairs_{first} - started_{first}"
        loops_closed = f"ended_{first} - from_{third} * {count_below_sql(second)}"
        return f"{first}, {second}, from_{first}, {loops_opened} + {count_below_sql(third)} * {count_above_sql(second)} + {loops_closed}"

    stack_sql = f"stack(3, {', '.join(build_side_sql(*rotation) for rotation in rotations)}) AS (origin, destination, edges, three)"
    return counts.selectExpr("price", stack_sql).filter("edges > 0")


def compute_rising_reachability(edges: DataFrame) -> DataFrame:
    """Return the minimum final price and hop count for each `root` and `tip` connected by an increasing-price path.

    Only the minimum arrival price is kept for each pair, since it allows every extension that a higher one does.
    Removing a cycle from an increasing-price walk keeps it increasing, so visited vertices need not be tracked.
    """
    pages = _build_price_page_table(edges)
    reached = _propagate_min_arrival_prices(
        pages.rows.selectExpr("tip AS root", "tip", "0L AS value").distinct(),
        ["root"],
        pages,
        "destination != root",
        next_price_sql("value"),
    )
    lowest_price = from_cents(F.col("value")).alias("lowest_price")
    return reached.filter("tip != root").select("root", "tip", lowest_price, "min_hops")


def summarize_loop_roots(edges: DataFrame) -> DataFrame:
    """Return the minimum hop count and maximum spread of the loops rooted at each vertex, or nulls if it has none.

    A route's lowest-priced edge opens every loop that a higher-priced one does, with a wider spread, so only
    one search starts from each route. On returning to the root, a search records the closing route's
    maximum price, negated so that the same minimum aggregation applies.
    """
    pages = _build_price_page_table(edges)
    routes = pages.rows.filter("page = 0")
    max_inbound_prices = routes.groupBy(F.col("destination").alias("root")).agg(
        F.max("route_top").alias("dearest_in")
    )
    opening_edges = routes.selectExpr(
        "tip AS root",
        "prices[0] AS opening",
        "destination AS tip",
        "prices[0] AS value",
    )
    reached = _propagate_min_arrival_prices(
        checkpoint(
            lookup_join(opening_edges, max_inbound_prices, ["root"]).filter(
                "opening < dearest_in"
            )
        ),
        ["root", "opening", "dearest_in"],
        pages,
        "tip != root AND value < dearest_in",
        f"if(destination = root, -route_top, {next_price_sql('value')})",
    )
    loop_stats = (
        reached.filter("tip = root")
        .groupBy(F.col("root").alias("code"))
        .agg(
            F.expr("min(min_hops) + 1 AS min_hops"),
            from_cents(F.expr("max(-value - opening)")).alias("widest_spread"),
        )
    )
    return distinct_vertices(edges).join(loop_stats, "code", "left")


def _build_price_page_table(edges: DataFrame) -> JoinTable:
    return JoinTable(
        build_price_pages(edges).drop("counts").withColumnRenamed("origin", "tip"),
        ["tip"],
    )


def _propagate_min_arrival_prices(
    initial_state: DataFrame,
    search_keys: Sequence[str],
    pages: JoinTable,
    route_filter: str,
    value_sql: str,
) -> DataFrame:
    """Propagate minimum arrival prices along routes that match `route_filter` and have a higher-priced edge."""
    join_condition = F.expr(
        f"low <= value AND value < least(high, route_top) AND {route_filter}"
    )

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        joined = pages.join_skewed(frontier, join_condition)
        return joined.selectExpr(
            *search_keys, "destination AS tip", f"{value_sql} AS value", "hops"
        )

    return propagate_min_values(initial_state, [*search_keys, "tip"], expand_frontier)
