"""Price ladders: the edges of each directed route, sorted by price descending and then quantity descending."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.prices import to_amount, from_cents, to_cents
from tradeloom.operators.edges import filter_complete_edges, drop_nulls
from tradeloom.operators.skew import find_hot_keys
from tradeloom.operators.windows import (
    ROW_NUMBER,
    group_aggregate,
    running_aggregate,
    collect_sorted_arrays,
    collect_sorted_pages,
    top_per_group,
    with_window_aggregates,
)
from tradeloom.schemas import ROUTE_COLUMNS

# A KLL sketch of this size has a rank error of about 0.15%, and is exact for routes with fewer edges than this.
_QUANTILE_SKETCH_SIZE = 2000


def ladder_order(ties: Sequence[str] = ()) -> list[Column | str]:
    """Return the sort order within a ladder, with `ties` as tiebreaker columns."""
    return [F.desc("price"), F.desc("quantity"), *ties]


def sort_within_pairs(edges: DataFrame, ties: Sequence[str] = ()) -> DataFrame:
    """Sort edges by route, then in ladder order. A long ladder may span consecutive partitions."""
    return edges.orderBy(*ROUTE_COLUMNS, *ladder_order(ties))


def with_position(edges: DataFrame, ties: Sequence[str] = ()) -> DataFrame:
    """Add each edge's 1-based `position` in its ladder. Tied edges get consecutive positions."""
    return with_window_aggregates(
        edges, ROUTE_COLUMNS, ladder_order(ties), position=ROW_NUMBER
    )


def with_running_quantity(edges: DataFrame, ties: Sequence[str] = ()) -> DataFrame:
    """Add `position` and `running_quantity`, the ladder's cumulative quantity up to and including each edge."""
    return with_window_aggregates(
        edges,
        ROUTE_COLUMNS,
        ladder_order(ties),
        position=ROW_NUMBER,
        running_quantity=running_aggregate("sum", "quantity"),
    )


def get_top_ladder_entries(
    edges: DataFrame, count: int, ties: Sequence[str] = ()
) -> DataFrame:
    """Return the top `count` edges of each ladder, with their `position`."""
    return top_per_group(edges, ROUTE_COLUMNS, ladder_order(ties), count, "position")


def price_ladders(edges: DataFrame) -> DataFrame:
    """Return one row per route, with its `ladder` as an array of (unit_price, quantity) and its number of `entries`.

    Each ladder must fit in a single row; `paginate_ladders` has no such limit.
    """
    ladders = collect_sorted_arrays(
        _select_ladder_entries(edges), ROUTE_COLUMNS, "ladder", ascending=False
    )
    return ladders.selectExpr(
        *ROUTE_COLUMNS, "bigint(size(ladder)) AS entries", "ladder"
    )


def paginate_ladders(edges: DataFrame, page_size: int) -> DataFrame:
    """Split each ladder into arrays of at most `page_size` entries, with a 1-based `page` number."""
    pages = collect_sorted_pages(
        _select_ladder_entries(edges),
        ROUTE_COLUMNS,
        "ladder",
        page_size,
        ascending=False,
    )
    return pages.selectExpr(
        *ROUTE_COLUMNS, "page", "bigint(size(ladder)) AS entries", "ladder"
    )


def compute_ladder_depth(edges: DataFrame) -> DataFrame:
    """Sum the positive quantities per route and price, and add the cumulative quantity at or above that price."""
    levels = (
        filter_complete_edges(edges)
        .filter("quantity > 0")
        .groupBy(*ROUTE_COLUMNS, "price")
        .agg(
            F.count("*").alias("edge_count"), F.sum("quantity").alias("level_quantity")
        )
    )
    levels_with_depth = with_window_aggregates(
        levels,
        ROUTE_COLUMNS,
        [F.desc("price")],
        find_hot_keys(edges, ROUTE_COLUMNS),
        depth_quantity=running_aggregate("sum", "level_quantity"),
        route_quantity=group_aggregate("sum", "level_quantity"),
    )
    return levels_with_depth.withColumn(
        "depth_share", F.expr("depth_quantity / route_quantity")
    ).drop("route_quantity")


def ladder_fill(edges: DataFrame, lot: int) -> DataFrame:
    """Simulate selling `lot` units into each ladder; return the filled quantity, revenue and lowest fill price."""
    levels = (
        drop_nulls(edges, *ROUTE_COLUMNS)
        .filter("price > 0 AND quantity > 0")
        .groupBy(*ROUTE_COLUMNS, "price")
        .agg(F.expr(f"sum(least(quantity, {lot})) AS offered"))
    )
    fills = (
        with_window_aggregates(
            levels,
            ROUTE_COLUMNS,
            [F.desc("price")],
            find_hot_keys(edges, ROUTE_COLUMNS),
            depth=running_aggregate("sum", "offered"),
        )
        .withColumn("taken", F.expr(f"least(offered, {lot} - (depth - offered))"))
        .filter("taken > 0")
    )
    return fills.groupBy(*ROUTE_COLUMNS).agg(
        F.sum("taken").alias("filled"),
        to_amount(F.expr("sum(price * taken)")).alias("revenue"),
        F.min("price").alias("last_price"),
    )


def estimate_ladder_quantiles(
    edges: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each route's `edge_count` and one approximate price quantile per entry of `quantiles`.

    The sketch stores integer cents, so every quantile is a price that occurs on the route.
    """
    sketch = F.kll_sketch_agg_bigint(to_cents(F.col("price")), _QUANTILE_SKETCH_SIZE)
    valid_edges = drop_nulls(edges, *ROUTE_COLUMNS, "price")
    routes = valid_edges.groupBy(*ROUTE_COLUMNS).agg(
        F.count("*").alias("edge_count"), sketch.alias("sketch")
    )
    quantile_columns = {
        name: from_cents(F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)))
        for name, q in quantiles.items()
    }
    return routes.withColumns(quantile_columns).drop("sketch")


def _select_ladder_entries(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        *ROUTE_COLUMNS, "struct(price AS unit_price, quantity) AS ladder"
    )
