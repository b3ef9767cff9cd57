"""A per-route price index for cumulative edge counts (edges priced at most p) and next-price lookups.

In a dense graph, hundreds of edges share a route. Joining paths to those edges would fan out by the same
factor, so paths are instead joined to pages of sorted prices, which are binary searched. Each page has:

* `origin`, `destination` and `page`,
* `prices`: up to `PAGE_SIZE` distinct prices in cents, ascending,
* `counts`: cumulative counts, one entry longer than `prices`; `counts[i]` is the number of the route's
  edges priced below `prices[i]`, and the last entry includes the whole page,
* `low` and `high`: the page covers `low <= p < high`, and a route's pages together cover every p >= 0,
* `route_edges` and `route_top`: the edge count and the maximum price of the whole route.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions.prices import to_cents
from tradeloom.operators.lineage import checkpoint
from tradeloom.operators.skew import find_hot_keys, is_hot_key
from tradeloom.operators.windows import (
    ROW_NUMBER,
    running_aggregate,
    with_window_aggregates,
)
from tradeloom.schemas import ROUTE_COLUMNS

PAGE_SIZE = 254

_NO_LIMIT = 2**63 - 1


def aggregate_price_levels(edges: DataFrame) -> DataFrame:
    """Count `edges` per route and price in `cents`, excluding edges that cannot be part of a loop."""
    valid_edges = edges.filter("price > 0 AND origin != destination")
    levels = valid_edges.groupBy(*ROUTE_COLUMNS, "price").agg(
        F.count("*").alias("edges")
    )
    return levels.select(
        *ROUTE_COLUMNS, to_cents(F.col("price")).alias("cents"), "edges"
    )


def build_price_pages(edges: DataFrame) -> DataFrame:
    """Build the index pages for all routes. For a hot route, only each page's first and last entries go to a single task."""
    hot_keys = find_hot_keys(edges, ROUTE_COLUMNS)
    ranked = with_window_aggregates(
        aggregate_price_levels(edges),
        ROUTE_COLUMNS,
        ["cents"],
        hot_keys,
        place=ROW_NUMBER,
        upto=running_aggregate("sum", "edges"),
    )
    pages = ranked.groupBy(
        *ROUTE_COLUMNS, F.expr(f"(place - 1) div {PAGE_SIZE} AS page")
    ).agg(
        F.expr("sort_array(collect_list(cents)) AS prices"),
        F.expr(
            "array_prepend(sort_array(collect_list(upto)), min(upto - edges)) AS counts"
        ),
    )
    if not hot_keys:
        return _with_page_bounds(pages)
    pages = checkpoint(pages)
    is_hot = is_hot_key(ROUTE_COLUMNS, hot_keys)
    headers = pages.filter(is_hot).selectExpr(
        *ROUTE_COLUMNS,
        "page",
        "array(prices[0], element_at(prices, -1)) AS prices",
        "slice(counts, -1, 1) AS counts",
    )
    hot_pages = pages.filter(is_hot).join(
        _with_page_bounds(headers).drop("prices", "counts"), [*ROUTE_COLUMNS, "page"]
    )
    return _with_page_bounds(pages.filter(~is_hot)).unionByName(hot_pages)


def _with_page_bounds(pages: DataFrame) -> DataFrame:
    route_window = Window.partitionBy(*ROUTE_COLUMNS)
    return pages.withColumns(
        {
            "low": F.expr("if(page = 0, 0, prices[0])"),
            "high": F.coalesce(
                F.lead(F.expr("prices[0]")).over(route_window.orderBy("page")),
                F.lit(_NO_LIMIT),
            ),
            "route_edges": F.max(F.element_at("counts", -1)).over(route_window),
            "route_top": F.max(F.element_at("prices", -1)).over(route_window),
        }
    )


def bisect_right_sql(
    ascending: str, bound: str, max_length: int = PAGE_SIZE + 1
) -> str:
    """Return SQL for a binary search that counts the entries <= `bound` in a sorted array of up to `max_length` entries."""
    step_sizes = ", ".join(
        str(2**bit) for bit in reversed(range(max_length.bit_length()))
    )
    return f"aggregate(array({step_sizes}), 0, (n, leap) -> if(get({ascending}, n + leap - 1) <= {bound}, n + leap, n))"


def cumulative_edge_count_sql(cents: str, page: str) -> str:
    """Return SQL for the number of a route's edges priced at most `cents`. `page` names the matching page struct."""
    return f"{page}.counts[{bisect_right_sql(f'{page}.prices', cents)}]"


def next_price_sql(cents: str) -> str:
    """Return SQL for the route's lowest price above `cents`. `cents` must be less than `route_top`."""
    return f"coalesce(get(prices, {bisect_right_sql('prices', cents)}), high)"
