"""Unbiased loop count estimates for graphs too large to count exactly. Deterministic for a given input and seed.

A loop uses each route at most once. If each route's edges are independently replaced by a weighted sample,
the expected weighted loop count of the samples therefore equals the true count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.digests import hash_to_fraction
from tradeloom.operators.lineage import checkpoint, union_all
from tradeloom.operators.loop_search import PathBudgetExceeded
from tradeloom.operators.price_index import bisect_right_sql, build_price_pages
from tradeloom.operators.skew import JoinTable, lookup_join
from tradeloom.schemas import ROUTE_COLUMNS
from tradeloom.session import get_shuffle_partitions


def estimate_short_loops(
    edges: DataFrame,
    max_hops: int,
    seed: int,
    strata: int = 40,
    max_itineraries: int | None = None,
) -> DataFrame:
    """Return a `loop_estimate` for each number of `hops` from 2 to `max_hops`.

    The search enumerates itineraries (vertex sequences) rather than individual paths. Each itinerary tracks its
    sampled arrival prices and the cumulative number of paths arriving at or below each price. `strata` is the
    number of edges sampled per route and controls accuracy; the result is exact if no route has more edges.
    Raises `PathBudgetExceeded` if there are more than `max_itineraries` itineraries of any one length.

    The longest itineraries outnumber all others, so they are never materialized or shuffled: the last two routes
    of a loop are joined as a pair.
    """
    routes = JoinTable(_sample_route_strata(edges, seed, strata), ["tip"])
    max_incoming_prices = routes.rows.groupBy(F.col("destination").alias("tip")).agg(
        F.max("top").alias("dearest_in")
    )
    itineraries = max_incoming_prices.selectExpr(
        "*", "array(tip) AS visited", "array(0L) AS arrivals", "array(0D, 1D) AS paths"
    )

    can_extend = F.expr(
        "top > arrivals[0] AND prices[0] < dearest_in AND NOT array_contains(visited, destination)"
    )
    arrival_index_sql = bisect_right_sql("arrivals", "price - 1", strata)
    path_counts_sql = f"zip_with(prices, weights, (price, weight) -> weight * paths[{arrival_index_sql}])"
    # Use a generator to evaluate both arrays once per row. Plain columns would be inlined into the lambdas that read them.
    arrivals_sql = (
        "inline(array(struct(filter(prices, price -> price > arrivals[0]) AS arrivals, "
        f"aggregate(filter({path_counts_sql}, flow -> flow > 0), array(0D), "
        "(sums, flow) -> array_append(sums, element_at(sums, -1) + flow)) AS paths)))"
    )
    estimates = [
        edges.sparkSession.range(2, max_hops + 1, numPartitions=1).selectExpr(
            "int(id) AS hops", "0D AS loops"
        )
    ]
    for hops in range(2, max_hops + 1):
        if (
            max_itineraries is not None
            and routes.join_skewed(itineraries, can_extend).count() > max_itineraries
        ):
            raise PathBudgetExceeded(
                f"{hops} hops need more itineraries than the budget of {max_itineraries}."
            )
        if hops == max_hops and hops > 3:
            with_root = itineraries.selectExpr("*", "visited[0] AS root")
            joined = _build_closing_routes(routes, itineraries).join_skewed(
                with_root, can_extend
            )
            closed = joined.selectExpr("home", arrivals_sql).select(
                "home.*", "arrivals", "paths"
            )
        else:
            extended = routes.join_skewed(itineraries, can_extend)
            if routes.is_broadcast:
                extended = extended.repartition(
                    get_shuffle_partitions(edges.sparkSession), "visited", "destination"
                )
            visited_sql = "array_append(visited, destination) AS visited"
            itineraries = checkpoint(
                extended.selectExpr(
                    "destination AS tip", "dearest_in", visited_sql, arrivals_sql
                )
            )
            closed = routes.join_skewed(
                itineraries, F.expr("destination = visited[0] AND top > arrivals[0]")
            )
        loop_count_sql = f"aggregate({path_counts_sql}, 0D, (sum, flow) -> sum + flow)"
        estimates.append(
            closed.selectExpr(f"{hops} AS hops", f"{loop_count_sql} AS loops")
        )

    # Round for determinism: the last digits of a floating-point sum depend on task order.
    return (
        union_all(estimates)
        .groupBy("hops")
        .agg(F.expr("double(format_string('%.9e', sum(loops))) AS loop_estimate"))
    )


def _build_closing_routes(routes: JoinTable, itineraries: DataFrame) -> JoinTable:
    """Pair each route from a `tip` of `itineraries` with each valid next route (`home`) to a different vertex (`root`)."""
    min_arrival_prices = itineraries.groupBy("tip").agg(
        F.expr("min(arrivals[0]) AS earliest")
    )
    outgoing = lookup_join(routes.rows, min_arrival_prices, ["tip"]).filter(
        "top > earliest"
    )
    first_legs = checkpoint(
        outgoing.select(
            F.struct(*routes.rows.columns).alias("out"),
            F.col("destination").alias("tip"),
        )
    )
    pairs = routes.join_skewed(
        first_legs, F.expr("top > out.prices[0] AND destination != out.tip")
    )
    closing_routes = pairs.selectExpr(
        "out.*", "destination AS root", "struct(prices, weights) AS home"
    )
    return JoinTable(closing_routes, ["tip", "root"])


def _sample_route_strata(edges: DataFrame, seed: int, strata: int) -> DataFrame:
    """Sample one edge per price stratum of each route, returning ascending `prices` and stratum sizes as `weights`.

    Strata are narrower at both ends of a route's sorted prices, where a few edges can determine whether the
    price ranges of two routes overlap.
    """

    def boundary_sql(stratum: str) -> str:
        cosine_offset = (
            f"bigint(rint(route_edges * (1 - cos(pi() * ({stratum}) / {strata})) / 2))"
        )
        return f"if(route_edges <= {strata}, least({stratum}, route_edges), {cosine_offset})"

    sampled_edges = (
        build_price_pages(edges)
        .selectExpr("*", f"explode(sequence(0, {strata - 1})) AS stratum")
        .selectExpr(
            "*",
            f"{boundary_sql('stratum')} AS first",
            f"{boundary_sql('stratum + 1')} - {boundary_sql('stratum')} AS weight",
        )
        .withColumn(
            "pick",
            F.col("first")
            + F.ceil(
                F.col("weight") * hash_to_fraction(seed, *ROUTE_COLUMNS, "stratum")
            )
            - 1,
        )
        .filter("weight > 0 AND pick >= counts[0] AND pick < element_at(counts, -1)")
        .selectExpr(
            *ROUTE_COLUMNS,
            f"struct(prices[{bisect_right_sql('counts', 'pick')} - 1] AS price, weight) AS edge",
        )
    )
    samples = sampled_edges.groupBy(*ROUTE_COLUMNS).agg(
        F.sort_array(F.collect_list("edge")).alias("sample")
    )
    return samples.selectExpr(
        "origin AS tip",
        "destination",
        "sample.price AS prices",
        "sample.weight AS weights",
        "array_max(sample.price) AS top",
    )
