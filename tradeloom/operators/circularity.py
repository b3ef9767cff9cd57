"""Measure circular trade per product category with multilateral netting and a permutation test of loop counts."""

from decimal import Decimal
from fractions import Fraction
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions.digests import seeded_md5
from tradeloom.functions.prices import to_amount
from tradeloom.operators.edges import deduplicate_trades, drop_nulls
from tradeloom.operators.kernels import solve_max_circulation
from tradeloom.operators.lineage import checkpoint, save_with_metrics
from tradeloom.operators.loop_search import find_loops
from tradeloom.operators.skew import (
    HotKeys,
    apply_to_small_groups,
    lookup_join,
    transform_groups,
)
from tradeloom.operators.windows import (
    ROW_NUMBER,
    with_group_totals,
    with_window_aggregates,
)
from tradeloom.schemas import ROUTE_COLUMNS

_CATEGORY_COLUMN = "product_category"


def net_circular_trade(trades: DataFrame) -> DataFrame:
    """Split each category's `gross` value per route into a maximum circulation (`circular`) and the `net` remainder.

    Circular inflow equals circular outflow for every country, so balances are preserved and the net routes are
    acyclic. Spark aggregates trades by route and prunes routes from a source or to a sink vertex. This leaves each
    category with at most one row per country pair, regardless of trade count, which is solved exactly in one task.
    """
    valid_trades = drop_nulls(trades, _CATEGORY_COLUMN).filter(
        "price > 0 AND origin != destination"
    )
    grouped = deduplicate_trades(
        valid_trades, _CATEGORY_COLUMN, *ROUTE_COLUMNS, "price"
    ).groupBy(_CATEGORY_COLUMN, *ROUTE_COLUMNS)
    routes = checkpoint(grouped.agg(to_amount(F.sum("price")).alias("gross")))
    reseller_routes, metrics = save_with_metrics(
        _filter_reseller_routes(routes), routes="count(*)"
    )

    def solve_batch(batch: pa.Table) -> pa.Table:
        rows = batch.sort_by(
            [(name, "ascending") for name in (_CATEGORY_COLUMN, *ROUTE_COLUMNS)]
        ).to_pylist()
        amounts = []
        for _, category_rows in groupby(rows, itemgetter(_CATEGORY_COLUMN)):
            capacities = [
                (row["origin"], row["destination"], int(Fraction(row["gross"]) * 100))
                for row in category_rows
            ]
            amounts += [
                Decimal(f"{cents}e-2") for cents in solve_max_circulation(capacities)
            ]
        circular_rows = [row | {"gross": amount} for row, amount in zip(rows, amounts)]
        return pa.Table.from_pylist(
            circular_rows,
            batch.select([_CATEGORY_COLUMN, *ROUTE_COLUMNS, "gross"]).schema,
        )

    circulation = apply_to_small_groups(
        reseller_routes,
        _CATEGORY_COLUMN,
        metrics["routes"],
        solve_batch,
        reseller_routes.schema,
    )
    joined = routes.join(
        circulation.withColumnRenamed("gross", "circular"),
        [_CATEGORY_COLUMN, *ROUTE_COLUMNS],
        "left",
    )
    circular = to_amount(F.zeroifnull("circular"))
    netted = checkpoint(
        joined.withColumns(
            {"circular": circular, "net": to_amount(F.col("gross") - circular)}
        )
    )
    return with_group_totals(
        netted, [_CATEGORY_COLUMN], category_circular=F.sum("circular")
    )


def compute_loop_significance(edges: DataFrame, shuffles: int, seed: int) -> DataFrame:
    """Run a permutation test on each category's `loop_count`. Edges must have a unique `id`.

    Each permutation reassigns a category's prices among its edges. `chance_mean` is the mean permuted loop count,
    and `p_value` is the fraction of permutations, including the observed one, with at least `loop_count` loops.
    Every (category, permutation) pair is searched as a separate graph in a single run.
    """
    valid_edges = drop_nulls(edges, _CATEGORY_COLUMN).filter(
        "price > 0 AND origin != destination"
    )
    observed = checkpoint(
        valid_edges.select(_CATEGORY_COLUMN, "id", *ROUTE_COLUMNS, "price")
    )
    graph_keys = [_CATEGORY_COLUMN, "deal"]
    reseller_routes = _filter_reseller_routes(
        checkpoint(observed.select(_CATEGORY_COLUMN, *ROUTE_COLUMNS).distinct())
    )
    flagged = checkpoint(
        lookup_join(
            observed,
            reseller_routes.withColumn("cyclic", F.lit(True)),
            [_CATEGORY_COLUMN, *ROUTE_COLUMNS],
            "left",
        )
    )
    permute = partial(_permute_prices, shuffles=shuffles, seed=seed)
    permutations = checkpoint(
        transform_groups(flagged, [_CATEGORY_COLUMN], permute, growth=shuffles + 1)
    )

    loop_counts = find_loops(permutations, by=graph_keys).groupBy(*graph_keys).count()
    category_counts = loop_counts.groupBy(_CATEGORY_COLUMN).agg(
        F.expr("sum(count) FILTER (WHERE deal = 0) AS loops"),
        F.expr("collect_list(count) FILTER (WHERE deal > 0) AS by_chance"),
    )
    extreme_count_sql = f"if(loops IS NULL, {shuffles}, size(filter(by_chance, count -> count >= loops)))"
    categories = observed.select(_CATEGORY_COLUMN).distinct()
    return categories.join(category_counts, _CATEGORY_COLUMN, "left").selectExpr(
        _CATEGORY_COLUMN,
        "zeroifnull(loops) AS loop_count",
        f"zeroifnull(aggregate(by_chance, 0L, (sum, count) -> sum + count)) / {shuffles} AS chance_mean",
        f"({extreme_count_sql} + 1) / {shuffles + 1} AS p_value",
    )


def _permute_prices(
    edges: DataFrame, heavy: HotKeys, shuffles: int, seed: int
) -> DataFrame:
    """Return the `cyclic` edges with their price in each permutation (`deal`), where 0 is the observed data.

    Each permutation orders all edges of a category by a seeded hash and assigns each the observed price of equal rank.
    Categories that are already in a single partition are replicated and permuted within it.
    """
    replicated = edges.withColumn(
        "deal", F.explode(F.sequence(F.lit(0), F.lit(shuffles)))
    )
    sort_key = F.unhex(seeded_md5(seed, F.concat_ws(":", "deal", "id")))
    replicated = replicated.withColumns(
        {
            "lot": F.when(F.col("deal") > 0, sort_key),
            "price": F.expr("if(deal = 0, price, NULL)"),
        }
    )
    ranked = with_window_aggregates(
        replicated,
        [_CATEGORY_COLUMN, "deal"],
        ["lot", "price", "id"],
        None if heavy else [],
        place=ROW_NUMBER,
    )
    price = F.max("price").over(Window.partitionBy(_CATEGORY_COLUMN, "place"))
    permuted = ranked.filter("cyclic OR deal = 0").withColumn("price", price)
    return permuted.filter("cyclic").select(
        _CATEGORY_COLUMN, "deal", *ROUTE_COLUMNS, "price"
    )


def _filter_reseller_routes(routes: DataFrame) -> DataFrame:
    """Filter materialized `routes` to those whose origin also buys and destination also sells in the same category."""
    filtered = routes
    for endpoint, opposite_endpoint in (ROUTE_COLUMNS, ROUTE_COLUMNS[::-1]):
        partners = routes.select(
            _CATEGORY_COLUMN, F.col(opposite_endpoint).alias(endpoint)
        ).distinct()
        filtered = lookup_join(
            filtered, partners, [_CATEGORY_COLUMN, endpoint], "left_semi"
        )
    return filtered.select(*routes.columns)
