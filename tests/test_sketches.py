"""Tests that approximate aggregations stay within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tests.helpers import run_sql
from tradeloom.operators.trade_statistics import (
    find_frequent_flows,
    estimate_product_variety,
)
from tradeloom.queries import ladders, trade_flows


@pytest.fixture(params=["small_data", "awkward_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_quantiles_are_route_prices_within_rank_tolerance(spark, data):
    query = "SELECT (origin, destination), list(price ORDER BY price) FROM edge_list"
    prices_by_route = dict(
        run_sql(
            data,
            f"{query} WHERE origin || destination || price IS NOT NULL GROUP BY ALL",
        )
    )
    rows = ladders.approx_ladder_quantiles(spark, data).collect()
    assert len(rows) == len(prices_by_route)
    for origin, destination, count, *quantiles in rows:
        ladder = prices_by_route[origin, destination]
        tolerance = 0.01 * count + 1
        assert count == len(ladder) and quantiles == sorted(quantiles)
        for probability, price in zip((0.1, 0.5, 0.9), quantiles):
            assert price in ladder
            assert (
                bisect_left(ladder, price) + 1 - tolerance
                <= probability * count
                <= bisect_right(ladder, price) + tolerance
            )


def test_product_variety_has_exact_trade_counts_and_approximate_category_counts(
    spark, data
):
    exact_counts = run_sql(
        data,
        """SELECT (origin, coalesce(year::VARCHAR, 'all'), count(*)), count(DISTINCT product_category)
           FROM (SELECT *, year(transaction_date) AS year FROM trades)
           WHERE origin || product_category || year IS NOT NULL GROUP BY origin, ROLLUP (year)""",
    )
    estimates = {
        row[:3]: row[3]
        for row in trade_flows.approx_product_variety(spark, data).collect()
    }
    assert estimates == pytest.approx(dict(exact_counts), rel=0.05)


def test_product_variety_when_cardinality_exceeds_sketch_size(spark):
    trades_df = spark.range(400_000).selectExpr(
        "'HUB' AS origin",
        "string(id div 2) AS product_category",
        "make_date(2020 + id % 4, 1, 1) AS transaction_date",
    )
    estimates = dict(
        estimate_product_variety(trades_df)
        .select("period", "category_estimate")
        .collect()
    )
    assert estimates == pytest.approx(
        {"all": 200_000} | {str(year): 100_000 for year in range(2020, 2024)}, rel=0.05
    )


def test_finds_all_frequent_flows_with_counts_within_tolerance(spark, data):
    query = (
        "SELECT (origin, destination, left(product_category, 4)), count(*) FROM trades"
    )
    exact_counts = dict(
        run_sql(
            data,
            f"{query} WHERE origin || destination || product_category IS NOT NULL GROUP BY ALL",
        )
    )
    tolerance = 0.00025 * sum(exact_counts.values())
    estimates = {
        row[:3]: row[3] for row in trade_flows.approx_heavy_flows(spark, data).collect()
    }
    assert all(
        flow in estimates
        for flow, count in exact_counts.items()
        if count >= 2 * tolerance
    )
    assert all(
        exact_counts[flow] >= tolerance >= abs(exact_counts[flow] - count)
        for flow, count in estimates.items()
    )


def test_frequent_flows_when_cardinality_exceeds_sketch_size(spark):
    trades_df = spark.range(600_000).selectExpr(
        "CASE WHEN id % 3 = 1 THEN 'HUB' WHEN id % 1998 = 0 THEN 'EDGE' WHEN id % 6000 = 2 THEN 'LIGHT' "
        "ELSE string(id) END AS origin",
        "'B' AS destination",
        "'1201' AS product_category",
    )
    estimates = dict(
        find_frequent_flows(trades_df, 0.0005)
        .select("origin", "count_estimate")
        .collect()
    )
    assert estimates == pytest.approx({"HUB": 200_000, "EDGE": 301}, abs=60)
