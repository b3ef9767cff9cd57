"""Test bounds on data transfer and per-task memory for the loop operators."""

import math

import pytest
from pyspark.sql import functions as F

from tests.helpers import LARGE_DATA_CONF, collect_multiset, spark_work
from tradeloom.operators import loop_walks
from tradeloom.operators.circularity import compute_loop_significance
from tradeloom.operators.dense_loops import compute_short_loop_counts
from tradeloom.operators.lineage import checkpoint
from tradeloom.operators.loop_estimates import estimate_short_loops
from tradeloom.operators.paths import rank_edges
from tradeloom.operators.sampling import sample_edges
from tradeloom.session import BROADCAST_BYTES_CONF, TASK_ROWS_CONF, session_settings


def generate_dense_edges(spark, vertices, count, prices=100_000):
    """Generate synthetic edges with random endpoints and prices in a single partition."""
    return spark.range(count, numPartitions=1).select(
        F.expr(f"concat('V', pmod(xxhash64(id, 1), {vertices})) AS origin"),
        F.expr(f"concat('V', pmod(xxhash64(id, 2), {vertices})) AS destination"),
        F.expr(f"CAST(1 + pmod(xxhash64(id, 3), {prices}) AS decimal(18,2)) AS price"),
        F.col("id").alias("quantity"),
    )


def task_memory_growth(spark, build_df):
    """Return the factor by which peak task memory grows when `build_df` is given 8x the row count."""
    peaks = []
    for count in (25_000, 200_000):
        with session_settings(
            spark, {TASK_ROWS_CONF: "12500", "spark.sql.shuffle.partitions": "2"}
        ):
            with spark_work(spark) as metrics:
                build_df(count).write.format("noop").mode("append").save()
        peaks.append(metrics["task_bytes"])
    return peaks[1] / peaks[0]


def test_random_walks_on_large_graph_transfer_bounded_bytes_per_draw(spark):
    vertices = 6
    walkers = 40
    trials = 50
    max_draws = 10
    edges = generate_dense_edges(spark, vertices, count=6000)
    expected = collect_multiset(
        loop_walks.estimate_all_loops(edges, 1, walkers, trials)
    )
    with session_settings(spark, {BROADCAST_BYTES_CONF: "200000"}), spark_work(
        spark
    ) as metrics:
        assert (
            collect_multiset(loop_walks.estimate_all_loops(edges, 1, walkers, trials))
            == expected
        )
    draws = (vertices - 1) * vertices * walkers * trials * max_draws
    assert metrics["bytes_moved"] < 22 * draws


@pytest.mark.parametrize("settings", [{BROADCAST_BYTES_CONF: "1000"}, LARGE_DATA_CONF])
def test_random_walks_sample_same_edges_across_multiple_edge_blocks(
    spark, monkeypatch, settings
):
    monkeypatch.setattr(loop_walks, "SHELF_SIZE", 8)
    edges = generate_dense_edges(spark, vertices=3, count=120, prices=30)
    expected = collect_multiset(loop_walks.estimate_all_loops(edges, seed=1))
    with session_settings(spark, settings):
        assert (
            collect_multiset(loop_walks.estimate_all_loops(edges, seed=1)) == expected
        )


def test_price_permutations_do_not_shuffle_all_edges_per_permutation(spark):
    acyclic_edges = generate_dense_edges(spark, vertices=5, count=5000).withColumn(
        "destination", F.lower("destination")
    )
    edges = acyclic_edges.selectExpr(
        "*", "string(quantity) AS id", "string(quantity % 50) AS product_category"
    )
    edges = checkpoint(edges.repartition(2))
    with spark_work(spark) as metrics:
        rows = compute_loop_significance(edges, shuffles=19, seed=1).collect()
    assert sorted(rows) == sorted((str(category), 0, 0, 1) for category in range(50))
    assert metrics["rows_shuffled"] < 3 * 5000


def test_large_categories_get_same_price_permutations(spark):
    edges = generate_dense_edges(spark, vertices=3, count=36, prices=20)
    edges = edges.selectExpr(
        "*", "string(quantity) AS id", "string(quantity div 28) AS product_category"
    )
    expected = collect_multiset(compute_loop_significance(edges, shuffles=3, seed=1))
    with session_settings(spark, LARGE_DATA_CONF):
        assert (
            collect_multiset(compute_loop_significance(edges, shuffles=3, seed=1))
            == expected
        )
    assert any(
        observed_loops and observed_loops != baseline_loops
        for _, observed_loops, baseline_loops, _ in expected
    )


def test_ranking_many_small_graphs_has_bounded_task_memory(spark):
    def build_ranked_edges(count):
        edges = generate_dense_edges(spark, vertices=25, count=count).selectExpr(
            "*", "quantity div 30 AS product_id"
        )
        return rank_edges(edges, by=["product_id"])

    assert task_memory_growth(spark, build_ranked_edges) < 1.5


def test_short_loop_counting_has_bounded_task_memory(spark):
    def build_loop_counts(count):
        market_endpoints = {
            endpoint: F.expr(f"concat({endpoint}, '-', quantity div 1000)")
            for endpoint in ("origin", "destination")
        }
        return compute_short_loop_counts(
            generate_dense_edges(spark, vertices=3, count=count).withColumns(
                market_endpoints
            )
        )

    with session_settings(
        spark,
        {
            BROADCAST_BYTES_CONF: "200000",
            "spark.sql.autoBroadcastJoinThreshold": "200000",
        },
    ):
        assert task_memory_growth(spark, build_loop_counts) < 1.5


@pytest.mark.parametrize("settings", [{}, {BROADCAST_BYTES_CONF: "1000"}])
def test_longest_vertex_paths_are_not_shuffled(spark, settings):
    vertices, prices = 14, 6
    edges = spark.range(vertices * vertices).selectExpr(
        f"string(id div {vertices}) AS origin",
        f"string(id % {vertices}) AS destination",
        f"explode(sequence(1, {prices})) AS price",
    )
    with session_settings(spark, settings), spark_work(spark) as metrics:
        estimates = dict(estimate_short_loops(edges, max_hops=5, seed=1).collect())
    assert estimates == {
        hops: math.perm(vertices, hops) * math.comb(prices, hops)
        for hops in range(2, 6)
    }
    assert metrics["rows_shuffled"] < math.perm(vertices, 5) / 3


def test_edge_sampling_has_bounded_task_memory(spark):
    assert (
        task_memory_growth(
            spark,
            lambda count: sample_edges(
                generate_dense_edges(spark, vertices=25, count=count)
            ),
        )
        < 1.5
    )
