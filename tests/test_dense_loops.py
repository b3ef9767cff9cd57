"""Tests that compare loop counts and estimates with brute-force enumeration."""

import math
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from tests import brute_force
from tests.helpers import (
    LARGE_DATA_CONF,
    Edge,
    read_all_lines,
    to_multiset,
    create_edge_df,
    parse_edges,
    random_edges,
    collect_multiset,
    run_sql,
)
from tradeloom.operators import dense_loops, loop_estimates, price_index
from tradeloom.operators.loop_evidence import find_shortest_loops
from tradeloom.operators.loop_search import PathBudgetExceeded
from tradeloom.operators.loop_walks import estimate_all_loops
from tradeloom.operators.sampling import DEFAULT_SEED
from tradeloom.plans.loop_reports import loop_evidence_report
from tradeloom.queries import dense_graph, product_loops
from tradeloom.session import session_settings
from tradeloom.sources.tables import table_path

EDGES = random_edges(8, vertices=6, count=170) + parse_edges(
    "V1>W:2 W>X:3 X>V1:4 X>END:9 START>V2:1"
)
LOOPS = brute_force.loops(EDGES)


@pytest.fixture
def edges(spark, monkeypatch):
    """Return the test edges, with the price index page size set to 3 so most routes span several pages."""
    monkeypatch.setattr(price_index, "PAGE_SIZE", 3)
    return create_edge_df(spark, EDGES)


def complete_graph(spark, vertices, prices):
    """Build a complete graph with one edge per route and price, so a circuit of k routes has C(prices, k) loops."""
    routes = [
        (f"V{origin}", f"V{destination}")
        for origin in range(vertices)
        for destination in range(vertices)
    ]
    return create_edge_df(
        spark,
        [
            Edge(0, *route, Decimal(price))
            for route in routes
            for price in range(1, prices + 1)
        ],
    )


def group_paths(paths, key):
    groups = defaultdict(list)
    for path in paths:
        groups[key(path)].append(path)
    return groups.items()


def group_loops_by_circuit(hops):
    return group_paths(
        (loop for loop in LOOPS if len(loop) == hops),
        lambda loop: tuple(edge.origin for edge in loop),
    )


def test_round_trip_counts_match_brute_force(edges):
    expected = [
        (*pair, len(loops), max(map(brute_force.spread, loops)))
        for pair, loops in group_loops_by_circuit(2)
    ]
    assert collect_multiset(dense_loops.count_round_trips(edges)) == to_multiset(
        expected
    )


@pytest.mark.usefixtures("either_size")
def test_triangle_counts_match_brute_force(edges):
    assert collect_multiset(dense_loops.count_triangle_loops(edges)) == to_multiset(
        (*codes, len(loops)) for codes, loops in group_loops_by_circuit(3)
    )


@pytest.mark.usefixtures("either_size")
def test_short_loop_counts_per_edge_match_brute_force(spark):
    edge_list = EDGES + [edge._replace(edge_id=-edge.edge_id) for edge in EDGES[:20]]
    loop_counts = Counter(
        (edge, len(loop)) for loop in brute_force.loops(edge_list) for edge in loop
    )
    edge_counts = Counter(
        (*edge[1:5], loop_counts[edge, 2], loop_counts[edge, 3]) for edge in edge_list
    )
    expected = to_multiset(
        (*row[:4], count, *row[4:]) for row, count in edge_counts.items()
    )
    assert (
        collect_multiset(
            dense_loops.compute_short_loop_counts(create_edge_df(spark, edge_list))
        )
        == expected
    )


def test_finds_one_shortest_loop_per_starting_route(spark, monkeypatch):
    monkeypatch.setattr(price_index, "PAGE_SIZE", 1)
    edge_list = random_edges(3, vertices=14, count=110) + parse_edges(
        "A>B:1 B>C:2 C>D:3 D>B:4 D>E:5 E>F:6 F>A:7"
    )
    loops_by_route = dict(
        group_paths(brute_force.loops(edge_list), lambda loop: loop[0][1:3])
    )
    rows = find_shortest_loops(
        create_edge_df(spark, edge_list + edge_list[:9]), carry=["edge_id"]
    ).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (*route, min(map(len, loops))) for route, loops in loops_by_route.items()
    )
    assert all(
        brute_force.name(row.steps) in map(brute_force.name, loops_by_route[row[:2]])
        for row in rows
    )
    assert max(row.hops for row in rows) > 4


def test_evidence_report_references_source_trades(spark, awkward_data, tmp_path):
    rows = loop_evidence_report(
        spark, table_path(awkward_data, "trades"), str(tmp_path)
    ).collect()
    routes = {
        trade_id: route
        for trade_id, *route in run_sql(
            awkward_data, "SELECT id, origin, destination FROM trades"
        )
    }
    assert rows and to_multiset(read_all_lines(tmp_path / "report")) == to_multiset(
        line for row in rows for line in row.line.splitlines()
    )
    for row in rows:
        origins, destinations = zip(*map(routes.get, row.trade_ids))
        assert origins[:2] == (row.root, row.partner) and destinations == (
            *origins[1:],
            row.root,
        )


@pytest.mark.usefixtures("either_size")
def test_rising_reachability_matches_brute_force(edges):
    simple_paths = (
        path
        for path in brute_force.find_increasing_paths(EDGES)
        if len(brute_force.vertices(path)) > len(path)
    )
    assert collect_multiset(
        dense_loops.compute_rising_reachability(edges)
    ) == to_multiset(
        (*endpoints, min(path[-1].price for path in paths), min(map(len, paths)))
        for endpoints, paths in group_paths(
            simple_paths, lambda path: (path[0].origin, path[-1].destination)
        )
    )


def test_loop_root_summary_matches_brute_force(edges):
    expected = dict.fromkeys(brute_force.vertices(EDGES), (None, None))
    for root, loops in group_paths(LOOPS, lambda loop: loop[0].origin):
        expected[root] = min(map(len, loops)), max(map(brute_force.spread, loops))
    assert collect_multiset(dense_loops.summarize_loop_roots(edges)) == to_multiset(
        (code, *values) for code, values in expected.items()
    )


def test_short_loop_estimates_are_exact_for_routes_with_few_edges(edges):
    counts_by_hops = Counter(map(len, LOOPS))
    estimates = loop_estimates.estimate_short_loops(edges, max_hops=4, seed=1)
    assert sorted(estimates.collect()) == [
        (hops, counts_by_hops[hops]) for hops in (2, 3, 4)
    ]


def test_sampled_short_loop_estimates_are_accurate_and_deterministic(spark):
    num_prices = 600
    edges = complete_graph(spark, 4, num_prices)
    estimates = dict(loop_estimates.estimate_short_loops(edges, 5, seed=1).collect())
    exact = {
        hops: math.perm(4, hops) * math.comb(num_prices, hops) for hops in range(2, 6)
    }
    assert estimates == pytest.approx(exact, rel=0.01)
    repartitioned_estimates = loop_estimates.estimate_short_loops(
        edges.repartition(5), 5, seed=1
    )
    assert dict(repartitioned_estimates.collect()) == estimates


def test_short_loop_estimates_cover_all_itineraries_or_raise_when_over_budget(spark):
    edges = complete_graph(spark, vertices=12, prices=6)
    estimates = dict(loop_estimates.estimate_short_loops(edges, 5, seed=1).collect())
    assert estimates == {
        hops: math.perm(12, hops) * math.comb(6, hops) for hops in range(2, 6)
    }
    with pytest.raises(PathBudgetExceeded, match="budget of 5000"):
        loop_estimates.estimate_short_loops(edges, 5, seed=1, max_itineraries=5000)


def test_short_loop_estimates_approximate_exact_counts_on_edge_list(spark, small_data):
    estimates = dict(dense_graph.estimate_loop_counts(spark, small_data).collect())
    for hops, count_query in {
        2: dense_graph.count_round_trips,
        3: dense_graph.count_triangle_loops,
    }.items():
        exact = sum(
            int(row["loop_count"]) for row in count_query(spark, small_data).collect()
        )
        assert estimates[hops] == pytest.approx(exact, rel=0.01)


def test_random_walk_estimates_approximate_brute_force_counts(spark):
    rng = random.Random(9)
    edges = [
        edge._replace(price=Decimal(2 ** rng.randint(0, 30)))
        for edge in random_edges(9, vertices=10, count=150)
    ]
    edges += [
        edge._replace(price=edge.price + Decimal("0.01")) for edge in edges[:60]
    ] + parse_edges("START>V0:1")
    exact = Counter(loop[0].origin for loop in brute_force.loops(edges))
    estimates = estimate_all_loops(create_edge_df(spark, edges), seed=1, trials=400)
    assert dict(estimates.select("root", "loop_estimate").collect()) == pytest.approx(
        {**exact, "START": 0}, rel=0.25
    )


def test_default_random_walk_estimates_approximate_closed_form_on_complete_graph(spark):
    num_vertices, num_prices = 14, 40
    exact = sum(
        math.perm(num_vertices - 1, hops - 1) * math.comb(num_prices, hops)
        for hops in range(2, num_vertices + 1)
    )
    rows = estimate_all_loops(
        complete_graph(spark, num_vertices, num_prices), DEFAULT_SEED
    ).collect()
    assert exact > 1e20 and len(rows) == num_vertices
    assert all(exact / 3 < row.loop_estimate < exact * 3 for row in rows)
    error = abs(sum(row.loop_estimate for row in rows) - num_vertices * exact)
    assert error < 0.25 * num_vertices * exact and error < 3 * math.hypot(
        *(row.standard_error for row in rows)
    )


def test_random_walk_estimates_match_with_and_without_broadcast(spark):
    edges = complete_graph(spark, vertices=3, prices=12)
    broadcast_estimates = collect_multiset(estimate_all_loops(edges, DEFAULT_SEED))
    with session_settings(spark, LARGE_DATA_CONF):
        assert (
            collect_multiset(estimate_all_loops(edges, DEFAULT_SEED))
            == broadcast_estimates
        )
    assert all(estimate > 0 for _, estimate, *_ in broadcast_estimates)


def test_country_loop_estimate_is_deterministic(spark, awkward_data):
    first, second = (
        collect_multiset(product_loops.estimate_country_loop_total(spark, awkward_data))
        for _ in range(2)
    )
    assert first and first == second
