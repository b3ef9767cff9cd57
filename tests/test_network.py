from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from tests import brute_force
from tests.helpers import (
    Edge,
    to_multiset,
    create_edge_df,
    create_df,
    random_edges,
    collect_multiset,
    run_sql,
    spark_work,
    load_edges,
)
from tradeloom.operators import centrality, components
from tradeloom.operators.propagation import propagate_min_values
from tradeloom.queries import network
from tradeloom.queries.sql_parts import IS_COMPLETE
from tradeloom.sources.saved_graph import SavedGraph

NON_NULL_ENDPOINTS_FILTER = "origin IS NOT NULL AND destination IS NOT NULL"


@pytest.fixture(params=["plain", "awkward"])
def data(request, tiny_data, awkward_data):
    if request.param == "plain":
        return tiny_data
    request.getfixturevalue("as_if_large")
    return awkward_data


def expected_strong_components(edges):
    return to_multiset(
        (code, min(members), len(members))
        for code, members in brute_force.strongly_connected_components(edges).items()
    )


def test_connected_components_match_brute_force(spark, data):
    edges = load_edges(data, NON_NULL_ENDPOINTS_FILTER)
    component_by_vertex = brute_force.strongly_connected_components(
        edges + brute_force.reverse_edges(edges)
    )
    assert collect_multiset(network.connected_markets(spark, data)) == to_multiset(
        (
            code,
            min(members),
            len(members),
            sum(edge.origin in members for edge in edges),
        )
        for code, members in component_by_vertex.items()
    )


def test_finds_component_roots_of_long_chains(spark):
    edges = spark.range(1998).selectExpr("id", "id + 2")
    assert dict(components.find_component_roots(edges).collect()) == {
        vertex: vertex % 2 for vertex in range(2, 2000)
    }


def test_vertex_with_only_self_edges_is_singleton_component(spark):
    edges = create_edge_df(
        spark, [Edge(1, "B", "B", Decimal(1)), Edge(2, "B", "B", Decimal(1))]
    )
    assert components.find_connected_components(edges).collect() == [("B", "B", 1, 2)]


def test_strongly_connected_components_match_brute_force(spark, data):
    assert collect_multiset(
        network.trading_circles(spark, data)
    ) == expected_strong_components(load_edges(data, f"{IS_COMPLETE} AND price > 0"))


@pytest.mark.parametrize("max_task_links", [0, components.MAX_TASK_LINKS])
def test_finds_strongly_connected_components_between_two_cliques(spark, max_task_links):
    clique_links = [
        f"{prefix}{a}>{prefix}{b}"
        for prefix in "AZ"
        for a in range(4)
        for b in range(4)
    ]
    connecting_links = "A0>B B>C C>B C>D D>E E>F F>D F>G G>Z0".split()
    edges = [
        Edge(edge_id, *link.split(">"), Decimal(1))
        for edge_id, link in enumerate(clique_links + connecting_links)
    ]
    assert collect_multiset(
        components.find_strongly_connected_components(
            create_edge_df(spark, edges), max_task_links
        )
    ) == expected_strong_components(edges)


def test_community_detection_matches_brute_force(spark, data):
    labels = brute_force.propagate_labels(
        load_edges(data, "origin <> destination"), steps=10
    )
    community_sizes = Counter(labels.values())
    assert collect_multiset(network.trade_blocs(spark, data)) == to_multiset(
        (code, label, community_sizes[label]) for code, label in labels.items()
    )


def test_page_rank_matches_brute_force(spark, data):
    edges = load_edges(data, "origin <> destination AND price > 0 AND quantity > 0")
    expected = brute_force.page_rank(edges, steps=20, damping=0.85)
    assert dict(network.trade_rank(spark, data).collect()) == pytest.approx(
        expected, rel=1e-11
    )


def test_cheapest_routes_from_hub_match_brute_force(spark, data):
    edges = load_edges(data, "origin <> destination AND price > 0")
    adjacency = brute_force.group_by_origin(edges)
    hub = min(adjacency, key=lambda code: (-len(adjacency[code]), code))
    shortest_paths = brute_force.shortest_paths(adjacency, hub)
    expected = [
        (code, cost, shortest_paths[code][0])
        for code, cost in brute_force.shortest_path_costs(edges, hub).items()
    ]
    assert collect_multiset(
        network.cheapest_routes_from_hub(spark, data)
    ) == to_multiset(expected)


def test_reachability_estimates_approximate_exact_counts(spark, data):
    edges = load_edges(data, NON_NULL_ENDPOINTS_FILTER)
    adjacency = brute_force.group_by_origin(edges)
    exact = {
        code: len(brute_force.shortest_paths(adjacency, code, 4)) - 1
        for code in brute_force.vertices(edges)
    }
    assert dict(network.approx_site_reach(spark, data).collect()) == pytest.approx(
        exact, rel=0.1
    )


def test_betweenness_per_category_matches_brute_force(spark, data):
    graphs = defaultdict(list)
    edges_sql = "SELECT product_category, origin, destination FROM trades WHERE origin <> destination"
    for category, origin, destination in run_sql(
        data, f"{edges_sql} AND product_category IS NOT NULL"
    ):
        graphs[category].append(Edge(0, origin, destination, Decimal(1)))
    assert collect_multiset(network.transit_countries(spark, data)) == to_multiset(
        (category, code, score)
        for category, edges in graphs.items()
        for code, score in brute_force.betweenness(edges).items()
    )


def test_betweenness_handles_graph_above_matrix_size_limit(spark):
    graphs = {
        1: random_edges(6, vertices=25, count=90),
        2: random_edges(7, vertices=6, count=14),
    }
    edges = create_edge_df(
        spark,
        [
            edge._replace(load_no=load_no)
            for load_no, edges in graphs.items()
            for edge in edges
        ],
    )
    assert collect_multiset(
        centrality.compute_betweenness(edges, "load_no", max_matrix_vertices=10)
    ) == to_multiset(
        (load_no, code, score)
        for load_no, edges in graphs.items()
        for code, score in brute_force.betweenness(edges).items()
    )


def test_merge_vertices_inserts_new_codes_once_and_preserves_existing_rows(
    spark, tmp_path
):
    graph = SavedGraph(spark, str(tmp_path))
    graph.vertices.replace(
        create_df(spark, [("ESP", "Spain"), ("FRA", None)], "code string, name string")
    )
    for _ in range(2):
        graph.merge_vertices(
            create_df(
                spark, [["FRA"], ["DEU"], ["DEU"], ["esp"], [None]], "code string"
            )
        )
        assert collect_multiset(graph.vertices.read()) == to_multiset(
            [("ESP", "Spain"), ("FRA", None), ("DEU", None), ("esp", None)]
        )


@pytest.mark.usefixtures("either_size")
def test_propagation_shuffles_messages_but_not_unchanged_state(spark):
    initial_state = spark.range(-9999, 1).selectExpr("id AS code", "0L AS value")
    shuffle_counts = []
    for hops in (1, 6):

        def send_messages(frontier):
            return frontier.filter(f"code >= 0 AND code < {hops}").selectExpr(
                "code + 1 AS code", "value", "hops"
            )

        with spark_work(spark) as metrics:
            assert (
                propagate_min_values(initial_state, ["code"], send_messages).count()
                == 10_000 + hops
            )
        shuffle_counts.append(metrics["rows_shuffled"])
    assert shuffle_counts[1] - shuffle_counts[0] < 100
