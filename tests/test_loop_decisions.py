from decimal import Decimal

import pytest

from tests import brute_force
from tests.helpers import (
    Edge,
    to_multiset,
    create_edge_df,
    random_edges,
    collect_multiset,
    spark_work,
    load_edges,
)
from tradeloom.operators.loop_decisions import (
    allocate_quantities,
    find_loop_breaking_edges,
)
from tradeloom.operators.loop_search import find_loops
from tradeloom.queries import site_loops
from tradeloom.queries.sql_parts import IS_COMPLETE

# All 300 loops share the first edge, whose quantity covers only 250 of them.
FAN_OUT_EDGES = [Edge(0, "B", "C", Decimal(1), 499)] + [
    Edge(n, "C", "B", Decimal(2 + n % 40), 2) for n in range(1, 301)
]
GRAPHS = {"tangled": random_edges(5, vertices=8, count=60), "fan": FAN_OUT_EDGES}


def create_loop_df(spark, edges):
    return find_loops(create_edge_df(spark, edges), carry=["edge_id", "quantity"])


def expected_allocations(edges):
    return to_multiset(
        (
            brute_force.name(loop),
            loop[0].origin,
            brute_force.spread(loop),
            quantity,
            quantity * brute_force.spread(loop),
        )
        for loop, quantity in brute_force.allocate_lots(edges).items()
    )


def assert_minimal_loop_cut(result, edges):
    cut_edge_ids = [row["edge_id"] for row in result.collect()]
    cut_ids_per_loop = [
        [edge.edge_id for edge in loop if edge.edge_id in cut_edge_ids]
        for loop in brute_force.loops(edges)
    ]
    assert cut_ids_per_loop and all(cut_ids_per_loop)
    assert sorted(cut_edge_ids) == sorted(
        {ids[0] for ids in cut_ids_per_loop if len(ids) == 1}
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("graph", GRAPHS)
def test_allocation_and_loop_cut_handle_heavily_shared_edges(spark, graph):
    loops = create_loop_df(spark, GRAPHS[graph])
    assert collect_multiset(allocate_quantities(loops)) == expected_allocations(
        GRAPHS[graph]
    )
    assert collect_multiset(
        allocate_quantities(loops, max_task_loops=2)
    ) == expected_allocations(GRAPHS[graph])
    assert_minimal_loop_cut(find_loop_breaking_edges(loops), GRAPHS[graph])


def test_allocation_job_count_does_not_scale_with_parallel_edges(spark):
    job_counts = []
    for num_parallel in (10, 30):
        edges = [
            Edge(n, *("BC" if n < num_parallel else "CB"), Decimal(1 + n), 5)
            for n in range(2 * num_parallel)
        ]
        loops = create_loop_df(spark, edges)
        with spark_work(spark) as metrics:
            assert collect_multiset(allocate_quantities(loops)) == expected_allocations(
                edges
            )
        job_counts.append(metrics["jobs"])
    # Adaptive query execution may add a job or two. One iteration per parallel edge would add at least 20.
    assert job_counts[1] <= job_counts[0] + 3


def test_loop_cut_contains_only_the_edge_shared_by_all_loops(spark):
    assert find_loop_breaking_edges(create_loop_df(spark, FAN_OUT_EDGES)).collect() == [
        (0,)
    ]


def test_site_graph_allocation_matches_brute_force(spark, tiny_data):
    expected = expected_allocations(load_edges(tiny_data, IS_COMPLETE))
    assert (
        collect_multiset(site_loops.allocate_loop_quantities(spark, tiny_data))
        == expected
    )


def test_loop_cut_is_minimal_on_edge_case_data(spark, awkward_data):
    cut_edges = site_loops.loop_breaking_edges(spark, awkward_data)
    assert_minimal_loop_cut(cut_edges, load_edges(awkward_data, IS_COMPLETE))
