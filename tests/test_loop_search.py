from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.helpers import Edge, create_edge_df, create_df, parse_edges, random_edges
from tradeloom.functions.loops import edge_ids
from tradeloom.operators.loop_analysis import format_loops
from tradeloom.operators.loop_search import (
    PathBudgetExceeded,
    find_loops,
    find_loops_through,
    non_decreasing,
)
from tradeloom.operators.paths import BAND_SIZE, rank_edges
from tradeloom.operators.propagation import filter_edges_on_marked_chains
from tradeloom.schemas import LOADED_EDGE_SCHEMA

CASES = {
    "shortest": ("B>C:1 C>B:2", ["BC"]),
    "equal prices": ("B>C:2 C>B:2", []),
    "rooted at the cheapest edge": ("B>C:3 C>D:1 D>B:2", ["CDB"]),
    "no rising rotation": ("B>C:1 C>D:3 D>B:2", []),
    "self-edges only": ("B>B:1 B>B:2", []),
    "self-edge on the way": ("B>C:1 C>C:2 C>B:3", ["BC"]),
    "first price not above zero": ("B>C:0 B>C:-1 C>B:2", []),
    "equal edges": ("B>C:1 B>C:1 C>B:2 C>B:2 C>B:2", ["BC"] * 6),
    "one edge in two loops": ("B>C:1 C>B:2 B>C:3", ["BC", "CB"]),
    "inner loop": ("B>C:1 C>D:2 D>C:3 C>B:4", ["BC", "CD"]),
    "figure eight": ("B>C:1 C>B:2 B>D:3 D>B:4", ["BC", "BD"]),
    "one cent apart": ("A>C:262144.01 C>A:262144.02", ["AC"]),
}


def names(loops):
    return Counter(row["edge_ids"] for row in loops.select(edge_ids()).collect())


def expected_names(edges, predicate=lambda loop: True):
    expected = Counter(
        brute_force.name(loop) for loop in brute_force.loops(edges) if predicate(loop)
    )
    assert expected
    return expected


def make_ring_edges(size):
    return [Edge(i, f"R{i}", f"R{(i + 1) % size}", Decimal(i + 1)) for i in range(size)]


def test_finds_expected_loops_per_graph(spark):
    rows = [
        (case, *edge)
        for case, (edge_spec, _) in CASES.items()
        for edge in parse_edges(edge_spec)
    ]
    loops = find_loops(
        create_df(spark, rows, f"graph string, {LOADED_EDGE_SCHEMA}"), by=["graph"]
    )
    actual = loops.select("graph", F.array_join("steps.origin", "")).collect()
    assert sorted(actual) == sorted(
        (case, loop) for case, (_, expected) in CASES.items() for loop in expected
    )


def test_formats_loop_as_report_line(spark):
    edges = [
        Edge(1, "AUS", "ESP", Decimal("1.25"), 10),
        Edge(2, "ESP", "AUS", Decimal(2), -4),
    ]
    report = format_loops(find_loops(create_edge_df(spark, edges), carry=["quantity"]))
    assert report.collect() == [("AUS", 2, "AUS (1.25, 10) -> ESP (2.0, -4) -> AUS")]


@pytest.mark.usefixtures("either_size")
def test_finds_loops_through_hub_with_many_price_bands(spark):
    edges = random_edges(1, vertices=350, count=12 * BAND_SIZE, prices=60)
    edges += [Edge(-i, f"V{i}", "V0", Decimal(i) / 4) for i in range(1, 60, 3)]
    assert names(
        find_loops(create_edge_df(spark, edges), carry=["edge_id"])
    ) == expected_names(edges)


def test_rows_per_join_key_are_capped_at_band_size(spark):
    star_edges = [Edge(i, "HUB", f"V{i}", Decimal(1)) for i in range(10 * BAND_SIZE)]
    key_counts = (
        rank_edges(create_edge_df(spark, star_edges))
        .groupBy("step.origin", "band")
        .count()
    )
    assert key_counts.agg(F.max("count")).first()[0] == BAND_SIZE


def test_loop_length_is_unlimited_by_default(spark):
    assert find_loops(create_edge_df(spark, make_ring_edges(42))).select(
        "root", "hops"
    ).collect() == [("R0", 42)]


@pytest.mark.parametrize("max_hops", [2, 6])
def test_max_hops_excludes_only_longer_loops(spark, max_hops):
    edges = (
        random_edges(2, vertices=9, count=120)
        + make_ring_edges(7)
        + parse_edges("R5>R0:9")
    )
    loops = find_loops(
        create_edge_df(spark, edges), carry=["edge_id"], max_hops=max_hops
    )
    assert (
        names(loops)
        == expected_names(edges, lambda loop: len(loop) <= max_hops)
        != expected_names(edges)
    )


def test_custom_rule_applies_to_every_hop(spark):
    edges = random_edges(3, vertices=7, count=80)
    loops = find_loops(
        create_edge_df(spark, edges),
        carry=["edge_id", "load_no"],
        rule=non_decreasing("load_no"),
    )
    assert names(loops) == expected_names(
        edges, lambda loop: list(loop) == sorted(loop, key=lambda edge: edge.load_no)
    )


def test_search_resumes_from_checkpoint_after_exceeding_path_budget(spark, tmp_path):
    edges = random_edges(2, vertices=9, count=120)
    search_kwargs = {
        "edges": create_edge_df(spark, edges),
        "carry": ["edge_id"],
        "progress_dir": str(tmp_path),
    }
    with pytest.raises(PathBudgetExceeded, match="budget of 150"):
        find_loops(**search_kwargs, max_paths=150)
    (first_checkpoint,) = tmp_path.iterdir()

    assert names(find_loops(**search_kwargs)) == expected_names(edges)
    assert list(tmp_path.glob("*hops-2-*")) == [first_checkpoint]


def test_resumed_search_finds_all_loops_after_adding_dead_end_edges(spark, tmp_path):
    edges = parse_edges(
        "A>B:1 A>B:1.1 A>B:1.2 A>B:1.3 B>C:2 B>C:2.1 B>C:2.2 B>C:2.3 C>A:3"
    )
    search_kwargs = {"carry": ["edge_id"], "progress_dir": str(tmp_path)}
    with pytest.raises(PathBudgetExceeded):
        find_loops(create_edge_df(spark, edges), **search_kwargs, max_paths=5)
    dead_end_edges = [Edge(100 + i, "C", f"Z{i}", Decimal(50 + i)) for i in range(70)]
    assert (
        find_loops(
            create_edge_df(spark, edges + dead_end_edges), **search_kwargs
        ).count()
        == 16
    )


def test_checkpoint_is_not_reused_for_different_edges(spark, tmp_path):
    for size in (3, 4):
        assert (
            find_loops(
                create_edge_df(spark, make_ring_edges(size)), progress_dir=str(tmp_path)
            ).first()["hops"]
            == size
        )


@pytest.mark.parametrize("new_edges", [1, 40])
def test_incremental_search_returns_only_loops_with_a_new_edge(spark, new_edges):
    edges = random_edges(4, vertices=12, count=90)
    loops = find_loops_through(
        create_edge_df(spark, edges), f"edge_id <= {new_edges}", carry=["edge_id"]
    )
    assert names(loops) == expected_names(
        edges, lambda loop: min(loop).edge_id <= new_edges
    )


def test_filter_keeps_only_edges_on_increasing_paths_through_marked_edge(spark):
    edges = parse_edges("A>B:1 B>C:2 C>D:3 D>E:4 E>F:5 X>B:2 E>Y:4 P>Q:1")
    filtered_edges = filter_edges_on_marked_chains(
        create_edge_df(spark, edges).withColumn("marked", F.expr("edge_id = 3")),
        "marked",
    )
    assert sorted(row["edge_id"] for row in filtered_edges.collect()) == [1, 2, 3, 4, 5]
