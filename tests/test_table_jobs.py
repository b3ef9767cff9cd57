"""Tests for saved-table jobs that are interrupted, rerun or combined."""

from pathlib import Path

import pytest

from tests.helpers import to_multiset, collect_multiset, run_sql
from tradeloom.plans import dictionaries, graph_loads, loop_tables, year_slices
from tradeloom.sources.saved_graph import SavedGraph
from tradeloom.sources.tables import table_path


@pytest.fixture
def graph(spark, tmp_path):
    return SavedGraph(spark, str(tmp_path / "graph"))


@pytest.fixture
def trades(awkward_data):
    return table_path(awkward_data, "trades")


@pytest.fixture
def edges(tiny_data):
    return table_path(tiny_data, "priced_edges")


def data_files(folder):
    return set(Path(folder).rglob("part-*.parquet"))


def test_repeated_load_duplicates_edges_unless_named(
    spark, awkward_data, trades, graph
):
    ((valid_count, invalid_count),) = run_sql(
        awkward_data,
        "SELECT count(origin || destination) AS good, count(*) - good FROM trades",
    )
    for load_name in (None, "second", "second"):
        graph_loads.load_graph_from_table(spark, trades, graph.folder, load=load_name)
    assert graph.edges.read().count() == 2 * valid_count
    assert graph.quarantine("trades").read().count() == 2 * invalid_count > 0
    assert set(collect_multiset(graph.vertices.read()).values()) == {1}


def test_resumed_bulk_load_ingests_each_line_exactly_once(spark, tmp_path, graph):
    lines = "".join(f"B,C,1.5,{n}\n" for n in range(30))
    (tmp_path / "a.csv").write_text(f"origin,destination,price,quantity\n{lines}")
    (tmp_path / "b.csv").write_text("destination,note,origin\nB,,D\nB,,D\n,,D\n")

    def run_load(**options):
        graph_loads.load_graph_from_edge_csv(
            spark, f"{tmp_path}/*.csv", graph.folder, load="march", **options
        )

    run_load(batches=2, stop_after=1)
    assert 0 < graph.edges.read().count() < 32
    with pytest.raises(ValueError, match="number of batches"):
        run_load(batches=3)
    run_load(batches=2)
    run_load(batches=2)
    assert collect_multiset(graph.edges.read()) == {
        ("B", "C", 1.5, n): 1 for n in range(30)
    } | {("D", "B", None, None): 2}
    assert sorted(graph.vertices.read().collect()) == [("B",), ("C",), ("D",)]
    assert graph.quarantine("lines").read().select("line_no", "status").collect() == [
        (4, "no_country")
    ]


def test_merge_edge_vertices_is_idempotent(spark, tiny_data, edges, graph):
    graph_loads.save_graph(
        spark, graph.folder, vertices_path=table_path(tiny_data, "sites")
    )
    graph_loads.merge_edge_vertices(spark, edges, graph.folder)
    first_result = collect_multiset(graph.vertices.read())
    graph_loads.merge_edge_vertices(spark, edges, graph.folder)
    assert collect_multiset(graph.vertices.read()) == first_result


def test_upsert_and_compaction_are_idempotent_and_preserve_null_id_edges(
    spark, awkward_data, trades, edges, graph
):
    graph_loads.save_graph(
        spark, graph.folder, trades_path=table_path(awkward_data, "graph_trades")
    )
    graph_loads.append_priced_edges(spark, edges, graph.folder)
    null_id_count = graph.edges.read().filter("id IS NULL").count()
    results = []
    for _ in range(2):
        graph_loads.upsert_trades(spark, trades, graph.folder)
        graph_loads.compact_edges(spark, graph.folder)
        results.append(collect_multiset(graph.edges.read().drop("action")))
    assert results[0] == results[1]
    assert graph.edges.read().filter("id IS NULL").count() == null_id_count > 0


def test_upsert_load_and_compaction_leave_one_row_per_id(
    spark, awkward_data, trades, graph
):
    for job in (graph_loads.upsert_trades, graph_loads.load_graph_from_table):
        job(spark, trades, graph.folder)
    graph_loads.compact_edges(spark, graph.folder)
    expected = run_sql(
        awkward_data,
        "SELECT DISTINCT id, false FROM trades WHERE origin || destination IS NOT NULL",
    )
    assert collect_multiset(
        graph.edges.read().select("id", "conflicting")
    ) == to_multiset(expected)


def test_repeated_upsert_does_not_duplicate_quarantined_rows(spark, trades, graph):
    snapshots = []
    for _ in range(2):
        graph_loads.upsert_trades(spark, trades, graph.folder)
        snapshots.append(collect_multiset(graph.quarantine("trades").read()))
    assert snapshots[0] and snapshots[0] == snapshots[1]


def test_extend_dictionary_is_idempotent_and_indexing_rejects_duplicate_vertex_ids(
    spark, edges, tmp_path
):
    dictionary = dictionaries.get_dictionary_table(spark, str(tmp_path))
    dictionaries.extend_dictionary(spark, edges, str(tmp_path))
    first_result = collect_multiset(dictionary.read())
    dictionaries.extend_dictionary(spark, edges, str(tmp_path))
    assert collect_multiset(dictionary.read()) == first_result

    dictionary.append(spark.sql("SELECT 'intruder' AS code, 1L AS vertex_id"))
    with pytest.raises(ValueError, match="share the number 1"):
        dictionaries.index_edges(spark, edges, str(tmp_path))


def test_resumed_extract_skips_completed_partitions(spark, trades, tiny_data, tmp_path):
    year_slices.extract_in_slices(
        spark, trades, str(tmp_path), slices_per_pass=5, stop_after=1
    )
    first_pass_files = data_files(tmp_path / "trades")
    assert len({file.parent for file in first_pass_files}) == 5
    year_slices.extract_in_slices(spark, trades, str(tmp_path))
    assert first_pass_files < data_files(tmp_path / "trades")
    assert collect_multiset(
        spark.read.parquet(f"{tmp_path}/trades").drop("slice_name")
    ) == collect_multiset(spark.read.parquet(trades))
    with pytest.raises(RuntimeError, match="but the source has"):
        year_slices.extract_in_slices(
            spark, table_path(tiny_data, "trades"), str(tmp_path)
        )


def test_reload_year_overwrites_only_its_partition_and_can_empty_it(
    spark, awkward_data, tiny_data, trades, tmp_path
):
    folder = str(tmp_path / "edges")
    year_slices.save_edges_by_year(
        spark, table_path(awkward_data, "graph_trades"), folder
    )
    other_partition_files = data_files(folder) - data_files(f"{folder}/slice_name=9999")
    results = []
    for source in (trades, trades, table_path(tiny_data, "trades")):
        year_slices.reload_year(spark, source, folder, year=9999)
        results.append(
            collect_multiset(
                year_slices.read_slices(spark, folder).filter("slice_name = '9999'")
            )
        )
    assert results[0] and results[0] == results[1] and not results[2]
    assert other_partition_files < data_files(folder)


def test_refresh_loop_table_is_idempotent(spark, edges, tmp_path):
    loop_tables.write_loop_table(spark, edges, str(tmp_path), last_load=11)
    results = [
        collect_multiset(loop_tables.get_loop_table(spark, str(tmp_path)).read())
    ]
    for _ in range(2):
        loop_tables.refresh_loop_table(
            spark, edges, str(tmp_path), arrived=12, expired=1
        )
        results.append(
            collect_multiset(loop_tables.get_loop_table(spark, str(tmp_path)).read())
        )
    assert results[0] != results[1] == results[2]
