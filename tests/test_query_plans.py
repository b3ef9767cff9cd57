"""Tests for physical plan properties that cannot be verified from query results alone."""

import pytest

from tradeloom.queries.catalog import QUERIES
from tradeloom.session import session_settings


@pytest.fixture
def plan_of(spark, tiny_data, capsys):
    def explain(name):
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            QUERIES[name](spark, tiny_data).explain()
        return capsys.readouterr().out

    return explain


def test_prepare_edges_pushes_down_filters_and_prunes_columns_without_shuffle(plan_of):
    plan = plan_of("prepare_edges")
    assert "Not(EqualTo(quantity,0))" in plan
    assert not any(keyword in plan for keyword in ("description", "Exchange", "Python"))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("match_endpoints", 0),
        ("price_ladders", 1),
        ("running_quantity", 1),
        ("reconcile_graph_with_source", 1),
        ("ladder_fill", 2),
        ("count_round_trips", 2),
    ],
)
def test_downstream_operators_reuse_partitioning(plan_of, name, shuffles):
    assert plan_of(name).count("Exchange hashpartitioning") == shuffles


def test_window_group_limit_is_applied_before_shuffle(plan_of):
    limit_lines = [
        line
        for line in plan_of("sample_trades_per_route").splitlines()
        if "WindowGroupLimit" in line
    ]
    assert any(line.endswith("Partial") for line in limit_lines)
