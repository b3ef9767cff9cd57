"""Results must stay correct when an executor's shuffle files and cached blocks are lost."""

import pytest

from tests import brute_force
from tests.helpers import create_edge_df, random_edges
from tradeloom.functions.loops import edge_ids
from tradeloom.operators.loop_search import find_loops
from tradeloom.operators.windows import ROW_NUMBER, with_window_aggregates

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_loop_search_recovers_from_executor_loss_after_every_stage(spark, losses):
    edges = random_edges(2, vertices=9, count=120)
    loops_df = find_loops(create_edge_df(spark, edges), carry=["edge_id"]).select(
        edge_ids()
    )
    assert sorted(row[0] for row in loops_df.collect()) == sorted(
        map(brute_force.name, brute_force.loops(edges))
    )
    assert len(losses) > 3


def test_window_over_hot_key_recovers_from_executor_loss(spark, losses):
    df = spark.range(0, 5000, numPartitions=5).selectExpr("id * 0 AS key", "id")
    assert (
        with_window_aggregates(df, ["key"], ["id"], place=ROW_NUMBER)
        .filter("place = id + 1")
        .count()
        == 5000
    )
    assert losses
