"""Operators on overlapping loops: allocate shared edge quantities and select edges to audit."""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions.loops import edge_ids, price_spread
from tradeloom.functions.prices import to_amount
from tradeloom.operators.components import find_component_roots
from tradeloom.operators.kernels import allocate_sequentially
from tradeloom.operators.lineage import (
    checkpoint,
    iterate,
    save_with_metrics,
    union_all,
)
from tradeloom.operators.skew import apply_to_small_groups, find_hot_keys, lookup_join
from tradeloom.operators.windows import (
    running_aggregate,
    with_group_totals,
    with_window_aggregates,
)
from tradeloom.schemas import PRICE_TYPE

MAX_TASK_LOOPS = 200_000


def allocate_quantities(
    loops: DataFrame, max_task_loops: int = MAX_TASK_LOOPS
) -> DataFrame:
    """Greedily allocate edge quantities in descending spread order and return the loops with a positive `lot`.

    Each loop is allocated the minimum remaining quantity of its edges, which is deducted from all of them.
    Loops compete only within a connected component (`ring`) of loops linked by shared edges. Components with
    at most `max_task_loops` loops are processed in one sorted pass within a task. Larger ones use a
    distributed algorithm that gives the same result.
    """
    edges = F.expr(
        "transform(steps, step -> struct(step.edge_id AS edge_id, step.quantity AS quantity)) AS edges"
    )
    min_edge_id = F.array_min("steps.edge_id").alias("anchor")
    eligible_loops = loops.filter("array_min(steps.quantity) > 0")
    candidates = checkpoint(
        eligible_loops.select(edge_ids(), "root", price_spread(), edges, min_edge_id)
    )
    components = find_component_roots(
        candidates.selectExpr("explode(edges.edge_id)", "anchor")
    ).toDF("anchor", "ring")
    labelled_loops = lookup_join(candidates, components, ["anchor"], "left").withColumn(
        "ring", F.coalesce("ring", "anchor")
    )
    with_sizes = with_group_totals(labelled_loops, ["ring"], loops=F.count("*"))
    with_sizes, metrics = save_with_metrics(
        with_sizes, total="count(*)", largest="max(loops)"
    )

    def allocate_batch(batch: pa.Table) -> pa.Table:
        sorted_batch = batch.sort_by(
            [("spread", "descending"), ("edge_ids", "ascending")]
        )
        lots = allocate_sequentially(loop.as_py() for loop in sorted_batch["edges"])
        return sorted_batch.select(["edge_ids", "root", "spread"]).append_column(
            "lot", pa.array(lots, pa.int64())
        )

    is_small = F.col("loops") <= max_task_loops
    schema = f"edge_ids string, root string, spread {PRICE_TYPE}, lot bigint"
    lots = apply_to_small_groups(
        with_sizes.filter(is_small), "ring", metrics["total"], allocate_batch, schema
    ).filter("lot > 0")
    if (metrics["largest"] or 0) > max_task_loops:
        lots = lots.unionByName(_allocate_distributed(with_sizes.filter(~is_small)))
    return lots.withColumn("gain", to_amount(F.expr("lot * spread")))


def _allocate_distributed(loops: DataFrame) -> DataFrame:
    """Allocate quantities across the cluster, resolving many loops per iteration.

    A loop is allocated its full demand if each of its edges could also cover every pending loop ranked before
    it. This always holds for the first pending loop, so every iteration makes progress.
    """
    loop_edges = checkpoint(
        loops.select("*", F.inline("edges")).selectExpr(
            "edge_ids",
            "root",
            "spread",
            "edge_id",
            "quantity AS remaining",
            "0L AS lot",
        )
    )
    hot_keys = find_hot_keys(loop_edges, ["edge_id"])
    loop_window = Window.partitionBy("edge_ids")

    def allocate_round(state: DataFrame) -> DataFrame:
        pending = (
            with_group_totals(state, ["edge_id"], hot_keys, taken=F.sum("lot"))
            .filter("lot = 0")
            .withColumn("remaining", F.expr("remaining - taken"))
            .withColumn("wanted", F.min("remaining").over(loop_window))
            .filter("wanted > 0")
        )
        demand = running_aggregate("sum", "CAST(wanted AS decimal(28,0))")
        with_demand = with_window_aggregates(
            pending,
            ["edge_id"],
            [F.desc("spread"), "edge_ids"],
            hot_keys,
            demand=demand,
        )
        lot = F.when(
            F.bool_and(F.expr("demand <= remaining")).over(loop_window), F.col("wanted")
        ).otherwise(0)
        return with_demand.withColumn("lot", lot).select(*state.columns)

    allocated = union_all(
        state.filter("lot > 0")
        for state in iterate(loop_edges, allocate_round, "lot = 0")
    )
    return allocated.select("edge_ids", "root", "spread", "lot").distinct()


def find_loop_breaking_edges(loops: DataFrame) -> DataFrame:
    """Return the `edge_id`s of a small, minimal hitting set: every loop contains one and none is redundant.

    In each iteration, every unbroken loop votes for its candidate edge that appears in the most unbroken loops,
    and edges with no votes are dropped. An edge is selected when it is the only remaining candidate of some
    loop; no edge selected later can belong to that loop, so it never becomes redundant. The lowest-ranked edge
    with a vote always qualifies, so every iteration makes progress.
    """
    loop_edges = loops.select(edge_ids(), F.explode("steps.edge_id").alias("edge_id"))
    candidates = checkpoint(loop_edges.withColumn("picked", F.lit(False)))
    hot_keys = find_hot_keys(candidates, ["edge_id"])
    loop_window = Window.partitionBy("edge_ids")

    def run_voting_round(state: DataFrame) -> DataFrame:
        unbroken = (
            state.withColumn("broken", F.bool_or("picked").over(loop_window))
            .filter("NOT broken")
            .drop("picked")
        )
        with_counts = with_group_totals(
            unbroken, ["edge_id"], hot_keys, loops=F.count("*")
        )
        rank_window = loop_window.orderBy(
            F.desc("loops"), F.xxhash64("edge_id"), "edge_id"
        )
        ranked = with_counts.withColumn("choice", F.row_number().over(rank_window))
        voted_edges = with_group_totals(
            ranked, ["edge_id"], hot_keys, best_choice=F.min("choice")
        ).filter("best_choice = 1")
        flagged = voted_edges.withColumn("alone", F.count("*").over(loop_window) == 1)
        return with_group_totals(
            flagged, ["edge_id"], hot_keys, picked=F.bool_or("alone")
        ).select(*state.columns)

    selected_edges = (
        state.filter("picked")
        for state in iterate(candidates, run_voting_round, "NOT picked")
    )
    return union_all(selected_edges).select("edge_id").distinct()
