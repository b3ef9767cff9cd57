"""Search for loops with strictly increasing prices.

A loop is two or more edges, each starting where the previous one ended and the last ending at the
first origin (the root), with distinct origins and positive, strictly increasing prices. Each cycle
is therefore found once, from its lowest-priced edge, and parallel edges produce separate loops.
"""

import hashlib
import logging
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.operators.lineage import checkpoint, save_with_metrics, union_all
from tradeloom.operators.paths import (
    path_update_exprs,
    filter_closed_paths,
    build_successor_table,
    onward_bands,
    rank_edges,
    seed_paths,
    repartition_paths,
)
from tradeloom.operators.propagation import filter_edges_on_marked_chains
from tradeloom.operators.skew import JoinTable, repeat_rows, total_bytes_sql
from tradeloom.sources.saved_table import SavedTable

StepRule = Callable[[Column, Column], Column]

CHAINED_HOPS = 4
PRUNING_THRESHOLD = 0.02

# A path ending in this edge can still be extended and closed; `dearest_in` is the highest price into its root.
_IS_EXTENDABLE = "edge_onward > 0 AND step.price < dearest_in"
# This edge can follow another edge, and either has a successor or can close a loop.
_IS_VALID_SUCCESSOR = (
    "cheapest_in < step.price AND (edge_onward > 0 OR cheapest_out < step.price)"
)

_log = logging.getLogger(__name__)


class PathBudgetExceeded(RuntimeError):
    """Raised when a search exceeds the caller's limit on open paths."""


def find_loops(
    edges: DataFrame,
    *,
    by: Sequence[str] = (),
    carry: Sequence[str] = (),
    max_hops: int | None = None,
    max_paths: int | None = None,
    rule: StepRule | None = None,
    progress_dir: str | None = None,
) -> DataFrame:
    """Return one row per loop in `edges`, with the columns `by`, `root`, `hops` and `steps`.

    Open paths are extended with one join per hop until none remain. A path is pruned only when it cannot
    close: no higher-priced edge leaves its tip, or none enters its root. Paths are saved after every hop, or
    every few hops when the edges are broadcast, so losing an executor recomputes at most one such stage.

    Args:
        edges: Rows with `origin`, `destination` and a `price` per unit.
        by: Grouping columns that split the edges into independent graphs, all searched at once.
        carry: Additional edge columns to include in each step.
        max_hops: Maximum number of edges in a loop.
        max_paths: Raise `PathBudgetExceeded` if more open paths than this remain after any hop.
        rule: Additional predicate for following an edge, given the `steps` so far and the new `step`.
        progress_dir: Directory for saved stages. The same search on the same edges resumes after the last one.
    """
    ranked = rank_edges(edges.filter("origin != destination"), by, carry)
    # Compute the fingerprint before dropping dead ends, because they affect the bands of the other edges.
    ranked, metrics = save_with_metrics(
        ranked,
        lambda df: checkpoint(
            df.filter(f"({_IS_EXTENDABLE}) OR ({_IS_VALID_SUCCESSOR})")
        ),
        paths=f"count_if({_IS_EXTENDABLE})",
        repeated="count_if(edge_copies > 1)",
        edges="sum(edge_copies)",
        checksum=f"bit_xor(xxhash64({', '.join([*by, 'destination', 'step', 'edge_copies'])}))",
        following_bytes=total_bytes_sql(ranked, _IS_VALID_SUCCESSOR),
    )
    successors = build_successor_table(
        ranked.filter(_IS_VALID_SUCCESSOR), by, CHAINED_HOPS, metrics["following_bytes"]
    )
    frontier = seed_paths(ranked.filter(_IS_EXTENDABLE), [*by, "dearest_in"])
    join_condition = F.expr("step.price > last_price")
    if rule:
        frontier = frontier.filter(
            rule(F.slice("steps", 1, 0), F.element_at("steps", 1))
        )
        join_condition &= rule(F.col("steps"), F.col("step"))
    stages = _StageStore(
        frontier,
        progress_dir,
        search=(
            metrics["edges"],
            metrics["checksum"],
            *by,
            *carry,
            max_hops,
            join_condition,
        ),
    )
    hops_per_stage = (
        CHAINED_HOPS if successors.is_broadcast and max_paths is None else 1
    )

    closed_paths = [frontier.limit(0)]
    hops, open_count = 1, metrics["paths"]
    last_hop = math.inf if max_hops is None else max_hops
    while open_count and hops < last_hop:
        if max_paths is not None and open_count > max_paths:
            raise PathBudgetExceeded(
                f"{open_count} open paths of {hops} hops are more than the budget of {max_paths}."
            )
        target_hops = stages.saved_goal(hops) or min(last_hop, hops + hops_per_stage)
        paths = repartition_paths(frontier, open_count, successors)
        for hop in range(hops + 1, target_hops + 1):
            paths = _extend_one_hop(
                paths, successors, join_condition, must_close=hop == last_hop
            )
        stage, open_count = stages.save(paths, hops, target_hops)
        closed_paths.append(filter_closed_paths(stage))
        frontier = stage.filter("tip != root")
        hops = target_hops
        _log.info("%d open paths are left after %d hops.", open_count, hops)

    loops = union_all(closed_paths).select(*by, "root", "hops", "steps", "copies")
    return (repeat_rows(loops) if metrics["repeated"] else loops).select(
        *by, "root", "hops", "steps"
    )


def find_loops_through(
    edges: DataFrame, predicate: str, *, carry: Sequence[str] = ()
) -> DataFrame:
    """Return the loops containing an edge that matches the SQL `predicate`, such as a new edge.

    Each step's `marked` field records whether it matches. If few edges match, the search is pruned to edges
    that share an increasing-price chain with one of them. If many match, nearly every edge qualifies and
    pruning would cost more than it saves.
    """
    flagged = edges.withColumn("marked", F.expr(predicate))
    marked_count, total_count = flagged.selectExpr(
        "count_if(marked)", "count(*)"
    ).first()
    if marked_count < total_count * PRUNING_THRESHOLD:
        flagged = checkpoint(filter_edges_on_marked_chains(flagged, "marked"))
    return find_marked_loops(flagged, carry)


def find_marked_loops(edges: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Search all `edges` and keep the loops with an edge whose boolean column `marked` is true."""
    return find_loops(edges, carry=[*carry, "marked"]).filter(
        "array_contains(steps.marked, true)"
    )


def non_decreasing(column: str) -> StepRule:
    """Return a step rule requiring the carried `column` to be non-decreasing along a loop."""

    def rule(steps: Column, step: Column) -> Column:
        return (F.size(steps) == 0) | (
            step[column] >= F.try_element_at(steps, F.lit(-1))[column]
        )

    return rule


def _extend_one_hop(
    paths: DataFrame, edges: JoinTable, join_condition: Column, must_close: bool
) -> DataFrame:
    """Extend open paths by one hop and pass closed loops through, so hops chain without branching the query plan."""
    # Salt closed loops with a negative band, so they match no edge and one root's loops do not skew a single task.
    salted_band = F.expr("array(-1 - pmod(xxhash64(steps), 1000000))")
    banded_paths = paths.withColumn(
        "band",
        F.explode(F.when(F.expr("tip = root"), salted_band).otherwise(onward_bands())),
    )
    is_viable = F.expr("destination = root")
    if not must_close:
        is_viable |= F.expr(
            f"{_IS_EXTENDABLE} AND NOT array_contains(steps.origin, destination)"
        )
    updates = path_update_exprs()
    columns = (
        (
            f"if(destination IS NULL, {name}, {updates[name]}) AS {name}"
            if name in updates
            else name
        )
        for name in paths.columns
    )
    joined = edges.join_skewed(banded_paths, join_condition & is_viable, "left")
    return joined.filter("tip = root OR destination IS NOT NULL").selectExpr(*columns)


class _StageStore:
    """Stores the paths of each search stage in checkpoints, or in a directory from which a later run can resume."""

    def __init__(self, paths: DataFrame, progress_dir: str | None, search: object):
        self._table = (
            SavedTable(paths.sparkSession, progress_dir, paths.schema)
            if progress_dir
            else None
        )
        self._search = hashlib.sha256(repr(search).encode()).hexdigest()[:16]
        self._earlier = self._table.labels() if self._table else []

    def saved_goal(self, hops: int) -> int | None:
        """Return the target hop count of a previous run's stage starting from `hops`, or None if there is none."""
        prefix = self._label(hops, "")
        return next(
            (
                int(label.removeprefix(prefix))
                for label in self._earlier
                if label.startswith(prefix)
            ),
            None,
        )

    def save(
        self, paths: DataFrame, hops: int, target_hops: int
    ) -> tuple[DataFrame, int]:
        """Save the stage from `hops` to `target_hops` unless already saved, and return it with its open path count."""
        label = self._label(hops, target_hops)
        if label in self._earlier:
            stage = self._table.read_labelled(label)
            return stage, stage.filter("tip != root").count()

        def write_stage(df: DataFrame) -> DataFrame:
            self._table.replace(df, label)
            return self._table.read_labelled(label)

        stage, metrics = save_with_metrics(
            paths,
            write_stage if self._table else checkpoint,
            alive="count_if(tip != root)",
        )
        return stage, metrics["alive"]

    def _label(self, hops: int, target_hops: int | str) -> str:
        return f"{self._search}-hops-{hops + 1}-to-{target_hops}"
