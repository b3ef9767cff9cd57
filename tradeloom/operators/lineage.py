"""Materialize intermediate results in shared storage so they survive executor loss."""

import itertools
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tradeloom.session import get_shuffle_partitions
from tradeloom.sources.bucketed import write_bucketed
from tradeloom.sources.folders import new_scratch_folder, get_shared_folder

Step = Callable[[DataFrame], DataFrame]

_MATERIALIZE_INTERVAL = 5


def checkpoint(frame: DataFrame) -> DataFrame:
    """Write `frame` to a reliable checkpoint and truncate its lineage."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def written(frame: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize `frame` as Parquet. Unlike `checkpoint`, this gives column pruning and accurate size statistics."""
    folder = new_scratch_folder(frame.sparkSession, "table")
    frame.write.partitionBy(*partition_by).parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def bucketed(
    frame: DataFrame, keys: Sequence[str], buckets: int | None = None
) -> DataFrame:
    """Materialize `frame` bucketed and sorted by `keys`, so later joins on them shuffle only the other side."""
    spark = frame.sparkSession
    return write_bucketed(
        frame,
        new_scratch_folder(spark, "buckets"),
        keys,
        buckets or get_shuffle_partitions(spark),
    )


def scanned(frame: DataFrame) -> DataFrame:
    """Evaluate `frame` with a no-op write to trigger side effects such as observed metrics."""
    frame.write.format("noop").mode("append").save()
    return frame


def save_with_metrics(
    frame: DataFrame, save: Step = checkpoint, **metric_exprs: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Save `frame` and evaluate the named SQL aggregates over it in the same pass."""
    observation = Observation()
    saved = save(
        frame.observe(
            observation,
            *(F.expr(sql).alias(name) for name, sql in metric_exprs.items()),
        )
    )
    return saved, observation.get


def iterate(
    state: DataFrame, step: Step, continue_condition: str = "true"
) -> Iterator[DataFrame]:
    """Apply `step` repeatedly, yielding each materialized state, until no row matches `continue_condition`.

    A checkpoint inherits the optimizer's size estimate, which a self-join squares. The state is written to
    Parquet every few iterations to reset the estimate before it grows large enough to stall planning.
    """
    for iteration in itertools.count(1):
        save = checkpoint if iteration % _MATERIALIZE_INTERVAL else written
        state, metrics = save_with_metrics(
            step(state), save, unfinished=f"count_if({continue_condition})"
        )
        yield state
        if not metrics["unfinished"]:
            return


def converge(state: DataFrame, step: Step, continue_condition: str) -> DataFrame:
    """Run `iterate` to convergence and return the final state."""
    return deque(iterate(state, step, continue_condition), maxlen=1).pop()


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), frames)
