"""Helpers for passing texts to Python workers in size-bounded batches.

A task's working memory scales with the batch size or its longest text, whichever is larger.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tradeloom.llm.documents import text_or_empty

BATCH_BYTES = 2**19

HistogramUpdate = tuple[np.ndarray, np.ndarray | int]


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary").alias("text")


def iter_text_batches(texts: pa.Array) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield (row slice, texts) for consecutive batches of about `BATCH_BYTES` each."""
    batch_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // BATCH_BYTES
    )
    boundaries = [0, *(np.flatnonzero(np.diff(batch_ids)) + 1).tolist(), len(texts)]
    for start, end in zip(boundaries, boundaries[1:]):
        yield slice(start, end), texts[start:end].to_pylist()


def map_texts(
    batch_fn: Callable[[list[bytes]], Iterable[Sequence]], schema: str
) -> Column:
    """Compute a struct column from `text`. `batch_fn` maps a list of texts to one column per `schema` field."""
    struct_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(struct_type))

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        results = []
        for _, batch in iter_text_batches(texts):
            columns = [
                pa.array(values, field.type)
                for values, field in zip(batch_fn(batch), fields, strict=True)
            ]
            results.append(pa.StructArray.from_arrays(columns, fields=fields))
        return pa.concat_arrays(results)

    return F.arrow_udf(apply_in_batches, struct_type)(text_bytes())


def compute_histogram(
    df: DataFrame,
    update_fn: Callable[[pa.RecordBatch], Iterable[HistogramUpdate]],
    num_bins: int,
) -> np.ndarray:
    """Build a histogram by summing the (bin indices, increments) that `update_fn` yields for each batch of `df`.

    Each task emits its partial sums once, and at most `num_bins` totals reach the driver regardless of input size.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(num_bins, np.int64)
        for batch in batches:
            for bin_indices, increments in update_fn(batch):
                np.add.at(totals, bin_indices, increments)
        nonzero_bins = np.flatnonzero(totals)
        yield pa.record_batch({"cell": nonzero_bins, "amount": totals[nonzero_bins]})

    partial_sums = df.mapInArrow(aggregate_partition, "cell bigint, amount bigint")
    bin_totals = (
        partial_sums.groupBy("cell").agg(F.sum("amount").alias("amount")).toArrow()
    )
    counts = np.zeros(num_bins, np.int64)
    counts[bin_totals["cell"].to_numpy()] = bin_totals["amount"].to_numpy()
    return counts
