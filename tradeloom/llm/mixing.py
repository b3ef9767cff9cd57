"""Mix sources by target weight into shuffled shards of fixed-length word blocks.

Each source's documents are concatenated and split into blocks. For each output shard, the number of slots
per source is sampled from a multinomial. A source's n-th slot is assigned the n-th block in a pseudorandom
permutation of its blocks, reshuffled every epoch. Slots and blocks are then joined on block index. Planning
uses word offsets; text is only shuffled when the selected blocks are materialized.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tradeloom.llm.batches import map_texts, text_bytes, iter_text_batches
from tradeloom.llm.documents import document_key
from tradeloom.llm.tokens import GOLDEN_RATIO, splitmix64_mix, token_spans
from tradeloom.operators.lineage import written
from tradeloom.operators.skew import find_hot_keys, lookup_join
from tradeloom.session import get_shuffle_partitions

MAX_SOURCES = 100_000

Source = str | None
Weights = Mapping[Source, float] | Callable[[list[Source]], Sequence[float]]

_SHARDS_PER_TASK = 64
_FEISTEL_ROUNDS = 6
_SLOT_SCHEMA = "shard bigint, slot bigint, source_no int, epoch bigint, block bigint, n_words bigint"


@dataclass(frozen=True)
class MixPlan:
    """A planned mix: its `sources`, each document's offset in its source (`placed`) and block assignments (`slots`)."""

    sources: DataFrame
    placed: DataFrame
    slots: DataFrame
    block_words: int

    def usage(self) -> DataFrame:
        """Return each document's `doc_id`, `size` and words `taken`, with its `source`, `source_size` and `target`."""
        sampled_words_df = (
            self._pieces().groupBy("row").agg(F.sum("length").alias("taken"))
        )
        usage_df = self.placed.join(sampled_words_df, "row", "left").join(
            F.broadcast(self.sources), "source_no"
        )
        return usage_df.selectExpr(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Materialize the mix from the same `docs` used to plan it.

        Each row has `shard`, `slot`, `source`, `epoch`, `block` and `n_words`, plus the block's passages in order
        as `doc_ids` and `texts`. Whitespace within a passage is preserved.
        """
        segments = F.collect_list(
            F.struct("shard", "slot", "offset", "first_word", "length")
        ).alias("cuts")
        segments_df = self._pieces().groupBy("row", "key").agg(segments).drop("row")
        # Cast to the exact type of the saved key so that the join reuses the deduplication shuffle.
        join_key = document_key().cast(self.placed.schema["key"].dataType).alias("key")
        texts_df = docs.select(join_key, text_bytes()).dropDuplicates(["key"])
        requests_df = lookup_join(
            segments_df, texts_df, ["key"], heavy=find_hot_keys(self.placed, ["key"])
        )
        requests_df = requests_df.select("key.doc_id", "cuts", "text")
        schema = f"doc_id {requests_df.dtypes[0][1]}, shard bigint, slot bigint, offset bigint, text binary"
        passage = F.struct(
            "offset", "doc_id", F.col("text").cast("string").alias("text")
        )
        passages_df = (
            requests_df.mapInArrow(_extract_passages, schema)
            .repartition("shard", "slot")
            .groupBy("shard", "slot")
            .agg(F.sort_array(F.collect_list(passage)).alias("passages"))
        )
        slots_df = self.slots.join(F.broadcast(self.sources), "source_no")
        contents_df = passages_df.selectExpr(
            "shard", "slot", "passages.doc_id AS doc_ids", "passages.text AS texts"
        )
        return slots_df.select(
            "shard", "slot", "source", "epoch", "block", "n_words"
        ).join(contents_df, ["shard", "slot"])

    def _pieces(self) -> DataFrame:
        """Return one segment per slot and document in its block: the in-block `offset`, `first_word` and `length`."""
        block_words = self.block_words
        doc_blocks_df = self.placed.filter("size > 0").selectExpr(
            "*",
            f"explode(sequence(start div {block_words}, (start + size - 1) div {block_words})) AS block",
        )
        lower = f"greatest(start, block * {block_words})"
        upper = f"least(start + size, block * {block_words} + n_words)"
        segments_df = doc_blocks_df.join(self.slots, ["source_no", "block"]).selectExpr(
            "row",
            "key",
            "shard",
            "slot",
            f"{lower} - block * {block_words} AS offset",
            f"{lower} - start AS first_word",
            f"{upper} - {lower} AS length",
        )
        return segments_df.filter("length > 0")


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    total_share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `total_share` times the corpus word count, allocated across `source` values by `weights`.

    `weights` is a mapping from source to weight (missing sources get 0), or a function of the list of all sources,
    sorted by code point with null last. Each source contributes its target rounded to the nearest word, and no
    word is sampled more than `max_epochs` times. A source's last block in each epoch, and its final block overall,
    may be partial. The plan depends only on the rows and the seed, not on row order or partitioning.

    Null is treated as a regular source. Null and empty texts have size 0 and are never sampled.
    Duplicate rows and rows with null ids are each packed once, and long texts span multiple blocks. Other columns
    are ignored, and empty input produces an empty mix. Raises ValueError for more than `MAX_SOURCES` sources.
    """
    spark = docs.sparkSession
    size = map_texts(_count_words, "size bigint")["size"].alias("size")
    doc_sizes_df = written(
        docs.select(document_key(), F.col("source").cast("string"), size)
    )
    size_by_source = dict(
        doc_sizes_df.groupBy("source").sum("size").take(MAX_SOURCES + 1)
    )
    if len(size_by_source) > MAX_SOURCES:
        raise ValueError(
            f"There are more than {MAX_SOURCES} sources. Group them before mixing."
        )

    names = sorted(size_by_source, key=lambda name: (name is None, name or ""))
    sizes = [size_by_source[name] for name in names]
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    targets = allocate_capped_targets(
        Fraction(total_share) * sum(sizes),
        source_weights,
        [max_epochs * size for size in sizes],
    )
    sources_df = spark.createDataFrame(
        pa.table(
            {
                "source_no": pa.array(range(len(names)), pa.int32()),
                "source": pa.array(names, pa.string()),
                "source_size": pa.array(sizes, pa.int64()),
                "target": pa.array(map(float, targets), pa.float64()),
            }
        )
    )

    joined_df = doc_sizes_df.join(
        F.broadcast(sources_df), doc_sizes_df.source.eqNullSafe(sources_df.source)
    )
    offsets_df = _assign_word_offsets(
        joined_df.select("key", "source_no", "size"), seed
    )

    quotas = np.array([round(target) for target in targets], np.int64)
    sampler = _SlotSampler(
        np.array(sizes, np.int64), quotas, block_words, shard_blocks, seed
    )
    tasks_df = spark.range(0, sampler.shards, _SHARDS_PER_TASK)
    return MixPlan(
        sources_df,
        written(offsets_df),
        written(tasks_df.mapInArrow(partial(_sample_slots, sampler), _SLOT_SCHEMA)),
        block_words,
    )


def allocate_capped_targets(
    total: Fraction, weights: Sequence[float], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate `total` by weight, redistributing any excess over a cap among sources with remaining capacity."""
    if any(weight < 0 for weight in weights) or len(weights) != len(caps):
        raise ValueError("Each source needs one weight of 0 or more.")
    positive_weights = {
        i: Fraction(weight) for i, weight in enumerate(weights) if weight
    }
    targets = [Fraction(0)] * len(caps)
    remaining_weight = sum(positive_weights.values())
    for i in sorted(positive_weights, key=lambda i: caps[i] / positive_weights[i]):
        targets[i] = min(
            total * positive_weights[i] / remaining_weight, Fraction(caps[i])
        )
        total -= targets[i]
        remaining_weight -= positive_weights[i]
    return targets


def permuted(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each `indices[i]` through the permutation of `range(sizes[i])` determined by `keys[i]`.

    Uses a Feistel network over the next even power of two, cycle-walking until the value is in range.
    The permutation is never materialized.
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (1 << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for _ in range(_FEISTEL_ROUNDS):
            key = splitmix64_mix(key + GOLDEN_RATIO)
            left, right = right, left ^ (splitmix64_mix(right ^ key) & mask)
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


def _assign_word_offsets(doc_sizes_df: DataFrame, seed: int) -> DataFrame:
    """Add a unique `row` id and a `start` word offset, ordering each source's documents pseudorandomly.

    The sort key is split into one range per task so that no source is processed by a single task. Each range
    only needs the total word count of the preceding ranges.
    """
    range_bits = get_shuffle_partitions(doc_sizes_df.sparkSession).bit_length()
    hashed_df = doc_sizes_df.withColumn("order", F.xxhash64(F.lit(seed), "key"))
    ranged_df = hashed_df.withColumn("range", F.shiftright("order", 64 - range_bits))

    def sum_preceding_words(window: WindowSpec) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ) - F.col("size")

    totals_df = ranged_df.groupBy("source_no", "range").agg(F.sum("size").alias("size"))
    base_offsets_df = totals_df.withColumn(
        "base", sum_preceding_words(Window.partitionBy("source_no").orderBy("range"))
    ).drop("size")
    start = F.col("base") + sum_preceding_words(
        Window.partitionBy("source_no", "range").orderBy("order", "key")
    )
    offsets_df = ranged_df.join(base_offsets_df, ["source_no", "range"]).select(
        *doc_sizes_df.columns, start.alias("start")
    )
    return offsets_df.withColumn("row", F.monotonically_increasing_id())


class _SlotSampler:
    """Samples the slots of all shards such that each range of shards can be computed independently."""

    def __init__(
        self,
        sizes: np.ndarray,
        quotas: np.ndarray,
        block_words: int,
        shard_blocks: int,
        seed: int,
    ):
        self.sizes = sizes
        self.quotas = quotas
        self.block_words = block_words
        self.seed = seed
        self.blocks = -(-sizes // block_words)
        epochs, remainder = np.divmod(quotas, np.maximum(sizes, 1))
        self.slots = epochs * self.blocks + -(-remainder // block_words)
        self.shards = -(-int(self.slots.sum()) // shard_blocks)

    def stretch(self, start_shard: int) -> Iterator[pa.RecordBatch]:
        """Yield one batch of slots per shard in the range beginning at `start_shard`.

        The range gets a proportional share of each source's slots. Sampling probabilities follow the range's
        remaining quotas, so randomness never changes a source's total.
        """
        end_shard = min(start_shard + _SHARDS_PER_TASK, self.shards)
        offsets = self._slots_before(start_shard)
        end_offsets = self._slots_before(end_shard)
        for shard in range(start_shard, end_shard):
            rng = np.random.default_rng([self.seed, shard])
            counts = np.zeros_like(offsets)
            num_slots = (end_offsets - offsets).sum() // (end_shard - shard)
            while num_unfilled := num_slots - counts.sum():
                remaining = end_offsets - offsets - counts
                counts += np.minimum(
                    rng.multinomial(num_unfilled, remaining / remaining.sum()),
                    remaining,
                )
            source_ids = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
            sample_indices = np.arange(num_slots) + np.repeat(
                offsets - (np.cumsum(counts) - counts), counts
            )
            offsets += counts
            columns = {
                "shard": np.full(num_slots, shard),
                "slot": rng.permutation(num_slots),
                "source_no": source_ids,
            }
            yield pa.record_batch(columns | self._blocks_at(source_ids, sample_indices))

    def _slots_before(self, shard: int) -> np.ndarray:
        """Return each source's cumulative slot count before `shard`.

        Each source has its own rounding offset so that small sources do not all land in the last shard range.
        """
        rounding_offsets = np.random.default_rng(self.seed).integers(
            self.shards, size=len(self.slots)
        )
        per_shard, remainder = np.divmod(self.slots, self.shards)
        return per_shard * shard + (remainder * shard + rounding_offsets) // self.shards

    def _blocks_at(
        self, source_ids: np.ndarray, sample_indices: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the block for each source's n-th sample. A source's partial block comes last in every epoch."""
        epochs, positions = np.divmod(sample_indices, self.blocks[source_ids])
        sizes = self.sizes[source_ids]
        full_blocks = sizes // self.block_words
        keys = splitmix64_mix(
            splitmix64_mix(
                epochs.astype(np.uint64) << 32 | source_ids.astype(np.uint64)
            )
            + np.uint64(self.seed)
        )
        blocks = positions.copy()
        is_full = positions < full_blocks
        blocks[is_full] = permuted(
            positions[is_full], full_blocks[is_full], keys[is_full]
        )
        remaining_words = (
            np.minimum(sizes, self.quotas[source_ids] - epochs * sizes)
            - positions * self.block_words
        )
        return {
            "epoch": epochs,
            "block": blocks,
            "n_words": np.minimum(remaining_words, self.block_words),
        }


def _sample_slots(
    draw: _SlotSampler, tasks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return (
        shard
        for batch in tasks
        for start_shard in batch["id"].to_pylist()
        for shard in draw.stretch(start_shard)
    )


def _count_words(texts: list[bytes]) -> list[np.ndarray]:
    starts, _ = token_spans(b" ".join([b"", *texts, b""]))
    return [
        np.diff(
            np.searchsorted(starts, np.cumsum([len(text) + 1 for text in texts])),
            prepend=0,
        )
    ]


def _extract_passages(orders: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in orders:
        for row_slice, texts in iter_text_batches(batch["text"]):
            segments, buffer = batch["cuts"][row_slice], b" ".join([b"", *texts, b""])
            doc_indices = np.repeat(np.arange(len(texts)), segments.value_lengths())
            shard, slot, offset, first_word, length = (
                field.to_numpy() for field in segments.flatten().flatten()
            )
            starts, ends = token_spans(buffer)
            word_offsets = np.searchsorted(
                starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
            )
            first_indices = word_offsets[doc_indices] + first_word
            passages = [
                buffer[start:end]
                for start, end in zip(
                    starts[first_indices], ends[first_indices + length - 1]
                )
            ]
            doc_ids = batch["doc_id"][row_slice].take(doc_indices)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "shard": shard,
                    "slot": slot,
                    "offset": offset,
                    "text": passages,
                }
            )
