"""Annotate each token with the training corpus counts of the n-grams ending at that token.

The n-gram table of a large corpus is about as large as the corpus, so it is never built in one place.
Texts are stored as blocks of token IDs. Each block sends its distinct n-grams and their local counts
to the shards that own their hash ranges, and each shard returns the global counts in request order.
N-gram orders are processed sequentially, so only one order's requests are on disk at a time.
"""

from collections import deque
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.llm.batches import text_bytes, iter_text_batches
from tradeloom.llm.hash_totals import (
    QUESTION,
    pack,
    build_count_requests,
    unpack_totals,
    aggregate_hash_counts,
    unpack,
)
from tradeloom.llm.tokens import GOLDEN_RATIO, splitmix64_mix, tokenize
from tradeloom.operators.lineage import save_with_metrics, union_all, written
from tradeloom.session import create_isolated_session
from tradeloom.sources.folders import new_scratch_folder, scratch_scope

BLOCK_TOKENS = 1_000_000

_BEGIN, _END = splitmix64_mix(np.array([1, 2], np.uint64))
_DOCUMENT_COLUMNS = ("doc_ids", "learned", "lengths")
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class CountedCorpus(NamedTuple):
    """Materialized document blocks, plus the training corpus's document count, token count and vocabulary size.

    Each block has the arrays `doc_ids`, `learned` and `lengths`, with one entry per document, and `totals` and
    `own`, with one entry per n-gram order. The latter entries `unpack` to one n-gram count per token: `totals`
    across the training corpus, and `own` within the token's document.
    """

    blocks: DataFrame
    documents: int
    tokens: int
    vocabulary: int


def count_ngrams(
    docs: DataFrame, is_training: Column, order: int, block_tokens: int = BLOCK_TOKENS
) -> CountedCorpus:
    """Count n-grams up to `order` in the rows matching `is_training`, and attach the counts to all rows.

    Tokens are ASCII-lowercased words plus an end-of-document marker. N-grams are identified by 64-bit hashes.
    """
    spark = docs.sparkSession
    texts = docs.select(
        "doc_id", is_training.eqNullSafe(True).alias("learned"), text_bytes()
    )
    doc_schema = f"doc_ids array<{texts.dtypes[0][1]}>, learned array<boolean>, lengths array<bigint>"
    output_path = new_scratch_folder(spark, "ngram-counts")

    with scratch_scope(spark):
        packed = texts.mapInArrow(
            partial(_pack_blocks, block_tokens),
            f"{doc_schema}, words binary, numbers binary",
        )
        training_lengths_sql = (
            "zip_with(learned, lengths, (flag, length) -> if(flag, length, 0))"
        )
        blocks, corpus_metrics = save_with_metrics(
            packed.withColumn("block", F.monotonically_increasing_id()),
            _materialize_with_shuffle_cleanup,
            all_tokens="coalesce(sum(aggregate(lengths, 0L, (sum, length) -> sum + length)), 0)",
            tokens=f"coalesce(sum(aggregate({training_lengths_sql}, 0L, (sum, length) -> sum + length)), 0)",
            documents="coalesce(sum(size(filter(learned, flag -> flag))), 0)",
        )
        num_shards = max(
            spark.sparkContext.defaultParallelism,
            corpus_metrics["all_tokens"] // block_tokens,
        )
        unigrams, unigram_metrics = save_with_metrics(
            _totals(blocks, 1, num_shards),
            written,
            vocabulary="coalesce(sum(known), 0)",
        )
        responses = union_all(
            [
                unigrams,
                *(written(_totals(blocks, n, num_shards)) for n in range(2, order + 1)),
            ]
        )
        cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("asker"))
        counted = cogrouped.applyInArrow(
            _attach_counts, f"{doc_schema}, totals array<binary>, own array<binary>"
        )
        counted.write.parquet(output_path)

    materialized = spark.read.schema(counted.schema).parquet(output_path)
    return CountedCorpus(
        materialized,
        corpus_metrics["documents"],
        corpus_metrics["tokens"],
        unigram_metrics["vocabulary"],
    )


def iter_rows(rows: pa.RecordBatch | pa.Table) -> Iterator[dict]:
    """Yield rows as dictionaries, converting one at a time because each may hold megabytes."""
    return (rows.slice(i, 1).to_pylist()[0] for i in range(rows.num_rows))


def _materialize_with_shuffle_cleanup(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet. Downstream plans delete their shuffle files as soon as their output is written."""
    path = new_scratch_folder(rows.sparkSession, "token-blocks")
    rows.write.parquet(path)
    return (
        create_isolated_session(rows.sparkSession, _SHUFFLE_CLEANUP_CONF)
        .read.schema(rows.schema)
        .parquet(path)
    )


def _pack_blocks(
    block_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    doc_metadata, hashes = [], []
    for batch in batches:
        for row_slice, texts in iter_text_batches(batch["text"]):
            words = tokenize([text.lower() for text in texts])
            hashes.append(np.insert(words.hashes, np.cumsum(words.counts), _END))
            # `take` copies the rows, so a block does not keep the text of earlier batches in memory.
            selected = batch.select(["doc_id", "learned"]).take(
                np.arange(row_slice.start, row_slice.stop)
            )
            doc_metadata.append([*selected.columns, pa.array(words.counts + 1)])
            if sum(map(len, hashes)) >= block_tokens:
                yield _encode_block(doc_metadata, hashes)
                doc_metadata, hashes = [], []
    if doc_metadata:
        yield _encode_block(doc_metadata, hashes)


def _encode_block(
    doc_metadata: list[list[pa.Array]], hashes: list[np.ndarray]
) -> pa.RecordBatch:
    """Dictionary-encode the documents' tokens into one row, with the vocabulary sorted by descending frequency."""
    token_ids, vocabulary = pd.factorize(np.concatenate(hashes))
    by_frequency = np.argsort(-np.bincount(token_ids), kind="stable")
    ranks = np.empty_like(by_frequency)
    ranks[by_frequency] = np.arange(len(vocabulary))
    columns = (pa.concat_arrays(chunks) for chunks in zip(*doc_metadata))
    list_arrays = {
        name: pa.ListArray.from_arrays([0, len(col)], col)
        for name, col in zip(_DOCUMENT_COLUMNS, columns)
    }
    return pa.record_batch(
        {
            **list_arrays,
            "words": [pack(vocabulary[by_frequency])],
            "numbers": [pack(ranks[token_ids])],
        }
    )


def _iter_ngram_hashes(block: dict, order: int) -> Iterator[np.ndarray]:
    """Yield hashes of the n-grams ending at each token for orders 1 to `order`, padding documents with start markers."""
    tokens = unpack(block["words"]).view(np.uint64)[unpack(block["numbers"])]
    doc_offsets = np.cumsum(block["lengths"]) - block["lengths"]
    ngrams = tokens
    yield ngrams
    for _ in range(1, order):
        ngrams = np.roll(ngrams, 1)
        ngrams[doc_offsets] = _BEGIN
        ngrams *= GOLDEN_RATIO
        ngrams += tokens
        yield ngrams


def _totals(blocks: DataFrame, order: int, num_shards: int) -> DataFrame:
    """Return shard responses with the training corpus counts of each block's n-grams of the given order."""

    def generate_requests(
        num_ranges: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in iter_rows(batch)):
            ngrams = deque(_iter_ngram_hashes(block, order), maxlen=1).pop()
            hashes, counts = np.unique(ngrams, return_counts=True)
            held_out_hashes, held_out_counts = np.unique(
                ngrams[~np.repeat(block["learned"], block["lengths"])],
                return_counts=True,
            )
            counts[np.searchsorted(hashes, held_out_hashes)] -= held_out_counts
            yield build_count_requests(block["block"], hashes, counts, num_ranges)

    responses = aggregate_hash_counts(
        lambda num_ranges: blocks.mapInArrow(
            partial(generate_requests, num_ranges), QUESTION
        ),
        num_shards,
    )
    return responses.withColumn("width", F.lit(order))


def _attach_counts(blocks: pa.Table, answers: pa.Table) -> pa.Table:
    """Map the counts in `answers`, which align with the block's sorted distinct n-grams, back to its tokens."""
    (block,) = iter_rows(blocks)
    doc_indices = np.repeat(
        np.arange(len(block["lengths"]), dtype=np.int32), block["lengths"]
    )
    orders = answers["width"].to_numpy()
    corpus_counts, doc_counts = [], []
    for order, ngrams in enumerate(_iter_ngram_hashes(block, orders.max()), 1):
        ranks = _dense_ranks(ngrams)
        corpus_counts.append(
            pack(unpack_totals(answers.filter(orders == order))[ranks])
        )
        doc_counts.append(pack(_counts_within_documents(ranks, doc_indices)))
    return (
        blocks.select(_DOCUMENT_COLUMNS)
        .append_column("totals", [[corpus_counts]])
        .append_column("own", [[doc_counts]])
    )


def _dense_ranks(ngrams: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each n-gram hash."""
    sort_indices = np.argsort(ngrams)
    sorted_ngrams = ngrams[sort_indices]
    ranks = np.zeros(len(ngrams), np.int32)
    ranks[sort_indices[1:]] = np.cumsum(
        sorted_ngrams[1:] != sorted_ngrams[:-1], dtype=np.int32
    )
    return ranks


def _counts_within_documents(ranks: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    is_repeated = (np.bincount(ranks) > 1)[ranks]
    pair_ids = pd.factorize(
        doc_indices[is_repeated].astype(np.int64) << 32 | ranks[is_repeated]
    )[0]
    counts = np.ones(len(ranks), np.int32)
    counts[is_repeated] = np.bincount(pair_ids)[pair_ids]
    return counts
