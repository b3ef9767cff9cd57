"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002), matched via covering-code anchors."""

import re
from functools import partial
from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.llm.anchors import find_spanning_edges
from tradeloom.llm.batches import BATCH_BYTES, map_texts
from tradeloom.llm.documents import document_key, join_document_results
from tradeloom.operators.components import find_component_roots
from tradeloom.operators.lineage import save_with_metrics, written
from tradeloom.operators.skew import lookup_join

HASH_SEED = 42

_BITS_OF_BYTE = np.arange(256)[:, None] >> np.arange(8) & 1
_BYTE_OFFSETS = np.arange(8) * 256
_WORD_CHUNK_PATTERN = re.compile(rb".{1,%d}\S*" % BATCH_BYTES, re.DOTALL)


def compute_simhash(text: bytes, shingle_words: int = 3) -> int:
    """Return the signed 64-bit SimHash of `text`: the bitwise strict majority of its shingles' XXH64 hashes.

    A shingle is `shingle_words` consecutive words, ASCII-lowercased and joined by spaces. A text with fewer
    words forms a single shingle, and a text with no words has fingerprint 0.
    """
    byte_counts, words = np.zeros(8 * 256, np.int64), []

    def count_hash_bytes(shingles) -> np.ndarray:
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)),
            "<u8",
        )
        return np.bincount(
            (hashes.view(np.uint8).reshape(-1, 8) + _BYTE_OFFSETS).ravel(),
            minlength=8 * 256,
        )

    for chunk in _WORD_CHUNK_PATTERN.finditer(text):
        words = (
            words[max(len(words) - shingle_words + 1, 0) :] + chunk[0].lower().split()
        )
        byte_counts += count_hash_bytes(
            zip(*(words[offset:] for offset in range(shingle_words)))
        )
    if words and not byte_counts.any():
        byte_counts = count_hash_bytes([words])
    majority_bits = (
        2 * (byte_counts.reshape(8, 256) @ _BITS_OF_BYTE) > byte_counts[:256].sum()
    )
    return int.from_bytes(
        np.packbits(majority_bits, bitorder="little"), "little", signed=True
    )


def group_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each document's `doc_id`, `fingerprint` (16 hex digits), `component_id` and `component_size`.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. Each connected component
    is identified by its smallest non-null `doc_id`, or null if all of its ids are null. Null and empty texts
    have fingerprint 0 and are matched like any other text. A bit set in exactly half of the shingle hashes
    resolves to 0. Long texts are not truncated, duplicate rows are preserved, other columns are ignored, and
    empty input returns no rows.
    """
    return _assign_components(docs, shingle_words, max_distance).select(
        "key.doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate to exactly one row per connected component, preserving all columns.

    The row with the smallest id is kept, with nulls sorted last. Ties are broken by text hash, then
    arbitrarily.
    """
    members = _assign_components(docs, shingle_words, max_distance).filter(
        "component_size > 1"
    )
    dedup_flags = members.groupBy("key").agg(
        F.expr("bool_or(key = first) AS stays"), F.count("*").alias("copies")
    )
    dedup_flags, metrics = save_with_metrics(
        dedup_flags.filter("NOT stays OR copies > 1"), repeated="count_if(stays)"
    )
    flagged_docs = join_document_results(docs, dedup_flags)
    deduplicated = flagged_docs.filter("stays IS NULL")
    if metrics["repeated"]:
        deduplicated = deduplicated.unionByName(
            flagged_docs.filter("stays").dropDuplicates(["key"])
        )
    return deduplicated.select("doc.*")


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each document's `key` and `fingerprint`, with its component's size and canonical key (`first`).

    Edges are built from distinct fingerprints only, so exact duplicates add no matching cost.
    """
    fingerprint = map_texts(
        partial(_compute_fingerprints, shingle_words), "fingerprint bigint"
    )["fingerprint"]
    fingerprints = written(
        docs.select(document_key(), fingerprint.alias("fingerprint"))
    )
    roots = find_component_roots(
        find_spanning_edges(fingerprints.select("fingerprint").distinct(), max_distance)
    )
    joined = lookup_join(
        fingerprints, roots.toDF("fingerprint", "root"), ["fingerprint"], "left"
    )
    with_roots = written(joined.withColumn("root", F.coalesce("root", "fingerprint")))
    canonical_key = F.min(F.struct(F.isnull("key.doc_id").alias("unnamed"), "key"))[
        "key"
    ]
    components = with_roots.groupBy("root").agg(
        canonical_key.alias("first"), F.count("*").alias("component_size")
    )
    with_components = lookup_join(
        with_roots, components.filter("component_size > 1"), ["root"], "left"
    )
    return with_components.withColumn("first", F.coalesce("first", "key")).fillna(
        1, ["component_size"]
    )


def _compute_fingerprints(shingle_words: int, texts: list[bytes]) -> list[list[int]]:
    return [[compute_simhash(text, shingle_words) for text in texts]]
