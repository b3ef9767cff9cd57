"""Detect benchmark items in documents, even when their passages have been reordered or split up.

Tokens are lowercased words without punctuation, and a *seed* is an n-gram of `min_match` tokens. Documents and
items are joined on shared seeds and compared with greedy string tiling. An item contaminates a document if the
tiles cover at least `min_coverage` of the item's tokens. None of these optimizations causes false negatives:

* A Bloom filter of the items' seeds reduces each document to an *excerpt*, the passages that could be part
  of a tile. Excerpts are deduplicated before tiling.
* An item's most frequent seeds are excluded from the join as long as they cannot reach the coverage on their own,
  so a template shared by all items does not pair every item with every document that quotes it.
* A pair is tiled only if its shared seeds could reach the coverage, so a stock phrase does not trigger tiling.
* An excerpt is sent once per bundle of items, and each item is tiled only against passages that share its seeds,
  so a page that lists a whole benchmark is not rescanned for every item.
* The benchmark is broadcast only if its measured size is small enough.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.llm.batches import map_texts
from tradeloom.llm.documents import document_key, evaluate_once, join_document_results
from tradeloom.llm.tiling import greedy_string_tiling
from tradeloom.llm.tokens import ALPHANUMERIC_ALPHABET, Tokens, normalize_text, tokenize
from tradeloom.operators.lineage import save_with_metrics, written
from tradeloom.operators.skew import JoinTable, lookup_join
from tradeloom.operators.windows import with_group_totals

MAX_FILTER_WORDS = 2**22

_FILTER_WORDS_PER_SEED = 8
_FILTER_PROBES = (0, 6, 12, 18)
_GAP = np.uint64(0)
_ITEMS_PER_ROW = 256


class ContaminationRule(NamedTuple):
    """The minimum match length in tokens, and the minimum fraction of an item that matches must cover."""

    min_match: int = 4
    min_coverage: float = 0.5


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return one row per document: `doc_id`, `contaminated` and `n_items`, the number of benchmark rows found in it.

    `item_id`, `coverage` and `n_tiles` describe the item with the highest coverage, with ties broken by smallest
    id; a clean document has null, 0 and 0. `benchmark` must have `item_id` and `text`. Null texts, and texts on
    either side with fewer than `min_match` tokens, never match. If the benchmark is empty, every document is
    clean. Long texts are searched in full, rows with null or duplicate ids are each evaluated, other columns
    are ignored, and empty `docs` produces no rows.
    """
    excerpts, matches = _find_contaminated_excerpts(docs, benchmark, rule)
    doc_excerpts = excerpts.select("key.doc_id", "excerpt")
    candidates = lookup_join(
        doc_excerpts.filter("excerpt IS NOT NULL"), matches, ["excerpt"], "left"
    )
    return candidates.unionByName(
        doc_excerpts.filter("excerpt IS NULL"), allowMissingColumns=True
    ).selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "item_id",
        "coalesce(coverage, 0) AS coverage",
        "coalesce(n_tiles, 0) AS n_tiles",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return the rows that `find_contamination` reports as clean, preserving all columns."""
    excerpts, matches = _find_contaminated_excerpts(docs, benchmark, rule)
    candidates = excerpts.filter("excerpt IS NOT NULL").select("key", "excerpt")
    contaminated = lookup_join(
        candidates, matches.select("excerpt"), ["excerpt"]
    ).distinct()
    return (
        join_document_results(docs, contaminated)
        .filter("excerpt IS NULL")
        .select("doc.*")
    )


def find_candidate_pairs(
    excerpts: DataFrame, items: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return the (`excerpt`, `item`) pairs that share enough `seeds` to potentially reach the coverage threshold."""
    excerpt_seeds = excerpts.select(
        "excerpt", F.explode(F.array_distinct("seeds")).alias("seed")
    )
    shared_seeds = JoinTable(
        _select_signature_seeds(items, rule), ["seed"]
    ).join_skewed(excerpt_seeds)
    max_coverage = F.expr("(max(common_tokens) + sum(reach)) / max(n_tokens) AS most")
    return (
        shared_seeds.groupBy("excerpt", "item")
        .agg(max_coverage)
        .filter(F.col("most") >= rule.min_coverage)
        .drop("most")
    )


def _find_contaminated_excerpts(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames: each document's `key` and `excerpt` hash, and one row per contaminated excerpt."""
    if rule.min_match < 1 or not 0 < rule.min_coverage <= 1:
        raise ValueError(
            "A match needs at least one token, and the coverage must lie above 0 and at most at 1."
        )
    parsed = map_texts(
        partial(_extract_tokens_and_seeds, rule.min_match),
        "tokens array<bigint>, seeds array<bigint>",
    )
    items, metrics = save_with_metrics(
        benchmark.select("item_id", parsed.alias("parsed")).selectExpr(
            "monotonically_increasing_id() AS item",
            "item_id",
            "parsed.tokens AS item_tokens",
            "parsed.seeds",
        ),
        written,
        seeds="coalesce(sum(size(seeds)), 0)",
    )
    extract_fn = partial(
        _extract_excerpts, _build_bloom_filter(items, metrics["seeds"]), rule.min_match
    )
    excerpt_struct = map_texts(
        extract_fn, "excerpt binary, tokens array<bigint>, seeds array<bigint>"
    )
    excerpts = written(
        docs.select(document_key(), excerpt_struct.alias("found")).select(
            "key", "found.*"
        )
    )
    distinct_excerpts = written(
        excerpts.filter("excerpt IS NOT NULL").drop("key").dropDuplicates(["excerpt"])
    )

    pairs = lookup_join(
        find_candidate_pairs(distinct_excerpts, items, rule),
        items.drop("seeds"),
        ["item"],
    )
    bundles = pairs.groupBy(
        "excerpt", F.expr(f"item div {_ITEMS_PER_ROW} AS bundle")
    ).agg(F.collect_list(F.struct("item_id", "item_tokens")).alias("items"))
    tiling_input = lookup_join(
        bundles.drop("bundle"), distinct_excerpts.drop("seeds"), ["excerpt"]
    )
    schema = (
        pairs.select("excerpt", "item_id")
        .schema.add("coverage", "double")
        .add("n_tiles", "long")
    )
    matched_pairs = tiling_input.mapInArrow(
        partial(_compute_tile_coverage, rule.min_match), schema
    ).filter(F.col("coverage") >= rule.min_coverage)
    matches = matched_pairs.groupBy("excerpt").agg(
        F.count("*").alias("n_items"),
        F.expr("min(struct(-coverage, item_id, coverage, n_tiles)) AS best"),
    )
    return excerpts, matches.select(
        "excerpt", "n_items", "best.item_id", "best.coverage", "best.n_tiles"
    )


def _select_signature_seeds(items: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Return each `item`'s signature seeds. Any document it contaminates must contain at least one of them.

    A token's frequency is that of the most frequent seed covering it. Seeds more frequent than the token at
    which the coverage threshold would be reached cover too few tokens to reach it on their own. They cover
    `common_tokens` of the item's `n_tokens`, and each returned `seed` adds at most `reach` tokens.
    """
    seeds = items.select("item", F.posexplode("seeds").alias("place", "seed"))
    seed_counts = with_group_totals(seeds, ["seed"], uses=F.count("*"))
    item_seeds = seed_counts.groupBy("item").agg(
        F.sort_array(F.collect_list(F.struct("place", "seed", "uses"))).alias("seeds")
    )
    width = rule.min_match
    n_tokens = f"(size(seeds) + {rule.min_match - 1})"
    token_frequencies = (
        f"transform(sequence(1, {n_tokens}), "
        f"token -> array_max(slice(seeds, greatest(token - {width - 1}, 1), least(token, {width})).uses))"
    )
    cutoff_sql = f"sort_array(token_uses, false)[greatest(int(n_tokens * {rule.min_coverage}) - 1, 0)]"
    with_frequencies = item_seeds.selectExpr(
        "*", f"{n_tokens} AS n_tokens", f"{token_frequencies} AS token_uses"
    )

    def split_by_frequency(cutoff: Column) -> Column:
        common_tokens = F.size(
            F.filter("token_uses", lambda frequency: frequency > cutoff)
        ).alias("common_tokens")
        return F.struct(
            common_tokens,
            F.filter("seeds", lambda seed: seed["uses"] <= cutoff)["seed"].alias(
                "telling"
            ),
        )

    signatures = with_frequencies.select(
        "item",
        "n_tokens",
        F.inline(F.array(evaluate_once(F.expr(cutoff_sql), split_by_frequency))),
    )
    signature_seeds = signatures.select(
        "item", "n_tokens", "common_tokens", F.explode("telling").alias("seed")
    )
    return signature_seeds.groupBy(*signature_seeds.columns).agg(
        (F.count("*") * width).alias("reach")
    )


def _build_bloom_filter(items: DataFrame, seed_count: int) -> np.ndarray:
    """Build a blocked Bloom filter of at most `MAX_FILTER_WORDS` words. Overfilling it only adds false positives."""
    num_words = min(
        2 ** (seed_count * _FILTER_WORDS_PER_SEED).bit_length(), MAX_FILTER_WORDS
    )
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in _FILTER_PROBES
    )
    seeds = items.select(F.explode("seeds").alias("seed"))
    nonzero_words = seeds.groupBy(
        F.expr(f"shiftright(seed, 32) & {num_words - 1} AS word")
    ).agg(F.expr(f"bit_or({bitmask}) AS bits"))
    table = nonzero_words.toArrow()
    words = np.zeros(num_words, np.int64)
    words[table["word"].to_numpy()] = table["bits"].to_numpy()
    return words


def _probe_bloom_filter(seed_filter: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the indices of the `seeds` that may be in the filter."""
    seeds = seeds.view(np.int64)
    words = seed_filter[seeds >> 32 & len(seed_filter) - 1]
    indices = np.flatnonzero(words != 0)
    for shift in _FILTER_PROBES:
        indices = indices[words[indices] >> (seeds[indices] >> shift & 63) & 1 == 1]
    return indices


def _tokenize_words(texts: list[bytes]) -> Tokens:
    return tokenize([normalize_text(text) for text in texts], ALPHANUMERIC_ALPHABET)


def _to_list_array(
    values: np.ndarray, text_indices: np.ndarray, count: int
) -> pa.ListArray:
    """Group `values` into one list for each of `count` texts. `text_indices` must be sorted in ascending order."""
    offsets = np.searchsorted(text_indices, np.arange(count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values.view(np.int64))


def _extract_tokens_and_seeds(
    width: int, texts: list[bytes]
) -> tuple[pa.ListArray, pa.ListArray]:
    words = _tokenize_words(texts)
    (seeds, starts), text_indices = words.ngrams(width), words.owners()
    return _to_list_array(words.hashes, text_indices, len(texts)), _to_list_array(
        seeds, text_indices[starts], len(texts)
    )


def _extract_excerpts(
    seed_filter: np.ndarray, width: int, texts: list[bytes]
) -> tuple[list, pa.ListArray, pa.ListArray]:
    """Return each text's excerpt hash, its passages (each followed by `_GAP`) and the seeds that passed the filter."""
    words = _tokenize_words(texts)
    (seeds, starts), text_indices = words.ngrams(width), words.owners()
    hits = _probe_bloom_filter(seed_filter, seeds)
    covered = np.flatnonzero(words.covered(starts[hits], width))
    covered_text_indices = text_indices[covered]
    ends = np.flatnonzero(
        (np.diff(covered, append=-1) != 1)
        | (np.diff(covered_text_indices, append=-1) != 0)
    )
    passages = np.insert(words.hashes[covered], ends + 1, _GAP)
    tokens = _to_list_array(
        passages,
        np.insert(covered_text_indices, ends + 1, covered_text_indices[ends]),
        len(texts),
    )
    hashes = [
        (
            xxhash.xxh3_128_digest(excerpt.values.to_numpy().tobytes())
            if len(excerpt)
            else None
        )
        for excerpt in tokens
    ]
    return (
        hashes,
        tokens,
        _to_list_array(seeds[hits], text_indices[starts[hits]], len(texts)),
    )


def _make_passage_finder(
    text: np.ndarray, width: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function mapping an item's tokens to the passages of `text` that share its seeds, separated by `_GAP`."""

    def compute_seeds(tokens: np.ndarray) -> np.ndarray:
        return Tokens(tokens.view(np.uint64), np.array([len(tokens)])).ngrams(width)[0]

    seeds = compute_seeds(text)
    positions = np.argsort(seeds)
    sorted_seeds = seeds[positions]

    def find_passages(item_tokens: np.ndarray) -> np.ndarray:
        item_seeds = np.unique(compute_seeds(item_tokens))
        bounds = zip(
            sorted_seeds.searchsorted(item_seeds),
            sorted_seeds.searchsorted(item_seeds, "right"),
        )
        starts = np.concatenate([positions[low:high] for low, high in bounds])
        covered = np.unique(starts[:, None] + np.arange(width))
        return np.insert(text[covered], np.flatnonzero(np.diff(covered) > 1) + 1, _GAP)

    return find_passages


def _compute_tile_coverage(
    min_match: int, bundles: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in bundles:
        coverages, tile_counts = [], []
        for excerpt, items in zip(batch["tokens"], batch["items"]):
            find_passages = _make_passage_finder(excerpt.values.to_numpy(), min_match)
            for item_tokens in (
                tokens.values.to_numpy() for tokens in items.values.field("item_tokens")
            ):
                tiles = greedy_string_tiling(
                    item_tokens.tolist(), find_passages(item_tokens).tolist(), min_match
                )
                coverages.append(sum(tile.length for tile in tiles) / len(item_tokens))
                tile_counts.append(len(tiles))
        yield pa.record_batch(
            {
                "excerpt": batch["excerpt"].take(batch["items"].value_parent_indices()),
                "item_id": batch["items"].flatten().field("item_id"),
                "coverage": pa.array(coverages, pa.float64()),
                "n_tiles": pa.array(tile_counts, pa.int64()),
            }
        )
