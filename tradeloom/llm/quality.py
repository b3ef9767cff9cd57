"""Document quality filtering using heuristic rules and a hashed n-gram likelihood ratio.

Two multinomials over hashed unigrams and bigrams are fitted, one on trusted documents and one on the raw
corpus. A document's score is its mean log-likelihood ratio per n-gram (following Xie et al., 2023).
Tokenization preserves case, treats punctuation runs as tokens, and replaces consecutive duplicate tokens with
a repeat marker, so all-caps text, symbol noise and repeated words produce n-grams that are rare in trusted text.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tradeloom.llm.batches import (
    HistogramUpdate,
    compute_histogram,
    map_texts,
    text_bytes,
    iter_text_batches,
)
from tradeloom.llm.documents import WHITESPACE
from tradeloom.llm.tokens import (
    GOLDEN_RATIO,
    WORD_AND_PUNCTUATION_ALPHABET,
    Tokens,
    tokenize,
)

SYMBOLS = b"#*$%&|<>"

# Smoothing pseudocount, which keeps the ratio near 1 for buckets with low counts.
_PRIOR_COUNT = 10
# Mixture weight of the raw distribution in the target, which bounds the penalty for a single n-gram.
_RAW_SHARE = 0.05
_REPEAT_MARKER_HASH = GOLDEN_RATIO
_NOT_WORD_CHARACTERS = WHITESPACE.encode() + bytes(range(0x80, 0xC0))
_QUALITY_RESULT_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, log_ratio double"
)


class QualityRules(NamedTuple):
    """Thresholds for a document's word count, percentage of words in repeated windows, and score."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    min_log_ratio: float = -0.25


def fit_log_ratios(
    trusted_docs: DataFrame, raw_docs: DataFrame, *, bucket_bits: int = 17
) -> np.ndarray:
    """Estimate ln(target probability / raw probability) for each of the 2 ** `bucket_bits` n-gram buckets.

    Both inputs are scanned in full. If either has no tokens, all log ratios are 0 and only the rules apply.
    """

    def count_ngrams(batch: pa.RecordBatch) -> Iterator[HistogramUpdate]:
        return (
            (_extract_ngram_features(texts, bucket_bits)[0], 1)
            for _, texts in iter_text_batches(batch["text"])
        )

    target_counts, raw_counts = (
        compute_histogram(docs.select(text_bytes()), count_ngrams, 2**bucket_bits)
        for docs in (trusted_docs, raw_docs)
    )
    if not target_counts.any() or not raw_counts.any():
        return np.zeros(2**bucket_bits)
    expected_counts = raw_counts * (target_counts.sum() / raw_counts.sum())
    return np.log(
        (1 - _RAW_SHARE)
        * (target_counts + _PRIOR_COUNT)
        / (expected_counts + _PRIOR_COUNT)
        + _RAW_SHARE
    )


def evaluate_quality(
    docs: DataFrame, log_ratios: np.ndarray, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return one row per document with its `doc_id`, quality metrics and `kept` flag.

    The metrics are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_dup_lines` (non-blank lines
    that duplicate an earlier line), `n_repeat_words` (words in windows that occur more than once) and
    `log_ratio`. `base_failed` is true if the word count or repetition rule rejects the document, regardless of
    its score. Null and empty texts get 0 for all metrics and are rejected as too short. The score threshold is
    inclusive. Long texts are not truncated, rows with null or duplicate ids are evaluated independently, other
    columns are ignored, and empty input returns no rows.
    """
    return docs.select(
        "doc_id", _quality_result_column(log_ratios, rules).alias("verdict")
    ).select("doc_id", "verdict.*")


def filter_by_quality(
    docs: DataFrame, log_ratios: np.ndarray, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as kept, preserving all columns. Requires no shuffle."""
    return docs.filter(_quality_result_column(log_ratios, rules)["kept"])


def _quality_result_column(log_ratios: np.ndarray, rules: QualityRules) -> Column:
    return map_texts(
        partial(_evaluate_texts, log_ratios, rules), _QUALITY_RESULT_SCHEMA
    )


def _evaluate_texts(
    log_ratios: np.ndarray, rules: QualityRules, texts: list[bytes]
) -> tuple:
    words = tokenize(texts)
    n_repeat_words = _count_words_in_repeated_windows(words, rules.repeat_window)
    fails_rules = (words.counts < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * words.counts
    )

    buckets, text_indices = _extract_ngram_features(
        texts, len(log_ratios).bit_length() - 1
    )
    ngram_counts = np.bincount(text_indices, minlength=len(texts))
    scores = np.bincount(text_indices, log_ratios[buckets], len(texts)) / np.maximum(
        ngram_counts, 1
    )
    return (
        words.counts,
        [len(text.translate(None, _NOT_WORD_CHARACTERS)) for text in texts],
        [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        [_count_duplicate_lines(text) for text in texts],
        n_repeat_words,
        fails_rules,
        ~fails_rules & (scores >= rules.min_log_ratio),
        scores,
    )


def _extract_ngram_features(
    texts: list[bytes], bucket_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and text index of every unigram and bigram."""
    tokens = tokenize(texts, WORD_AND_PUNCTUATION_ALPHABET)
    text_indices = tokens.owners()
    tokens.hashes[1:][
        (tokens.hashes[1:] == tokens.hashes[:-1])
        & (text_indices[1:] == text_indices[:-1])
    ] = _REPEAT_MARKER_HASH
    bigrams, starts = tokens.ngrams(2)
    buckets = np.concatenate([tokens.hashes, bigrams]) >> (64 - bucket_bits)
    return buckets.view(np.int64), np.concatenate(
        [text_indices, text_indices[starts]], dtype=np.int64
    )


def _count_words_in_repeated_windows(words: Tokens, width: int) -> np.ndarray:
    window_hashes, starts = words.ngrams(width)
    text_indices = words.owners()
    window_hashes += text_indices[starts].astype(np.uint64)
    sorted_hashes = np.sort(window_hashes)
    repeated_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(repeated_hashes):
        return np.zeros_like(words.counts)
    is_repeated = (
        repeated_hashes.take(
            np.searchsorted(repeated_hashes, window_hashes), mode="clip"
        )
        == window_hashes
    )
    return np.bincount(
        text_indices[words.covered(starts[is_repeated], width)],
        minlength=len(words.counts),
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
