"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language is assigned a codeword of +1/-1 bits. Each bit has a binary naive Bayes classifier over hashed
byte n-grams that separates the +1 languages from the -1 languages. The predicted language is the one whose
codeword minimizes the loss against the classifier margins, with each bit's loss weighted by its classifier's
accuracy on that language (loss-weighted decoding; Escalera, Pujol and Radeva, 2008).
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.llm.batches import (
    BATCH_BYTES,
    HistogramUpdate,
    compute_histogram,
    map_texts,
    text_bytes,
)
from tradeloom.llm.tokens import normalize_text

UNDETERMINED = "und"
MAX_MODEL_CELLS = 2**24

_LETTERS_ONLY = bytes(
    byte if bytes([byte]).isalpha() or byte > 127 else ord(" ") for byte in range(256)
)
# One odd hash multiplier and one byte mask per n-gram length (2, 3 and 4 bytes).
_MULTIPLIERS = np.array([[0x9E3779B1], [0x85EBCA6B], [0xC2B2AE35]], np.uint32)
_MASKS = np.array([[0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)
_POOLED_SHARE = 0.05
_LANGUAGES_FOR_EXHAUSTIVE_CODE = 6
_RANDOM_CODES_TRIED = 200
_MAX_MARGIN = 2.0
_PREDICTION = "lang_pred string, score double, ambiguous boolean, runner_up string, bit_errors int"


class LanguageModel(NamedTuple):
    """A fitted model. `code` and `trust` have shape (languages, bits); `weights` has shape (n-gram buckets, bits)."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray


def fit_language_model(
    labelled_df: DataFrame, *, bucket_bits: int = 16
) -> LanguageModel:
    """Train on the full `text` of every row that has a non-null `lang` and at least one letter.

    Only aggregates are collected to the driver. Raises ValueError if languages * buckets exceeds `MAX_MODEL_CELLS`.
    """
    buckets = 2**bucket_bits
    valid_df = labelled_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    train_df = valid_df.select(F.col("lang").cast("string"), text_bytes())
    languages = sorted(
        row.lang
        for row in train_df.select("lang")
        .distinct()
        .take(MAX_MODEL_CELLS // buckets + 1)
    )
    if len(languages) * buckets > MAX_MODEL_CELLS:
        raise ValueError(
            f"There are more than {MAX_MODEL_CELLS // buckets} languages; use fewer bucket bits."
        )
    code = build_codewords(len(languages))
    if len(languages) < 2:
        return LanguageModel(languages, code, np.zeros((buckets, 0), np.float32), code)
    lang_to_id = {language: lang_id for lang_id, language in enumerate(languages)}
    num_bits = code.shape[1]

    def iter_examples(batch: pa.RecordBatch) -> Iterator[tuple[int, bytes]]:
        return (
            (lang_to_id[lang], text.as_py())
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"])
        )

    def count_ngrams(batch: pa.RecordBatch) -> Iterator[HistogramUpdate]:
        for lang_id, text in iter_examples(batch):
            yield from (
                (chunk + np.int64(lang_id * buckets), 1)
                for chunk in _ngram_buckets(text, buckets)
            )

    weights = _fit_bit_classifiers(
        compute_histogram(train_df, count_ngrams, len(languages) * buckets).reshape(
            -1, buckets
        ),
        code,
    )

    def count_correct_bits(batch: pa.RecordBatch) -> Iterator[HistogramUpdate]:
        for lang_id, text in iter_examples(batch):
            yield lang_id * num_bits + np.flatnonzero(
                code[lang_id] * _compute_margins(text, weights) > 0
            ), 1

    correct_counts = (
        compute_histogram(train_df, count_correct_bits, code.size).reshape(code.shape)
        + 0.5
    )
    return LanguageModel(
        languages,
        code,
        weights,
        correct_counts / correct_counts.sum(axis=1, keepdims=True),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, min_score: float = 0.3
) -> DataFrame:
    """Predict each document's language from its text alone.

    Returns `doc_id`, `lang_pred`, `score`, `ambiguous`, `runner_up` and `bit_errors`. The score is 1 minus the
    ratio of the two lowest losses, and scores below `min_score` are flagged as ambiguous. `bit_errors` counts
    the classifiers that disagree with the predicted codeword. Ties go to the language that sorts first.

    If the text is null or has no letters, or the model has no languages, the result is `und` with score 0,
    flagged as ambiguous. A single-language model predicts its language with score 1. Long texts are not
    truncated, rows with null or duplicate ids are all returned, other columns are ignored, and empty input
    returns no rows.
    """
    prediction = map_texts(partial(_predict, model, min_score), _PREDICTION)
    return docs.select("doc_id", prediction.alias("prediction")).select(
        "doc_id", "prediction.*"
    )


def build_codewords(num_languages: int) -> np.ndarray:
    """Build a +1/-1 codeword per language: an exhaustive code for few languages, else the best of many random codes."""
    if num_languages <= _LANGUAGES_FOR_EXHAUSTIVE_CODE:
        splits = np.arange(1, 2 ** max(num_languages - 1, 0))
        return (splits >> np.arange(num_languages)[:, None] & 1) * 2 - 1
    rng = np.random.default_rng(0)
    balanced_code = np.tile(
        np.arange(num_languages)[:, None] % 2 * 2 - 1,
        math.ceil(10 * math.log2(num_languages)),
    )
    candidates = (
        rng.permuted(balanced_code, axis=0) for _ in range(_RANDOM_CODES_TRIED)
    )
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


def decoding_losses(model: LanguageModel, margins: np.ndarray) -> np.ndarray:
    """Return the weighted exponential loss of each language's codeword against one text's `margins`."""
    return (
        model.trust * np.exp(-model.code * np.clip(margins, -_MAX_MARGIN, _MAX_MARGIN))
    ).sum(axis=1)


def _fit_bit_classifiers(counts: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Fit each bit's weights as the log ratio of its positive and negative classes' n-gram distributions.

    Languages are weighted equally. The log ratio is shifted so that 0 lies midway between the closest
    languages of the two classes, and scaled so that the class means are 2 apart (nominally 1 and -1).
    """
    freqs = counts / counts.sum(axis=1, keepdims=True)
    smoothing = _POOLED_SHARE * (freqs.mean(axis=0) + 1 / counts.shape[1])
    weights = np.zeros((counts.shape[1], code.shape[1]), np.float32)
    for bit, is_pos in enumerate(code.T > 0):
        log_ratio = np.log(
            (is_pos @ freqs / is_pos.sum() + smoothing)
            / (~is_pos @ freqs / (~is_pos).sum() + smoothing)
        )
        means = freqs @ log_ratio
        scale = (means[is_pos].mean() - means[~is_pos].mean()) / 2
        if scale > 0:
            weights[:, bit] = (
                log_ratio - (means[is_pos].min() + means[~is_pos].max()) / 2
            ) / scale
    return weights


def _ngram_buckets(text: bytes, buckets: int) -> Iterator[np.ndarray]:
    """Yield chunks of byte n-gram bucket ids for the text's lowercased words, joined by single spaces."""
    padded = np.frombuffer(
        b" " + normalize_text(text).translate(_LETTERS_ONLY) + b" ", np.uint8
    )
    is_letter = padded != ord(" ")
    normalized = b" " + padded[1:][is_letter[1:] | is_letter[:-1]].tobytes() + b"   "
    four_byte_windows = np.ndarray(len(normalized) - 3, "<u4", normalized, strides=(1,))
    for start in range(0, len(four_byte_windows), BATCH_BYTES):
        chunk = four_byte_windows[start : start + BATCH_BYTES].copy()
        yield ((chunk & _MASKS) * _MULTIPLIERS >> (33 - buckets.bit_length())).ravel()


def _compute_margins(text: bytes, weights: np.ndarray) -> np.ndarray:
    sums, num_ngrams = np.zeros(weights.shape[1]), 0
    for chunk in _ngram_buckets(text, len(weights)):
        buckets, counts = np.unique(chunk, return_counts=True)
        sums += counts.astype(float) @ weights.take(buckets, axis=0)
        num_ngrams += len(chunk)
    return sums / num_ngrams


def _predict(
    model: LanguageModel, min_score: float, texts: list[bytes]
) -> Iterator[tuple]:
    def predict(text: bytes) -> tuple:
        if not model.languages or not any(
            map(str.isalpha, text.decode(errors="replace"))
        ):
            return UNDETERMINED, 0.0, True, None, None
        if len(model.languages) == 1:
            return model.languages[0], 1.0, False, None, 0
        margins = _compute_margins(text, model.weights)
        losses = decoding_losses(model, margins)
        best, runner_up = np.argsort(losses, kind="stable")[:2]
        score = float(1 - losses[best] / losses[runner_up])
        bit_errors = int((model.code[best] * margins <= 0).sum())
        return (
            model.languages[best],
            score,
            score < min_score,
            model.languages[runner_up],
            bit_errors,
        )

    return zip(*map(predict, texts))
