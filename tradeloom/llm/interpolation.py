"""Score documents with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

    P_n(word | context) = w * count(context, word) / count(context) + (1 - w) * P_n-1(word | shorter context)

P_0 is uniform over the vocabulary plus one unknown token. The weight `w` depends on the order and on the
context's frequency bucket. To learn it, each training document in turn is left out of the counts and
predicted from the rest, and expectation-maximisation fits the weights to these held-out predictions.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tradeloom.llm.batches import HistogramUpdate, compute_histogram
from tradeloom.llm.hash_totals import unpack
from tradeloom.llm.ngram_counts import BLOCK_TOKENS, count_ngrams, iter_rows

# A context's bucket is the bit length of its count, so bucket 0 holds the unseen contexts.
BUCKETS = 64

# An order's weights depend only on the ratio of its estimates to those of the lower orders. That ratio is
# binned in steps of about 2%, so that any number of held-out tokens fits in one small histogram.
_STEPS_PER_DOUBLING = 32
_DOUBLINGS = 48
_RATIOS = np.exp2(
    np.linspace(-_DOUBLINGS, _DOUBLINGS, 2 * _DOUBLINGS * _STEPS_PER_DOUBLING + 1)
)
_MAX_EM_ITERATIONS = 500
_EM_TOLERANCE = 1e-7


class InterpolationModel(NamedTuple):
    """Training corpus statistics and the interpolation weights by order (starting at 1) and context bucket."""

    documents: int
    tokens: int
    vocabulary: int
    weights: tuple[np.ndarray, ...] = ()


def score_documents(
    docs: DataFrame,
    learn_from: Column,
    *,
    order: int = 3,
    block_tokens: int = BLOCK_TOKENS,
) -> tuple[DataFrame, InterpolationModel]:
    """Train on the rows where `learn_from` is true (null counts as false), then score every row.

    Returns the scores and the fitted model. The scores have one row per document: `doc_id`, `held_out`, `n_tokens`
    (its words plus an end token), `n_known` (tokens seen in training), `train_tokens`, `base_score` (log10
    probability under add-one unigrams), `score` (log10 probability under the model) and `perplexity`.

    A null or empty text consists of only the end token. Duplicate rows are counted separately. With no training
    data, every token maps to the unknown token and all scores are 0. Training documents are scored with their own
    n-grams included in the counts, so compare them only with each other. Texts of any length are scored in full,
    other columns are ignored, and empty input produces no rows.
    """
    corpus = count_ngrams(docs, learn_from, order, block_tokens)
    model = InterpolationModel(corpus.documents, corpus.tokens, corpus.vocabulary)
    for _ in range(order):
        histogram = compute_histogram(
            corpus.blocks,
            partial(_count_held_out_tokens, model),
            BUCKETS * len(_RATIOS),
        )
        model = model._replace(
            weights=(*model.weights, fit_weights(histogram.reshape(BUCKETS, -1)))
        )

    id_type = docs.select("doc_id").dtypes[0][1]
    schema = f"doc_id {id_type}, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double"
    scores = corpus.blocks.mapInArrow(partial(_score_blocks, model), schema).selectExpr(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        f"{model.tokens}L AS train_tokens",
        "base_score",
        "score",
        "pow(10, -score / n_tokens) AS perplexity",
    )
    return scores, model


def fit_weights(histogram: np.ndarray) -> np.ndarray:
    """Fit one order's weights with EM, given a histogram of held-out tokens by bucket and ratio.

    A pseudocount of 0.5 per mixture component keeps each weight strictly between 0 and 1. A bucket with no
    held-out tokens inherits the previous bucket's weight.
    """
    weights, weight = np.zeros(BUCKETS), 0.5
    for bucket in range(1, BUCKETS):
        nonzero_bins = np.flatnonzero(histogram[bucket])
        counts = histogram[bucket, nonzero_bins]
        ratios = _RATIOS[nonzero_bins]
        if len(nonzero_bins):
            weight = 0.5
            for _ in range(_MAX_EM_ITERATIONS):
                responsibility = weight * ratios / (weight * ratios + 1 - weight)
                weight, previous_weight = (counts @ responsibility + 0.5) / (
                    counts.sum() + 1
                ), weight
                if abs(weight - previous_weight) < _EM_TOLERANCE:
                    break
        weights[bucket] = weight
    return weights


def _iter_mle_estimates(
    model: InterpolationModel, block: dict, deleted: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield every token's maximum-likelihood estimate and context bucket for each order, starting at 1.

    A token's context is the (n-1)-gram ending one token earlier, so its count is reused from the previous order.
    If `deleted`, only training documents are used, each with its own counts subtracted (leave-one-out).
    """
    lengths = np.array(block["lengths"])
    token_selector = slice(None)
    if deleted:
        lengths, token_selector = lengths[block["learned"]], np.repeat(
            block["learned"], lengths
        )
    context_counts = np.repeat(model.tokens - lengths * deleted, lengths)
    for totals, doc_counts in zip(block["totals"], block["own"]):
        counts = unpack(totals)[token_selector]
        if deleted:
            counts -= unpack(doc_counts)[token_selector]
        yield counts / np.maximum(context_counts, 1), np.frexp(context_counts)[1]
        context_counts = np.roll(counts, 1)
        context_counts[np.cumsum(lengths) - lengths] = model.documents - deleted


def _interpolate_probabilities(
    model: InterpolationModel, estimates: Iterator[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray | float:
    """Return each token's probability under the orders fitted so far, leaving higher orders of `estimates` unconsumed."""
    probability = 1 / (model.vocabulary + 1)
    for weights, (estimate, buckets) in zip(model.weights, estimates):
        probability += weights[buckets] * (estimate - probability)
    return probability


def _count_held_out_tokens(
    model: InterpolationModel, blocks: pa.RecordBatch
) -> Iterator[HistogramUpdate]:
    """Yield histogram updates for the held-out tokens at the lowest order that has not been fitted yet."""
    for block in iter_rows(blocks):
        estimates = _iter_mle_estimates(model, block, deleted=True)
        lower_order_probs = _interpolate_probabilities(model, estimates)
        estimate, buckets = next(estimates)
        log_ratios = np.log2(
            np.clip(estimate / lower_order_probs, _RATIOS[0], _RATIOS[-1])
        )
        yield buckets * len(_RATIOS) + np.rint(
            (log_ratios + _DOUBLINGS) * _STEPS_PER_DOUBLING
        ).astype(np.int32), 1


def _score_blocks(
    model: InterpolationModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_ids, block in zip(batch["doc_ids"], iter_rows(batch)):
            doc_offsets = np.cumsum(block["lengths"]) - block["lengths"]
            score = np.add.reduceat(
                np.log10(
                    _interpolate_probabilities(
                        model, _iter_mle_estimates(model, block, deleted=False)
                    )
                ),
                doc_offsets,
            )
            unigram_counts = unpack(block["totals"][0])
            unigram_log_probs = np.log10(
                (unigram_counts + 1) / (model.tokens + model.vocabulary + 1)
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.values,
                    "held_out": np.logical_not(block["learned"]),
                    "n_tokens": block["lengths"],
                    "n_known": np.add.reduceat(
                        unigram_counts > 0, doc_offsets, dtype=np.int64
                    ),
                    "base_score": np.add.reduceat(unigram_log_probs, doc_offsets),
                    "score": score,
                }
            )
