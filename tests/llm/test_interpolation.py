"""Test the sharded language model against an in-memory n-gram reference implementation."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.helpers import to_multiset, collect_multiset
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    documents,
    lower,
    generate_text,
    split_words,
)
from tradeloom.llm import hash_totals
from tradeloom.llm.interpolation import score_documents

ORDER = 3
PHRASES = [generate_text(seed, 4) for seed in range(40)]
DOCS = [
    Doc(n, " ".join(random.Random(n).choices(PHRASES, k=15))) for n in range(60)
] + EDGE_CASE_DOCS


def is_learned(doc):
    return doc.doc_id is not None and doc.doc_id % 5 != 2


def extract_ngrams(doc):
    """Return each token's (context, token) pairs, one per n-gram order."""
    tokens = [" begin"] * (ORDER - 1) + split_words(lower(doc.text)) + [" end"]
    return [
        [(tuple(tokens[i - n : i]), tokens[i]) for n in range(ORDER)]
        for i in range(ORDER - 1, len(tokens))
    ]


def count_ngrams_and_contexts(docs):
    ngrams = [
        ngram
        for doc in docs
        for token_ngrams in extract_ngrams(doc)
        for ngram in token_ngrams
    ]
    return Counter(ngrams), Counter(context for context, _ in ngrams)


NGRAMS, CONTEXTS = count_ngrams_and_contexts(filter(is_learned, DOCS))
VOCABULARY = [token for context, token in NGRAMS if not context]


def reference_estimates(token_ngrams, held_out_counts=(Counter(), Counter())):
    for ngram in token_ngrams:
        context_count = CONTEXTS[ngram[0]] - held_out_counts[1][ngram[0]]
        yield (NGRAMS[ngram] - held_out_counts[0][ngram]) / max(
            context_count, 1
        ), context_count.bit_length()


def probability(weights, estimates_by_order):
    interpolated = 1 / (len(VOCABULARY) + 1)
    for bucket_weights, (estimate, bucket) in zip(weights, estimates_by_order):
        interpolated = (
            bucket_weights[bucket] * estimate
            + (1 - bucket_weights[bucket]) * interpolated
        )
    return interpolated


@pytest.fixture(scope="module")
def fitted(spark):
    return score_documents(
        documents(spark, DOCS, partitions=5),
        F.pmod("doc_id", F.lit(5)) != 2,
        block_tokens=2000,
    )


def test_counts_and_scores_match_brute_force(fitted):
    scores_df, model = fitted
    train_tokens = CONTEXTS[()]

    def build_expected_row(doc):
        unigram_counts = [
            NGRAMS[token_ngrams[0]] for token_ngrams in extract_ngrams(doc)
        ]
        base_score = math.fsum(
            math.log10((count + 1) / (train_tokens + len(VOCABULARY) + 1))
            for count in unigram_counts
        )
        score = math.fsum(
            math.log10(probability(model.weights, reference_estimates(token_ngrams)))
            for token_ngrams in extract_ngrams(doc)
        )
        return (
            doc.doc_id,
            not is_learned(doc),
            len(unigram_counts),
            sum(map(bool, unigram_counts)),
            train_tokens,
            base_score,
            score,
        )

    assert collect_multiset(scores_df.drop("perplexity")) == to_multiset(
        map(build_expected_row, DOCS)
    )


def test_routing_counts_through_relays_preserves_scores(spark, fitted, monkeypatch):
    monkeypatch.setattr(hash_totals, "MAX_DIRECT_SHARDS", 1)
    scores_df, _ = score_documents(
        documents(spark, DOCS, partitions=8), F.pmod("doc_id", F.lit(5)) != 2
    )
    assert collect_multiset(scores_df) == collect_multiset(fitted[0])


def test_weights_are_em_fixed_point_of_deleted_interpolation(fitted):
    weights = fitted[1].weights
    held_out = defaultdict(Counter)
    for doc in filter(is_learned, DOCS):
        doc_counts = count_ngrams_and_contexts([doc])
        for token_ngrams in extract_ngrams(doc):
            estimates_by_order = list(reference_estimates(token_ngrams, doc_counts))
            for order, (estimate, bucket) in enumerate(estimates_by_order):
                if bucket:
                    held_out[order, bucket][
                        estimate, probability(weights[:order], estimates_by_order)
                    ] += 1
    assert len(held_out) > 10
    for (order, bucket), observations in held_out.items():
        weight = weights[order][bucket]
        expected_count = sum(
            n * weight * p_higher / (weight * p_higher + (1 - weight) * p_lower)
            for (p_higher, p_lower), n in observations.items()
        )
        assert weight == pytest.approx(
            (expected_count + 0.5) / (observations.total() + 1), abs=0.003
        )


@pytest.mark.parametrize(
    "history", [(" begin", " begin"), tuple(PHRASES[0].split()[:2]), ("never", "seen")]
)
def test_conditional_probabilities_sum_to_one(fitted, history):
    continuations = (
        [(history[ORDER - 1 - n :], word) for n in range(ORDER)]
        for word in [*VOCABULARY, " unknown"]
    )
    assert sum(
        probability(fitted[1].weights, reference_estimates(token_ngrams))
        for token_ngrams in continuations
    ) == pytest.approx(1)


def test_model_outperforms_unigram_baseline_on_held_out_documents(fitted):
    held_out = fitted[0].filter("held_out AND doc_id BETWEEN 0 AND 59").collect()
    assert len(held_out) == 12 and all(
        row.score > 0.6 * row.base_score for row in held_out
    )


def test_scores_are_zero_without_training_documents(spark):
    scores_df, _ = score_documents(
        documents(spark, EDGE_CASE_DOCS[:4]), F.lit(None).cast("boolean"), order=1
    )
    assert set(
        collect_multiset(
            scores_df.select(
                "held_out", "n_known", "train_tokens", "base_score", "score"
            )
        )
    ) == {(True, 0, 0, 0.0, 0.0)}


def test_empty_corpus_returns_no_scores(spark):
    assert score_documents(documents(spark, []), F.lit(True), order=2)[0].isEmpty()
