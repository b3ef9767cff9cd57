"""Quality filter tests. Low-quality documents are synthesized by corrupting generated text."""

import re
from collections import Counter

import numpy as np
import pytest

from tests.helpers import to_multiset, collect_multiset
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    documents,
    generate_text,
    to_document_rows,
    split_words,
)
from tradeloom.llm.quality import (
    QualityRules,
    fit_log_ratios,
    evaluate_quality,
    filter_by_quality,
)

CORRUPTIONS = [
    lambda word: f"{word.upper()}!!",
    lambda word: f"{word} |",
    lambda word: f"{word} " * 5,
]
HIGH_QUALITY_DOCS = [Doc(n, generate_text(n, 150)) for n in range(120)]
LOW_QUALITY_DOCS = [
    Doc(
        200 + n, " ".join(map(CORRUPTIONS[n % 3], generate_text(-n - 0.5, 100).split()))
    )
    for n in range(30)
]
BOUNDARY_DOCS = [
    Doc(300, " ".join(map(str, range(19)))),
    Doc(301, " ".join(map(str, range(20)))),
    Doc(302, " ".join(map(str, [*range(85), *range(15)]))),
    Doc(303, " ".join(map(str, [*range(84), *range(15)]))),
    Doc(304, "a " * 8),
    Doc(305, "a " * 9),
    Doc(306, "<b>#1 & 5% *$|\n \n \nsame\nsame\nsame \nSame\nsame"),
]


def reference_metrics(text):
    tokens = split_words(text)
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated_token_count = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    fails_rules = len(tokens) < 20 or 100 * repeated_token_count > 30 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_token_count,
        fails_rules,
    )


@pytest.fixture(scope="module")
def log_ratios(spark):
    return fit_log_ratios(
        documents(spark, HIGH_QUALITY_DOCS[:50]),
        documents(spark, HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS + EDGE_CASE_DOCS[:5]),
    )


def test_metrics_match_reference_and_score_threshold_is_inclusive(spark):
    docs = BOUNDARY_DOCS + EDGE_CASE_DOCS + LOW_QUALITY_DOCS
    result = evaluate_quality(
        documents(spark, docs), np.zeros(16), QualityRules(min_log_ratio=0)
    )
    assert collect_multiset(result) == to_multiset(
        (doc.doc_id, *(metrics := reference_metrics(doc.text)), not metrics[-1], 0.0)
        for doc in docs
    )
    assert [reference_metrics(doc.text)[-1] for doc in BOUNDARY_DOCS[:4]] == [
        True,
        False,
        False,
        True,
    ]


def test_keeps_unlabeled_high_quality_docs_and_drops_low_quality_docs_that_pass_rules(
    spark, log_ratios
):
    assert not any(reference_metrics(doc.text)[-1] for doc in LOW_QUALITY_DOCS)
    filtered_docs = filter_by_quality(
        documents(
            spark,
            HIGH_QUALITY_DOCS[50:]
            + HIGH_QUALITY_DOCS[-1:]
            + LOW_QUALITY_DOCS
            + EDGE_CASE_DOCS[:4],
        ),
        log_ratios,
    )
    assert collect_multiset(filtered_docs) == to_multiset(
        to_document_rows(HIGH_QUALITY_DOCS[50:] + HIGH_QUALITY_DOCS[-1:])
    )


def test_score_is_normalized_per_ngram_and_independent_of_other_rows(spark, log_ratios):
    text = LOW_QUALITY_DOCS[0].text
    docs = [
        Doc(0, text),
        Doc(1, text.split()[0]),
        Doc(2, text),
        Doc(3, f"{text} " * 50),
    ]
    result = evaluate_quality(documents(spark, docs, partitions=1), log_ratios)
    scores = dict(result.select("doc_id", "log_ratio").collect())
    assert scores[0] == scores[2] == pytest.approx(scores[3], rel=0.01)


def test_falls_back_to_rules_without_trusted_text(spark):
    empty_docs = documents(spark, [])
    assert not fit_log_ratios(empty_docs, documents(spark, LOW_QUALITY_DOCS)).any()
    assert evaluate_quality(
        empty_docs, fit_log_ratios(empty_docs, empty_docs)
    ).isEmpty()
