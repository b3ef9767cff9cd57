"""PII detection and redaction tests. All names, addresses, numbers and credentials are synthetic."""

import random
import re

import numpy as np
import pytest

from tests.helpers import to_multiset, collect_multiset
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    documents,
    uses_python_worker,
    to_document_rows,
)
from tradeloom.llm.personal_data import find_personal_data, redact
from tradeloom.llm.weak_supervision import estimate_reliabilities


def passes_luhn(match):
    digits = [int(digit) for digit in re.findall("[0-9]", match)][::-1]
    return (
        13 <= len(digits) <= 19
        and sum(sum(divmod(d * (1 + n % 2), 10)) for n, d in enumerate(digits)) % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(re.findall("[0-9]", match)) <= 15,
    ),
}


def reference_certain_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


FRAGMENTS = [
    "a@b.co",
    "@",
    ".",
    "-",
    " ",
    "+1",
    "_x",
    "😀",
    "\n",
    "\x01",
    "4111 1111 1111 1111",
    "10.0.0.255",
    "256",
]
FRAGMENTS += ["0000000000001", "(555) 010", "+44 20 7946 0958", "é", "7"]
FUZZ_DOCS = [
    Doc(seed, "".join(random.Random(seed).choices(FRAGMENTS, k=40)))
    for seed in range(150)
]
FUZZ_DOCS += [
    Doc(150, "".join(doc.text + "😀a" * (doc.doc_id % 3 * 200) for doc in FUZZ_DOCS))
]
REDACTIONS = {
    "Dear Zorblat Quux, your parcel is late.": "Dear [NAME], your parcel is late.",
    "😀 we met Maria Schmidt twice": "😀 we met [NAME] twice",
    "He lives at 12 Green Apple Street, alone.": "He lives at [ADDRESS], alone.",
    "Please call (212) 555-0147 today": "Please call [LOCAL_PHONE] today",
    "SSN: 900-12-3457.": "SSN: [ACCOUNT].",
    'token = "f3a9c1d07b5e48a2c6d1"': 'token = "[SECRET]"',
    "write to jo [at] example [dot] org": "write to [SPELLED_EMAIL]",
    "call +1 (212) 555-0147 or jo@example.org": "call [PHONE] or [EMAIL]",
}
NON_PII_TEXTS = [
    "Licensed under the Apache License, Version 2.0.",
    "See commit 3f9a1c07d5e84b2a6c1d for order 4021-7789-35.",
    "The Thomas Cook Company sells Fine Wines. The The The end.",
    "It holds 4294967296 bytes.",
]
DOCS = (
    FUZZ_DOCS
    + [Doc(1000 + n, text) for n, text in enumerate([*REDACTIONS, *NON_PII_TEXTS])]
    + EDGE_CASE_DOCS
    + FUZZ_DOCS[:1]
)


@pytest.fixture(scope="module")
def found(spark):
    return find_personal_data(documents(spark, DOCS))


def test_certain_spans_match_reference_rules(found):
    actual = (
        (
            row.doc_id,
            sorted(
                (span.kind, span.start, span.end) for span in row.spans if span.certain
            ),
        )
        for row in found.documents.collect()
    )
    assert to_multiset(actual) == to_multiset(
        (doc.doc_id, sorted(reference_certain_spans(doc.text))) for doc in DOCS
    )
    assert {
        kind for doc in FUZZ_DOCS for kind, _, _ in reference_certain_spans(doc.text)
    } == set(REFERENCE_RULES)


def test_classifier_adds_spans_and_leaves_non_pii_text_unchanged(spark, found):
    docs = DOCS[len(FUZZ_DOCS) : -1]
    result = redact(documents(spark, docs), found)
    assert collect_multiset(result) == to_multiset(
        to_document_rows(
            doc._replace(text=REDACTIONS.get(doc.text, doc.text)) for doc in docs
        )
    )
    assert not uses_python_worker(result)


def test_redaction_masks_exactly_the_detected_spans_including_overlaps(spark, found):
    spans = {row.doc_id: row.spans for row in found.documents.collect()}

    def reference_redact(doc):
        characters = list(doc.text)
        for span in spans[doc.doc_id]:
            characters[span.start : span.end] = [""] * (span.end - span.start)
        for span in spans[doc.doc_id]:
            characters[span.start] += f"[{span.kind.upper()}]"
        return doc.doc_id, "".join(characters)

    assert collect_multiset(
        redact(documents(spark, FUZZ_DOCS), found).select("doc_id", "text")
    ) == to_multiset(map(reference_redact, FUZZ_DOCS))


def test_classifier_spans_do_not_overlap_other_spans(found):
    for row in found.documents.collect():
        for span in (span for span in row.spans if not span.certain):
            assert [
                other
                for other in row.spans
                if other.start < span.end and span.start < other.end
            ] == [span]


def test_long_runs_and_many_matches_do_not_overflow_the_stack(spark):
    texts = [
        "1 " * 200_000,
        "a" * 400_000 + "@",
        "a@" + "b." * 100_000 + "c",
        "+1" + "(" * 200_000,
        "a@b.co " * 20_000,
    ]
    spans = find_personal_data(
        documents(spark, [Doc(*pair) for pair in enumerate(texts)])
    ).documents
    assert sorted(spans.selectExpr("doc_id", "size(spans)").collect()) == list(
        enumerate([0, 0, 1, 0, 20_000])
    )


def test_em_recovers_reliabilities_and_outperforms_majority_vote():
    rng = np.random.default_rng(1)
    reliabilities = np.array([0.97, 0.9, 0.62, 0.6, 0.6])
    true_labels = rng.choice([-1, 1], 20_000, p=[0.6, 0.4])
    votes = (
        np.where(rng.random((20_000, 5)) < reliabilities, 1, -1) * true_labels[:, None]
    )
    votes *= rng.random(votes.shape) < 0.7
    estimated, posteriors = estimate_reliabilities(
        votes, np.zeros(20_000, int), np.ones(20_000)
    )
    assert estimated == pytest.approx(reliabilities, abs=0.03)
    majority = np.where(votes.sum(axis=1) > 0, 1, -1)
    assert (np.sign(posteriors - 0.5) == true_labels).mean() > (
        majority == true_labels
    ).mean() + 0.05


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(documents(spark, [])).documents.isEmpty()
