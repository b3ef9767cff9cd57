"""Tests for the built-in text queries on the provided datasets."""

import hashlib
import zlib
from collections import Counter

import pytest

from tests.helpers import to_multiset, collect_multiset, run_sql
from tests.llm.corpus import Doc, lower, split_words
from tests.llm.test_personal_data import REFERENCE_RULES, reference_certain_spans
from tests.llm.test_quality import reference_metrics
from tests.llm.test_simhash import expected_document_components
from tests.llm.test_token_counts import make_reference_counter
from tradeloom.llm import queries


@pytest.fixture(scope="module")
def docs(tiny_data):
    return [
        Doc(*row)
        for row in run_sql(
            tiny_data,
            "SELECT doc_id, text, lang, source FROM documents ORDER BY doc_id",
        )
    ]


def is_held_out(doc, folds):
    return zlib.crc32(str(doc.doc_id).encode()) % folds == 2


def test_language_model_scores(spark, tiny_data, docs):
    tokens = {doc.doc_id: [*split_words(lower(doc.text)), " end"] for doc in docs}
    train_counts = Counter(
        token for doc in docs if not is_held_out(doc, 7) for token in tokens[doc.doc_id]
    )
    rows = queries.language_model_scores(spark, tiny_data).collect()
    assert to_multiset(row[:5] for row in rows) == to_multiset(
        (
            doc.doc_id,
            is_held_out(doc, 7),
            len(doc_tokens),
            sum(token in train_counts for token in doc_tokens),
            train_counts.total(),
        )
        for doc, doc_tokens in zip(docs, tokens.values())
    )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_token_counts(spark, small_data):
    reference_count = make_reference_counter(queries.TOKENIZER_FILE)
    texts = run_sql(small_data, "SELECT doc_id, text FROM documents")
    assert collect_multiset(
        queries.token_counts(spark, small_data).drop("n_chunks")
    ) == to_multiset(
        (
            doc_id,
            len(text.encode()),
            (token_count := reference_count(text)),
            token_count > 4096,
        )
        for doc_id, text in texts
    )


def test_personal_data_report(spark, small_data):
    texts = dict(run_sql(small_data, "SELECT doc_id, text FROM documents"))
    rows = queries.personal_data_report(spark, small_data).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        spans = reference_certain_spans(texts[row.doc_id])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        )
        assert row.base_sha256 == hashlib.sha256(
            serialized_spans.encode()
        ).hexdigest() and row.spans.startswith(serialized_spans)
        assert not row.spans or any(map(str.isdigit, texts[row.doc_id]))


def test_duplicate_line_report(spark, small_data):
    expected = run_sql(small_data, queries.SHARED_LINE_REPORT_SQL)
    assert collect_multiset(
        queries.duplicate_line_report(spark, small_data)
    ) == to_multiset(expected)
    assert any(dropped for _, _, dropped, _ in expected)


def test_near_duplicates(spark, tiny_data, docs):
    assert collect_multiset(queries.near_duplicates(spark, tiny_data)) == to_multiset(
        (doc.doc_id, f"{fingerprint:016x}", component[0].doc_id, len(component))
        for doc, fingerprint, component in expected_document_components(docs)
    )


def test_document_languages(spark, tiny_data, docs):
    rows = queries.document_languages(spark, tiny_data).orderBy("doc_id").collect()
    assert [row.held_out for row in rows] == [is_held_out(doc, 4) for doc in docs]
    label_matches = [
        row.lang_pred == doc.lang for row, doc in zip(rows, docs) if row.held_out
    ]
    assert sum(label_matches) >= 0.95 * len(label_matches)


def test_benchmark_leaks(spark, small_data):
    contaminated_ids = run_sql(
        small_data,
        "SELECT doc_id FROM documents d SEMI JOIN benchmark b ON contains(d.text, b.text)",
    )
    assert collect_multiset(
        queries.benchmark_leaks(spark, small_data)
        .filter("contaminated")
        .select("doc_id")
    ) >= to_multiset(contaminated_ids)
    assert contaminated_ids


def test_source_mix(spark, tiny_data, docs):
    rows = queries.source_mix(spark, tiny_data).orderBy("doc_id").collect()
    assert [row["size"] for row in rows] == [len(split_words(doc.text)) for doc in docs]
    assert all(row.taken <= 3 * row["size"] for row in rows)
    sources = sorted({(row.source, row.source_size, row.target) for row in rows})
    assert sum(target for _, _, target in sources) == pytest.approx(
        sum(row["size"] for row in rows)
    )
    words_per_weight = max(
        target / (index % 3 + 1) for index, (_, _, target) in enumerate(sources)
    )
    for index, (source, size, target) in enumerate(sources):
        assert target == pytest.approx(
            min(3 * size, words_per_weight * (index % 3 + 1))
        )
        assert sum(row.taken for row in rows if row.source == source) == round(target)


def test_quality_verdicts(spark, small_data):
    texts_with_labels = run_sql(
        small_data,
        "SELECT text, quality FROM documents LEFT JOIN labels USING (doc_id) ORDER BY doc_id",
    )
    rows = queries.quality_verdicts(spark, small_data).orderBy("doc_id").collect()
    assert [row[1:7] for row in rows] == [
        reference_metrics(text) for text, _ in texts_with_labels
    ]
    label_matches = [
        row.kept == label
        for row, (_, label) in zip(rows, texts_with_labels)
        if label is not None and not row.base_failed
    ]
    assert sum(label_matches) >= 0.98 * len(label_matches)
