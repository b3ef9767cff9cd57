import pytest

from tests.helpers import to_multiset, collect_multiset
from tests.llm.corpus import EDGE_CASE_DOCS, Doc, documents, to_document_rows
from tradeloom.llm.documents import document_key, join_document_results


@pytest.mark.usefixtures("either_size")
def test_joins_results_to_correct_rows_when_most_rows_are_duplicates(spark):
    docs = EDGE_CASE_DOCS + [Doc(None, "again")] * 100 + [Doc(5, "again")]
    docs_df = documents(spark, docs)
    results_df = docs_df.filter("text != ''").select(document_key(), "text").distinct()
    expected = (
        (row, doc.text or None) for row, doc in zip(to_document_rows(docs), docs)
    )
    assert collect_multiset(
        join_document_results(docs_df, results_df).select("doc", "text")
    ) == to_multiset(expected)
