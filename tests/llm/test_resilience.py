"""Operators that assign row or block IDs must return the same result when executors are lost between steps."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import collect_multiset
from tests.llm.corpus import EDGE_CASE_DOCS, Doc, documents, generate_text
from tests.llm.test_token_counts import get_tokenizer_path
from tradeloom.llm.interpolation import score_documents
from tradeloom.llm.personal_data import find_personal_data
from tradeloom.llm.token_counts import count_tokens

# The email addresses are synthetic.
DOCS = [
    Doc(n, f"{generate_text(n, 40)} write to user{n}@example.org") for n in range(30)
] + EDGE_CASE_DOCS
OPERATORS = {
    "scores": lambda docs: score_documents(
        docs, F.col("doc_id") > 5, order=2, block_tokens=5000
    )[0],
    "token_counts": lambda docs: count_tokens(
        docs, get_tokenizer_path("piece_bpe_32k.model")
    ),
    "personal_data": lambda docs: find_personal_data(docs).documents,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_executor_loss_after_each_step_does_not_change_results(request, spark, name):
    docs = documents(spark, DOCS).repartition(3)
    expected = collect_multiset(OPERATORS[name](docs))
    losses = request.getfixturevalue("losses")
    assert collect_multiset(OPERATORS[name](docs)) == expected
    assert len(losses) > 1 and expected.total() == len(DOCS)
