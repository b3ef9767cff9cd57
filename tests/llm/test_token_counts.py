"""Compare token counts merged from overlapping chunks with counts from encoding the full text."""

import os
import random

import pytest
import sentencepiece
import tokenizers

from tests.helpers import to_multiset, collect_multiset
from tests.llm.corpus import EDGE_CASE_DOCS, Doc, documents, generate_text
from tradeloom.llm.token_counts import count_tokens

FRAGMENTS = [
    "we'll",
    "it",
    "'s",
    " ",
    "   ",
    "\n\n",
    "é",
    "e\N{COMBINING ACUTE ACCENT}",
    "漢字",
    "𠀀",
    "😀",
    "▁",
    "2024",
]
FRAGMENTS += ["</s>", "<|endoftext|>", "...", "international", "aaaaa"]
DOCS = [
    *(
        Doc(seed, "".join(random.Random(seed).choices(FRAGMENTS, k=1500)))
        for seed in range(8)
    ),
    Doc(100, generate_text("plain", 1000)),
    Doc(101, "b" + "a" * 3001),
    Doc(102, generate_text("before", 200) + " " * 701 + generate_text("after", 2000)),
    Doc(103, "漢" * 100),
    *EDGE_CASE_DOCS,
]


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def make_reference_counter(name):
    if name.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(
            model_file=get_tokenizer_path(name)
        )
        return lambda text: len(processor.encode(text))
    tokenizer = tokenizers.Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_chunked_counts_are_exact_and_overlap_grows_only_when_needed(spark, name):
    reference_count = make_reference_counter(name)
    result = count_tokens(
        documents(spark, DOCS), get_tokenizer_path(name), chunk_size=257, overlap=100
    ).collect()
    assert to_multiset(row[:3] for row in result) == to_multiset(
        (doc.doc_id, len((doc.text or "").encode()), reference_count(doc.text or ""))
        for doc in DOCS
    )
    rows_by_id = {row.doc_id: row for row in result}
    assert rows_by_id[100].n_chunks > 20 and rows_by_id[100].overlap == 100
    assert rows_by_id[101].overlap > 100
    assert (rows_by_id[-4].n_chunks, rows_by_id[-4].overlap) == (1, 0)


def test_empty_input_returns_no_rows(spark):
    assert not collect_multiset(
        count_tokens(documents(spark, []), get_tokenizer_path("piece_bpe_32k.model"))
    )


def test_rejects_unsupported_tokenizer_file_extension(spark):
    with pytest.raises(ValueError, match="must end in"):
        count_tokens(documents(spark, []), get_tokenizer_path("byte_bpe_50k.tiktoken"))
