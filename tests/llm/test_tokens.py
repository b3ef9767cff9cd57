import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tradeloom.llm.batches import BATCH_BYTES, iter_text_batches
from tradeloom.llm.hash_totals import pack, unpack
from tradeloom.llm.tokens import (
    ALPHANUMERIC_ALPHABET,
    WORD_AND_PUNCTUATION_ALPHABET,
    normalize_text,
    tokenize,
)

PIECES = st.sampled_from(
    [b"a", b"b" * 7, b"c" * 24, b"\0", b" ", b"\n", b"\x0b", b"\x1c", b"\xc3\xa9"]
)


@settings(deadline=None, database=None)
@given(st.lists(st.lists(PIECES).map(b"".join)))
def test_hashes_are_equal_iff_tokens_are_equal(texts):
    tokens = tokenize(texts)
    expected_words = [word for text in texts for word in text.split()]
    assert tokens.counts.tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(expected_words))
        == len(set(tokens.hashes))
        == len(set(zip(expected_words, tokens.hashes)))
    )


def test_ngrams_respect_text_boundaries_and_are_order_sensitive():
    hashes, start_indices = tokenize([b"a b", b"", b"c", b"a b a"]).ngrams(2)
    assert start_indices.tolist() == [0, 3, 4]
    assert hashes[0] == hashes[1] != hashes[2]
    assert not len(tokenize([b"a b"]).ngrams(5)[0])


def test_alphabets_drop_or_separate_punctuation():
    assert tokenize(
        [b"Stop!! it's"], WORD_AND_PUNCTUATION_ALPHABET
    ).counts.tolist() == [5]
    quoted = tokenize([normalize_text("«ÉTÉ»—ok".encode())], ALPHANUMERIC_ALPHABET)
    plain = tokenize(["été ok".encode()])
    assert quoted.hashes.tolist() == plain.hashes.tolist()


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**64 - 1), min_size=1))
def test_pack_unpack_round_trip(numbers):
    assert (
        unpack(pack(np.array(numbers, np.uint64))).view(np.uint64).tolist() == numbers
    )


def test_batches_are_size_bounded_and_preserve_all_texts():
    texts = [b"x" * size for size in [0, 3 * BATCH_BYTES, 0, *[BATCH_BYTES // 5] * 20]]
    batches = [batch for _, batch in iter_text_batches(pa.array(texts))]
    assert [text for batch in batches for text in batch] == texts
    assert all(sum(map(len, batch[1:])) <= BATCH_BYTES for batch in batches)
