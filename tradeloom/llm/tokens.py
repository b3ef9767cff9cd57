"""Cutting batches of UTF-8 texts into hashed tokens and n-grams with NumPy, inside tasks."""

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import xxhash

# An alphabet gives each byte a class. A token is a longest run of one class; class 0 only separates.
WORD_ALPHABET = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC_ALPHABET = bytes(
    bytes([byte]).isalnum() or byte > 127 for byte in range(256)
)
WORD_AND_PUNCTUATION_ALPHABET = bytes(
    word + bare for word, bare in zip(WORD_ALPHABET, ALPHANUMERIC_ALPHABET)
)

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

_LONG_TOKEN_BYTES = 32
_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
# Spaces, quotes, dashes and stops outside ASCII: Latin-1, general and CJK punctuation.
_UNICODE_PUNCTUATION = re.compile(
    r"[\xa0¡«·»¿\u2000-\u206f\u3000-\u3003\uff01\uff0c\uff1f]"
)


class Tokens(NamedTuple):
    """The 64-bit `hashes` of the tokens of several texts, end to end, and each text's token `counts`."""

    hashes: np.ndarray
    counts: np.ndarray

    def owners(self) -> np.ndarray:
        """The number of each token's text."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    def ngrams(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The hash and the first token of every run of `width` tokens that lies within one text."""
        runs = max(len(self.hashes) - width + 1, 0)
        hashes = self.hashes[:runs].copy()
        for shift in range(1, width):
            hashes *= GOLDEN_RATIO
            hashes += self.hashes[shift : shift + runs]
        owners = self.owners()
        firsts = np.flatnonzero(owners[:runs] == owners[width - 1 :])
        return hashes[firsts], firsts

    def covered(self, firsts: np.ndarray, width: int) -> np.ndarray:
        """Whether each token lies in one of the runs of `width` tokens that begin at `firsts`."""
        inside = np.zeros(len(self.hashes), bool)
        for shift in range(width):
            inside[firsts + shift] = True
        return inside


def token_spans(
    padded: bytes, alphabet: bytes = WORD_ALPHABET
) -> tuple[np.ndarray, np.ndarray]:
    """The start and end of each token in a text that begins and ends with a separator."""
    classes = np.frombuffer(padded.translate(alphabet), np.uint8)
    borders = np.flatnonzero(classes[1:] != classes[:-1]) + 1
    opening = np.flatnonzero(classes[borders] != 0)
    return borders[opening], borders[opening + 1]


def tokenize(texts: Sequence[bytes], alphabet: bytes = WORD_ALPHABET) -> Tokens:
    """Hash every token of `texts`. Equal tokens get equal hashes in every batch and process."""
    data = b" ".join([b"", *texts, b" " * 8])
    starts, ends = token_spans(data, alphabet)
    text_ends = np.cumsum([len(text) + 1 for text in texts], dtype=np.int64)
    return Tokens(
        _hash_spans(data, starts, ends - starts),
        np.diff(np.searchsorted(starts, text_ends), prepend=0),
    )


def normalize_text(text: bytes) -> bytes:
    """`text` in lower case, with punctuation outside ASCII turned into spaces."""
    if text.isascii():
        return text.lower()
    return _UNICODE_PUNCTUATION.sub(" ", text.decode(errors="replace").lower()).encode()


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit numbers in which every bit depends on every other: the SplitMix64 finaliser."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash all spans together, eight bytes at a time. The few long ones are hashed one by one."""
    eight_bytes_at = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def absorb(state: np.ndarray, at: np.ndarray, left: np.ndarray) -> np.ndarray:
        return splitmix64_mix(
            state ^ (eight_bytes_at[at] & _BYTE_MASKS[np.minimum(left, 8)])
        )

    hashes = absorb(lengths.astype(np.uint64) * GOLDEN_RATIO, starts, lengths)
    longer = np.flatnonzero(lengths > 8)
    for done in range(8, _LONG_TOKEN_BYTES, 8):
        hashes[longer] = absorb(
            hashes[longer], starts[longer] + done, lengths[longer] - done
        )
        longer = longer[lengths[longer] > done + 8]
    for span in longer:
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return hashes
