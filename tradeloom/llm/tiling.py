"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), for one pair of token sequences."""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

_HASH_BASE = 1_000_003
_HASH_MODULUS = 2**61 - 1


class Tile(NamedTuple):
    """A match of `length` consecutive tokens, with its start offsets in the pattern and the text."""

    pattern_start: int
    text_start: int
    length: int


def greedy_string_tiling(
    pattern: Sequence[int], text: Sequence[int], min_match: int
) -> list[Tile]:
    """Repeatedly mark the longest common run of unmarked tokens until none has at least `min_match` tokens.

    Tiles never overlap and may appear in any order. Ties are broken by the lowest pattern offset, then the
    lowest text offset. The search length is halved after each pass, so long matches are marked before the
    many shorter matches they contain are considered.
    """
    pattern, text, tiles = list(pattern), list(text), []
    search_length = max(min(len(pattern), len(text)), min_match)
    while True:
        queue = list(_find_maximal_matches(pattern, text, search_length))
        heapq.heapify(queue)
        while queue:
            priority, pattern_start, text_start = heapq.heappop(queue)
            length = -priority
            unmarked = [
                pattern[pattern_start + i] is not None
                and text[text_start + i] is not None
                for i in range(length)
            ]
            if all(unmarked):
                tiles.append(Tile(pattern_start, text_start, length))
                pattern[pattern_start : pattern_start + length] = text[
                    text_start : text_start + length
                ] = [None] * length
                continue
            for is_unmarked, offsets in groupby(range(length), unmarked.__getitem__):
                if is_unmarked and len(run := list(offsets)) >= search_length:
                    heapq.heappush(
                        queue, (-len(run), pattern_start + run[0], text_start + run[0])
                    )
        if search_length == min_match:
            return tiles
        search_length = max(search_length // 2, min_match)


def _find_maximal_matches(
    pattern: list, text: list, search_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (-length, pattern_start, text_start) for maximal unmarked matches of at least `search_length` tokens."""
    starts_by_hash = defaultdict(list)
    for pattern_start, window_hash in _rolling_hashes(pattern, search_length):
        starts_by_hash[window_hash].append(pattern_start)
    if not starts_by_hash:
        return
    for text_start, window_hash in _rolling_hashes(text, search_length):
        for pattern_start in starts_by_hash.get(window_hash, ()):
            if (
                pattern_start
                and text_start
                and pattern[pattern_start - 1] == text[text_start - 1] is not None
            ):
                continue
            length = 0
            max_length = min(len(pattern) - pattern_start, len(text) - text_start)
            while (
                length < max_length
                and pattern[pattern_start + length]
                == text[text_start + length]
                is not None
            ):
                length += 1
            if length >= search_length:
                yield -length, pattern_start, text_start


def _rolling_hashes(tokens: list, width: int) -> Iterator[tuple[int, int]]:
    """Yield the start offset and Karp-Rabin hash of each `width`-token window with no marked (None) tokens."""
    outgoing_weight = pow(_HASH_BASE, width, _HASH_MODULUS)
    window_hash = 0
    run_length = 0
    for i, token in enumerate(tokens):
        if token is None:
            window_hash, run_length = 0, 0
            continue
        run_length += 1
        window_hash = (
            window_hash * _HASH_BASE
            + token
            - (tokens[i - width] * outgoing_weight if run_length > width else 0)
        ) % _HASH_MODULUS
        if run_length >= width:
            yield i - width + 1, window_hash
