"""Tests for benchmark decontamination, using synthetic benchmark items."""

import random
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import to_multiset, create_df, collect_multiset
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    documents,
    generate_text,
    to_document_rows,
)
from tradeloom.llm import decontamination
from tradeloom.llm.decontamination import (
    ContaminationRule,
    find_candidate_pairs,
    drop_contaminated,
    find_contamination,
)
from tradeloom.llm.tiling import greedy_string_tiling

TEMPLATE = "which of the following statements is true"
BENCHMARK_ITEMS = [
    (n, f"{TEMPLATE} {generate_text(f'item {n}', 17)}") for n in range(25)
]
BENCHMARK_ITEMS += [
    (25, BENCHMARK_ITEMS[3][1]),
    BENCHMARK_ITEMS[4],
    (26, None),
    (27, "too short here"),
    (None, generate_text("no id", 30)),
]


def shuffle_fragments(seed, text, keep_probability):
    """Sample fragments of `text`, shuffle them and join them with a filler word."""
    rng, tokens = random.Random(seed), text.split()
    split_points = sorted(rng.sample(range(len(tokens)), 4))
    fragments = [
        " ".join(tokens[start:end])
        for start, end in zip([0, *split_points], [*split_points, len(tokens)])
        if rng.random() < keep_probability
    ]
    return " filler ".join(rng.sample(fragments, len(fragments)))


DOCS = [
    Doc(
        n,
        f"{generate_text(n, 30)} {shuffle_fragments(n, BENCHMARK_ITEMS[n % 25][1], 0.7)}",
    )
    for n in range(50)
] + EDGE_CASE_DOCS
DOCS += [
    Doc(
        100 + n,
        f"{generate_text(n, n % 3)} “{BENCHMARK_ITEMS[3][1].upper().replace(' ', ', ')}”",
    )
    for n in range(30)
]
DOCS += [
    Doc(200, f"{TEMPLATE} " * 50),
    Doc(
        201,
        f"{generate_text(1, 20_000)} {BENCHMARK_ITEMS[4][1]}\n{BENCHMARK_ITEMS[5][1]}",
    ),
    Doc(201, "clean"),
]
DOCS += [
    Doc(202, "too short here"),
    Doc(203, " ".join(BENCHMARK_ITEMS[6][1].split()[:12])),
    DOCS[-1],
]


def reference_tiles(pattern, text, min_match):
    pattern, text, tiles = list(pattern), list(text), []

    def match_length(pattern_start, text_start):
        pairs = zip(
            pattern[pattern_start:], text[text_start : text_start + len(pattern)]
        )
        return next(
            (
                n
                for n, (a, b) in enumerate([*pairs, (None, None)])
                if a is None or a != b
            )
        )

    while True:
        starts = (
            pair
            for pair in product(range(len(pattern)), range(len(text)))
            if pattern[pair[0]] == text[pair[1]]
        )
        pattern_start, text_start, max_length = max(
            ((*start, match_length(*start)) for start in starts),
            key=lambda tile: tile[2],
            default=(0, 0, 0),
        )
        if max_length < min_match:
            return tiles
        tiles.append((pattern_start, text_start, max_length))
        pattern[pattern_start : pattern_start + max_length] = text[
            text_start : text_start + max_length
        ] = [None] * max_length


def verdict(doc):
    doc_tokens = re.findall(r"\w+", (doc.text or "").lower())
    matches = []
    doc_ngrams = set(zip(*(doc_tokens[shift:] for shift in range(4))))
    for item_id, item_tokens in (
        (item_id, (item_text or "").split()) for item_id, item_text in BENCHMARK_ITEMS
    ):
        tiles = (
            []
            if doc_ngrams.isdisjoint(zip(*(item_tokens[shift:] for shift in range(4))))
            else reference_tiles(item_tokens, doc_tokens, 4)
        )
        if (
            tiles
            and (coverage := sum(tile[2] for tile in tiles) / len(item_tokens)) >= 0.5
        ):
            matches.append((item_id, coverage, len(tiles)))
    best_match = min(
        matches, key=lambda match: (-match[1], match[0]), default=(None, 0.0, 0)
    )
    return doc.doc_id, bool(matches), len(matches), *best_match


@pytest.fixture(scope="module")
def verdicts():
    return list(map(verdict, DOCS))


def create_benchmark_df(spark, items=BENCHMARK_ITEMS):
    rows = [(*item, "own", "own") for item in items]
    return create_df(
        spark, rows, "item_id bigint, text string, item string, seeds string"
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.integers(0, 2), max_size=30),
    st.lists(st.integers(0, 2), max_size=40),
    st.integers(1, 4),
)
def test_running_karp_rabin_matches_reference_tiling(pattern, text, min_match):
    assert greedy_string_tiling(pattern, text, min_match) == reference_tiles(
        pattern, text, min_match
    )


def test_contamination_matches_brute_force_tiling(spark, verdicts):
    assert collect_multiset(
        find_contamination(documents(spark, DOCS), create_benchmark_df(spark))
    ) == to_multiset(verdicts)
    assert 10 < sum(row[1] for row in verdicts[:50]) < 45 and any(
        row[5] > 2 for row in verdicts
    )
    assert (200, False) in {row[:2] for row in verdicts} and (
        203,
        True,
        1,
        6,
        0.5,
        1,
    ) in verdicts


@pytest.mark.usefixtures("as_if_large")
def test_drops_same_rows_when_benchmark_exceeds_filter_and_broadcast_limits(
    spark, verdicts, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_WORDS", 16)
    clean_docs = [doc for doc, row in zip(DOCS, verdicts) if not row[1]]
    assert collect_multiset(
        drop_contaminated(documents(spark, DOCS), create_benchmark_df(spark))
    ) == to_multiset(to_document_rows(clean_docs))


def test_candidate_pairs_require_enough_shared_seeds_to_reach_coverage_threshold(spark):
    items_df = create_df(
        spark, [(1, range(100, 121)), (2, [7] * 21)], "item bigint, seeds array<bigint>"
    )
    seeds_by_excerpt = {
        "stock phrase": [100] * 9,
        "two phrases": [100, 110],
        "half": [100, 104, 108],
        "stutter": [7],
    }
    pairs_df = find_candidate_pairs(
        create_df(
            spark, seeds_by_excerpt.items(), "excerpt string, seeds array<bigint>"
        ),
        items_df,
        ContaminationRule(),
    )
    assert collect_multiset(pairs_df) == to_multiset([("half", 1), ("stutter", 2)])


def test_document_containing_entire_benchmark_matches_every_item(spark):
    items = [
        (n, " ".join(f"q{n}w{position}" for position in range(40))) for n in range(5000)
    ]
    docs = [
        Doc(1, "\n".join(text for _, text in reversed(items))),
        Doc(2, generate_text(2, 100)),
    ]
    contamination_df = find_contamination(
        documents(spark, docs), create_benchmark_df(spark, items)
    )
    assert collect_multiset(contamination_df) == to_multiset(
        [(1, True, 5000, 0, 1.0, 1), (2, False, 0, None, 0.0, 0)]
    )


def test_empty_tables(spark):
    assert collect_multiset(
        find_contamination(
            documents(spark, DOCS[:3]), create_benchmark_df(spark, [])
        ).select("contaminated")
    ) == {(False,): 3}
    assert find_contamination(
        documents(spark, []), create_benchmark_df(spark)
    ).isEmpty()
