from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from tests.helpers import to_multiset, collect_multiset
from tests.llm.corpus import EDGE_CASE_DOCS, Doc, documents, split_words
from tradeloom.llm.mixing import allocate_capped_targets, permuted, plan_mix

WEIGHTS = {"big": 1, "mid": 2, "tiny": 3, None: 1}
# Each word encodes its document ID and position, so the output shows exactly which words were sampled.
DOCS = [
    Doc(
        n,
        "\n ".join(f"{n}.{position}" for position in range(1 + n * 7 % 90)),
        source=source,
    )
    for n, source in enumerate(
        ["big"] * 150 + ["mid"] * 50 + [None] * 30 + ["tiny"] * 3 + ["unwanted"] * 5
    )
]


def build_mix_plan(docs, **options):
    return plan_mix(docs, WEIGHTS, block_words=8, shard_blocks=16, **options)


@pytest.fixture(scope="module")
def mixed(spark):
    docs = documents(spark, DOCS)
    mix = build_mix_plan(docs)
    return mix.usage().collect(), mix.blocks(docs).collect()


def test_caps_targets_and_redistributes_excess_by_weight():
    assert allocate_capped_targets(Fraction(100), [1, 2, 3, 4], [300, 300, 33, 10]) == [
        19,
        38,
        33,
        10,
    ]
    assert allocate_capped_targets(Fraction(100), [1, 0, 1], [30, 300, 0]) == [30, 0, 0]
    with pytest.raises(ValueError, match="weight"):
        allocate_capped_targets(Fraction(1), [-1], [1])


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_index_permutation_is_bijective_and_key_dependent(size):
    first, second = (
        permuted(np.arange(size), np.full(size, size), np.full(size, key, np.uint64))
        for key in (1, 2)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 16 or (first != second).mean() > 0.7


def test_sampled_word_count_matches_target_per_source(mixed):
    usage, _ = mixed
    total_words, tiny_source_words = (
        sum(
            len(split_words(doc.text))
            for doc in DOCS
            if source_filter in ("", doc.source)
        )
        for source_filter in ("", "tiny")
    )
    words_per_weight = (total_words - 3 * tiny_source_words) / 4
    targets = {
        "big": words_per_weight,
        "mid": 2 * words_per_weight,
        None: words_per_weight,
        "tiny": 3 * tiny_source_words,
        "unwanted": 0,
    }
    assert {row.source: row.target for row in usage} == targets
    for source, target in targets.items():
        assert sum(row.taken for row in usage if row.source == source) == round(target)


def test_block_contents_match_reported_usage(mixed):
    usage, blocks = mixed
    word_counts = Counter(
        word for block in blocks for text in block.texts for word in text.split()
    )
    assert max(word_counts.values()) == 3
    assert Counter(
        int(word.split(".")[0]) for word in word_counts.elements()
    ) == +Counter({r.doc_id: r.taken for r in usage})
    for block in blocks:
        assert sum(len(text.split()) for text in block.texts) == block.n_words
        for doc_id, text in zip(block.doc_ids, block.texts):
            assert text in DOCS[doc_id].text and DOCS[doc_id].source == block.source
    assert (
        max(Counter(block.source for block in blocks if block.n_words != 8).values())
        <= 3
    )


def test_shards_are_full_and_source_counts_have_multinomial_variance(mixed):
    _, blocks = mixed
    shard_sizes = Counter(block.shard for block in blocks)
    assert {(block.shard, block.slot) for block in blocks} == {
        (n, slot) for n in shard_sizes for slot in range(shard_sizes[n])
    }
    assert (
        sorted(shard_sizes) == list(range(len(shard_sizes)))
        and len(shard_sizes) > 64
        and set(shard_sizes.values()) <= {15, 16, 17}
    )
    counts = np.bincount(
        [block.shard for block in blocks if block.source == "mid"],
        minlength=len(shard_sizes),
    )
    assert counts.var() == pytest.approx(16 * 0.5 * 0.5, rel=0.5)


@pytest.mark.usefixtures("as_if_large")
def test_mix_depends_on_seed_but_not_partitioning(spark, mixed):
    docs = documents(spark, DOCS[::-1], partitions=7)
    assert collect_multiset(build_mix_plan(docs).blocks(docs)) == to_multiset(mixed[1])
    assert collect_multiset(build_mix_plan(docs, seed=1).usage()) != to_multiset(
        mixed[0]
    )


def test_edge_case_rows_are_fully_sampled_when_all_sources_are_exhausted(spark):
    docs = documents(spark, EDGE_CASE_DOCS)
    mix = plan_mix(
        docs, lambda sources: [1] * len(sources), total_share=5, max_epochs=2
    )
    sizes = [(doc.doc_id, len(split_words(doc.text))) for doc in EDGE_CASE_DOCS]
    assert collect_multiset(
        mix.usage().select("doc_id", "size", "taken")
    ) == to_multiset((*row, 2 * row[1]) for row in sizes)
    word_counts = Counter(
        word
        for block in mix.blocks(docs).collect()
        for text in block.texts
        for word in split_words(text)
    )
    assert word_counts == Counter(
        word for doc in EDGE_CASE_DOCS * 2 for word in split_words(doc.text)
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_DOCS[:3]])
def test_corpus_without_words_produces_no_blocks(spark, rows):
    mix = build_mix_plan(documents(spark, rows))
    assert mix.blocks(documents(spark, rows)).isEmpty()
    assert [row.taken for row in mix.usage().collect()] == [0] * len(rows)
