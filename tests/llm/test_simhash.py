import random
from itertools import combinations

import pytest
import xxhash

from tests.helpers import to_multiset, create_df, collect_multiset
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    documents,
    lower,
    generate_text,
    to_document_rows,
    split_words,
)
from tradeloom.llm.anchors import replicate_to_anchors, find_spanning_edges
from tradeloom.llm.batches import BATCH_BYTES
from tradeloom.llm.simhash import (
    drop_near_duplicates,
    compute_simhash,
    group_near_duplicates,
)

ORIGINAL_WORDS = generate_text("original", 400).split()
DOCS = [Doc(n, " ".join(ORIGINAL_WORDS[: 400 - 3 * n])) for n in range(30)] + [
    Doc(50 + n, generate_text(n, 50)) for n in range(20)
]
DOCS += [
    Doc(100 + n, "THE same\ttext again" if n % 2 else "the same text again")
    for n in range(40)
] + EDGE_CASE_DOCS


def reference_fingerprint(text):
    tokens = split_words(lower(text))
    shingles = [
        " ".join(tokens[start : start + 3])
        for start in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(vertices, edges):
    components = {vertex: frozenset([vertex]) for vertex in vertices}
    for left, right in edges:
        components |= dict.fromkeys(
            components[left] | components[right], components[left] | components[right]
        )
    return components


def find_near_pairs(fingerprints, max_distance):
    return [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if ((left ^ right) % 2**64).bit_count() <= max_distance
    ]


def expected_document_components(docs):
    """Return each document with its fingerprint and the documents in its connected component."""
    fingerprints = [reference_fingerprint(doc.text) for doc in docs]
    components = reference_components(
        fingerprints, find_near_pairs(set(fingerprints), 3)
    )
    return [
        (
            doc,
            fingerprint,
            [d for d, fp in zip(docs, fingerprints) if fp in components[fingerprint]],
        )
        for doc, fingerprint in zip(docs, fingerprints)
    ]


@pytest.mark.parametrize(
    "text",
    [
        "a" + " " * 2 * BATCH_BYTES + "B",
        "a b" + " " * BATCH_BYTES + "c " + "d" * BATCH_BYTES + " e",
    ],
    ids=len,
)
def test_shingles_span_chunk_boundaries(text):
    assert compute_simhash(text.encode()) % 2**64 == reference_fingerprint(text)


def test_fingerprints_and_components_match_reference(spark):
    assert collect_multiset(
        group_near_duplicates(documents(spark, DOCS))
    ) == to_multiset(
        (
            doc.doc_id,
            f"{fingerprint:016x}",
            min({member.doc_id for member in component} - {None}, default=None),
            len(component),
        )
        for doc, fingerprint, component in expected_document_components(DOCS)
    )


@pytest.mark.usefixtures("as_if_large")
def test_keeps_exactly_one_row_per_component(spark):
    representatives = {
        min(component, key=lambda doc: (doc.doc_id is None, doc.doc_id or 0))
        for _, _, component in expected_document_components(DOCS)
    }
    assert collect_multiset(
        drop_near_duplicates(documents(spark, DOCS))
    ) == to_multiset(to_document_rows(representatives))


@pytest.mark.parametrize(
    ("distance", "tile_side"), [(1, 1024), (3, 1024), (3, 4), (4, 1024)]
)
def test_spanning_edges_produce_reference_components(spark, distance, tile_side):
    rng, fingerprints = random.Random(distance), set()

    def flip_bits(value, num_bits, positions=range(64)):
        return value ^ sum(
            1 << position for position in rng.sample(positions, num_bits)
        )

    for center in (rng.getrandbits(64) for _ in range(250)):
        fingerprints |= {
            center,
            flip_bits(center, rng.choice([distance, distance + 1])),
        }
    fingerprints |= {flip_bits(0, 5, range(40, 64)) for _ in range(60)}
    fingerprints = [value - 2**64 * (value >> 63) for value in fingerprints]
    edges = find_spanning_edges(
        create_df(spark, [[value] for value in fingerprints], "fingerprint bigint"),
        distance,
        tile_side,
    )
    assert reference_components(fingerprints, edges.collect()) == reference_components(
        fingerprints, find_near_pairs(fingerprints, distance)
    )


def test_mixed_tile_sizes_in_one_batch_preserve_connectivity(spark):
    rng = random.Random(0)
    same_low_half = [rng.getrandbits(31) << 32 for _ in range(150)]
    centers = same_low_half + [rng.getrandbits(63) for _ in range(150)]
    fingerprints = centers + [center ^ 0b111 << 40 for center in centers]
    edges = find_spanning_edges(
        create_df(spark, [[value] for value in fingerprints], "fingerprint bigint"), 3
    )
    assert reference_components(fingerprints, edges.collect()) == reference_components(
        fingerprints, find_near_pairs(fingerprints, 3)
    )


def test_each_half_has_one_home_anchor_and_replicates_to_all_anchors_within_two_bits(
    spark,
):
    replicas = replicate_to_anchors(
        spark.range(200).selectExpr("xxhash64(id) AS fingerprint"), 3
    )
    halves = replicas.selectExpr(
        "fingerprint",
        "shiftright(anchor, 31) AS half",
        "int(home) AS home",
        "1 AS visit",
    )
    assert set(
        collect_multiset(
            halves.groupBy("fingerprint", "half")
            .sum("home", "visit")
            .drop("fingerprint", "half")
        )
    ) == {
        (1, 1),
        (1, 16),
    }


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(documents(spark, [])).isEmpty()
