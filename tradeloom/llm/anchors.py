"""Hamming-distance similarity join of 64-bit fingerprints using anchor points (Afrati et al., 2014).

The anchors are the 2^26 codewords of the Hamming code of length 31. It is a perfect covering code of radius 1:
every 31-bit word has exactly one *home* anchor within one bit. A word is replicated to every anchor within that
radius plus the threshold, so it reaches the home anchor of every word within the threshold.

A single code over all 64 bits would need about ten thousand copies of each fingerprint at distance 3. However,
two fingerprints within distance d are within d // 2 on one of their halves, so each half is covered separately
with that threshold. This takes 32 copies at distance 3 and has no false negatives.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain, combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.operators.lineage import checkpoint
from tradeloom.operators.windows import with_group_totals
from tradeloom.session import get_shuffle_partitions

CODE_BITS = 31
COVERING_RADIUS = 1
MAX_DISTANCE = 7
TILE_SIZE = 1024

_LINKS_PER_CONTRACTION = 1_000_000
_SMALL_TILE_CELLS = 256


def replicate_to_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return one row per `fingerprint` and target `anchor`, with a `home` flag marking its home anchors.

    An anchor is a codeword with the index of the half stored above its bits. The codewords near a word are
    found by XORing it with the low-weight error patterns that have the word's syndrome.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"The distance must lie between 0 and {MAX_DISTANCE} bits.")
    positions = range(1, CODE_BITS + 1)
    patterns: list[list[int]] = [[] for _ in range(CODE_BITS + 1)]
    for weight in range(COVERING_RADIUS + max_distance // 2 + 1):
        for flipped in combinations(positions, weight):
            patterns[reduce(xor, flipped, 0)].append(
                sum(1 << pos - 1 for pos in flipped)
            )
    patterns_sql = ", ".join(f"array({', '.join(map(str, row))})" for row in patterns)
    parity_masks = [
        sum(1 << pos - 1 for pos in positions if pos >> bit & 1)
        for bit in range(CODE_BITS.bit_length())
    ]
    syndrome = " + ".join(
        f"(bit_count(word & {mask}) & 1) * {2**bit}"
        for bit, mask in enumerate(parity_masks)
    )

    halves = f"array(fingerprint & {2**CODE_BITS - 1}, shiftrightunsigned(fingerprint, {64 - CODE_BITS}))"
    return (
        fingerprints.selectExpr("fingerprint", f"posexplode({halves}) AS (half, word)")
        .selectExpr("*", f"explode(array({patterns_sql})[{syndrome}]) AS pattern")
        .selectExpr(
            f"half * {2**CODE_BITS}L + (word ^ pattern) AS anchor",
            "fingerprint",
            f"bit_count(pattern) <= {COVERING_RADIUS} AS home",
        )
    )


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges spanning the connected components formed by distinct `fingerprint`s within `max_distance`.

    At each anchor, the fingerprints whose home it is (`hosts`) are compared with all fingerprints replicated to
    it (`guests`). A skewed anchor is split across tasks into tiles of about `tile_size` by `tile_size`. Each task
    returns a spanning forest of its matches rather than every matching pair.
    """
    repartitioned = checkpoint(
        fingerprints.repartition(
            get_shuffle_partitions(fingerprints.sparkSession), "fingerprint"
        )
    )
    replicated = with_group_totals(
        replicate_to_anchors(repartitioned, max_distance),
        ["anchor"],
        guests=F.count("*"),
        hosts=F.count_if("home"),
    )
    with_tile_counts = replicated.filter("hosts > 0 AND guests > 1").selectExpr(
        "*",
        f"ceil(hosts / {tile_size}) AS tile_rows",
        f"ceil(guests / {tile_size}) AS tile_columns",
    )
    guest_tiles = "transform(sequence(0, tile_rows - 1), r -> r * tile_columns + pmod(hash(fingerprint), tile_columns))"
    host_tiles = "transform(sequence(0, tile_columns - 1), c -> pmod(hash(fingerprint), tile_rows) * tile_columns + c)"
    tile_assignments = with_tile_counts.selectExpr(
        "*", "explode(if(home, array(false, true), array(false))) AS hosting"
    ).selectExpr(
        "anchor",
        "fingerprint",
        "hosting",
        f"explode(if(hosting, {host_tiles}, {guest_tiles})) AS tile",
    )
    tiles = (
        tile_assignments.repartition("anchor", "tile")
        .groupBy("anchor", "tile")
        .agg(
            F.expr("collect_list(fingerprint) FILTER (WHERE hosting) AS hosts"),
            F.expr("collect_list(fingerprint) FILTER (WHERE NOT hosting) AS guests"),
        )
    )
    return tiles.select("hosts", "guests").mapInArrow(
        partial(_compare_tiles, max_distance), "member bigint, root bigint"
    )


def _compare_tiles(
    max_distance: int, tiles: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    edge_buffer, num_buffered = [], 0
    for hosts, guests in chain.from_iterable(map(_iter_comparison_arrays, tiles)):
        distances = np.bitwise_count((hosts ^ guests).view(np.uint64))
        matches = np.flatnonzero(distances <= max_distance)
        matches = matches[distances.flat[matches] > 0]
        if len(matches):
            edge_buffer.append(
                np.stack(
                    [side.flat[matches] for side in np.broadcast_arrays(hosts, guests)]
                )
            )
            num_buffered += len(matches)
        if num_buffered >= _LINKS_PER_CONTRACTION:
            yield _spanning_forest(np.hstack(edge_buffer))
            edge_buffer, num_buffered = [], 0
    if edge_buffer:
        yield _spanning_forest(np.hstack(edge_buffer))


def _iter_comparison_arrays(
    tiles: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (hosts, guests) arrays that broadcast to each tile's cross product.

    All small tiles are yielded together, followed by each large tile. Below a billion fingerprints most anchors
    have few guests, so the overhead of one call per tile would outweigh the comparisons.
    """
    hosts, guests = (tiles[side].flatten().to_numpy() for side in ("hosts", "guests"))
    heights, widths = (
        tiles[side].value_lengths().to_numpy().astype(np.int64)
        for side in ("hosts", "guests")
    )
    host_offsets = np.cumsum(heights) - heights
    guest_offsets = np.cumsum(widths) - widths
    is_small = heights * widths <= _SMALL_TILE_CELLS

    pairs_per_host = np.repeat(widths * is_small, heights)
    shifts = np.repeat(guest_offsets, heights) - (
        np.cumsum(pairs_per_host) - pairs_per_host
    )
    yield np.repeat(hosts, pairs_per_host), guests[
        np.arange(pairs_per_host.sum()) + np.repeat(shifts, pairs_per_host)
    ]
    for tile in np.flatnonzero(~is_small):
        yield hosts[host_offsets[tile] :][: heights[tile], None], guests[
            guest_offsets[tile] :
        ][: widths[tile]]


def _spanning_forest(pairs: np.ndarray) -> pa.RecordBatch:
    """Link each vertex in the 2 x N edge array `pairs` to the smallest vertex of its connected component."""
    vertices, edges = np.unique(pairs, return_inverse=True)
    parents = np.arange(len(vertices))
    while edges.size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        edges = parents[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_non_root = parents != np.arange(len(vertices))
    return pa.record_batch(
        {"member": vertices[is_non_root], "root": vertices[parents[is_non_root]]}
    )
