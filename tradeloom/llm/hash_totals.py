"""Sum counts by 64-bit hash across many requesters and return to each the totals for its own hashes.

A requester (`asker`) sends each shard its sorted hashes in that shard's range, delta-encoded and compressed, and
receives only the totals, in the same order. This takes about 7 bytes per hash, a fraction of a row-level join.
Each hash is sent to its shard once per requester, regardless of its frequency.

With thousands of shards, each request would hold only a few hashes. Requesters then send to about sqrt(shards)
*relays* instead, which merge the requests of a group of requesters, query the shards and forward the responses.
"""

import io
import math
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.session import get_shuffle_partitions

MAX_DIRECT_SHARDS = 8192
QUESTION = "asker bigint, shard int, gaps binary, counts binary"

_ANSWER = "asker bigint, shard int, totals binary, known bigint"


def aggregate_hash_counts(
    build_requests: Callable[[int], DataFrame], num_shards: int
) -> DataFrame:
    """Return the responses to the `QUESTION` rows that `build_requests` produces for a given number of hash ranges.

    When unpacked in `shard` order, a requester's `totals` align with its sorted hashes. The `known` column sums to
    the number of distinct hashes with a positive total.
    """
    if num_shards <= MAX_DIRECT_SHARDS:
        return _process_requests(build_requests(num_shards), num_shards)

    def build_relay_requests(asked: pa.Table) -> pa.Table:
        hashes, counts, _ = _merged(asked, sort=True)
        return pa.table(
            build_count_requests(asked["relay"][0].as_py(), hashes, counts, num_shards)
        )

    fanout = math.isqrt(num_shards) + 1
    requests = build_requests(fanout).withColumn(
        "relay", F.pmod(F.xxhash64("asker"), F.lit(fanout)) * fanout + F.col("shard")
    )
    responses = _process_requests(
        requests.groupBy("relay").applyInArrow(build_relay_requests, QUESTION),
        num_shards,
    )
    return (
        requests.groupBy("relay")
        .cogroup(responses.groupBy("asker"))
        .applyInArrow(_relay_responses, _ANSWER)
    )


def build_count_requests(
    asker: int, hashes: np.ndarray, counts: np.ndarray, num_shards: int
) -> pa.RecordBatch:
    """Build the `QUESTION` rows for a requester's sorted, distinct, unsigned `hashes` and their local `counts`."""
    shard_ids = (
        (hashes // np.uint64((2**64 - 1) // num_shards))
        .clip(max=num_shards - 1)
        .astype(np.int32)
    )
    boundaries = np.flatnonzero(np.diff(shard_ids)) + 1
    return pa.record_batch(
        {
            "asker": np.full(len(boundaries) + 1, asker, np.int64),
            "shard": shard_ids[np.append(0, boundaries)],
            "gaps": [
                pack(np.diff(chunk, prepend=np.uint64(0)))
                for chunk in np.split(hashes, boundaries)
            ],
            "counts": [pack(chunk) for chunk in np.split(counts, boundaries)],
        }
    )


def unpack_totals(answers: pa.Table) -> np.ndarray:
    """Return one requester's totals in the order of its sorted hashes."""
    return np.concatenate(
        [unpack(packed.as_py()) for packed in answers.sort_by("shard")["totals"]]
    )


def pack(numbers: np.ndarray) -> bytes:
    """Compress non-negative integers one byte plane at a time, so that unused high bits take no space."""
    planes = numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T
    byte_width = (int(numbers.max(initial=1)).bit_length() + 7) // 8
    compressor = zstandard.ZstdCompressor(level=1)
    return bytes([byte_width]) + b"".join(
        compressor.compress(np.ascontiguousarray(plane))
        for plane in planes[:byte_width]
    )


def unpack(packed: bytes) -> np.ndarray:
    """Decompress the output of `pack` into signed 64-bit integers with the original bit patterns."""
    reader = zstandard.ZstdDecompressor().stream_reader(
        io.BytesIO(packed[1:]), read_across_frames=True
    )
    planes = np.frombuffer(reader.read(), np.uint8).reshape(packed[0], -1)
    numbers = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        numbers[:, byte_index] = plane
    return numbers.view("<i8").ravel()


def _process_requests(asked: DataFrame, num_shards: int) -> DataFrame:
    repartitioned = asked.repartitionById(
        min(num_shards, get_shuffle_partitions(asked.sparkSession)), "shard"
    )
    return repartitioned.groupBy("shard").applyInArrow(_aggregate_shard, _ANSWER)


def _aggregate_shard(asked: pa.Table) -> pa.Table:
    _, totals, request_indices = _merged(asked, sort=False)
    return _build_responses(asked, totals, request_indices, np.count_nonzero(totals))


def _relay_responses(asked: pa.Table, answers: pa.Table) -> pa.Table:
    return _build_responses(
        asked,
        unpack_totals(answers),
        _merged(asked, sort=True)[2],
        answers["known"].to_numpy().sum(),
    )


def _merged(
    asked: pa.Table, sort: bool
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Merge requests, returning the distinct hashes, their summed counts and each request's indices into them."""
    request_hashes = [
        np.cumsum(unpack(deltas.as_py())).view(np.uint64) for deltas in asked["gaps"]
    ]
    indices, hashes = pd.factorize(np.concatenate(request_hashes), sort=sort)
    counts = np.bincount(
        indices, np.concatenate([unpack(packed.as_py()) for packed in asked["counts"]])
    )
    return (
        hashes,
        counts.astype(np.int64),
        np.split(indices, np.cumsum([len(chunk) for chunk in request_hashes])[:-1]),
    )


def _build_responses(
    asked: pa.Table, totals: np.ndarray, request_indices: list[np.ndarray], known: int
) -> pa.Table:
    responses = {
        "totals": [pack(totals[indices]) for indices in request_indices],
        "known": [int(known)] + [0] * (len(request_indices) - 1),
    }
    return pa.table({"asker": asked["asker"], "shard": asked["shard"], **responses})
