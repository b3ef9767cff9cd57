"""Deterministic seeded sampling. Samples depend only on row values, never on row order or partitioning."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.digests import seeded_md5, seeded_hash_int
from tradeloom.operators.edges import (
    filter_complete_edges,
    deduplicate_trades,
    drop_nulls,
)
from tradeloom.operators.skew import aggregate_groups, repeat_rows
from tradeloom.operators.windows import top_per_group
from tradeloom.schemas import EDGE_COLUMNS, ROUTE_COLUMNS

DEFAULT_FRACTION = 0.001
DEFAULT_SEED = 9

_BUCKETS = 1_000_000
_KEY_DIGITS = 12


def sample_edges(
    edges: DataFrame, fraction: float = DEFAULT_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample each complete edge with probability `fraction`, rounded to the nearest millionth.

    Edges have no id, so duplicate rows are numbered and sampled independently.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"The fraction must lie from 0 to 1, not at {fraction}.")
    valid_edges = filter_complete_edges(edges).filter(
        "origin != '' AND destination != ''"
    )
    numbered = repeat_rows(
        aggregate_groups(valid_edges, EDGE_COLUMNS, F.count("*").alias("copies"))
    )
    row_key = F.concat_ws(
        ":",
        F.concat_ws(",", *(F.col(name).cast("string") for name in EDGE_COLUMNS)),
        "copy_no",
    )
    return numbered.filter(
        seeded_hash_int(seed, row_key, 8) % _BUCKETS < round(fraction * _BUCKETS)
    ).drop("copy_no")


def sample_to_size(
    df: DataFrame, key: str, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample about `size` rows regardless of input size. Rows that share a `key` are kept or dropped together."""
    hash_threshold = math.ceil(
        min(Fraction(size, max(df.count(), 1)), 1) * 16**_KEY_DIGITS
    )
    return df.filter(seeded_hash_int(seed, F.col(key), _KEY_DIGITS) < hash_threshold)


def sample_per_route(
    trades: DataFrame, per_route: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample up to `per_route` distinct trades from each route, with a `weight` that sums to the route's trade count."""
    deduplicated = deduplicate_trades(
        drop_nulls(trades, *ROUTE_COLUMNS), *ROUTE_COLUMNS
    )
    sampled = top_per_group(
        deduplicated,
        ROUTE_COLUMNS,
        [seeded_md5(seed, F.col("id")), "id"],
        per_route,
        "place",
    )
    weights = deduplicated.groupBy(*ROUTE_COLUMNS).agg(
        F.expr(f"count(*) / least(count(*), {per_route}) AS weight")
    )
    return sampled.join(weights, list(ROUTE_COLUMNS)).select(
        "id", *ROUTE_COLUMNS, "weight"
    )
