"""Synthetic transactions for load tests."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions.digests import hash_to_bucket, seeded_md5

FIRST_DATE = date(1970, 1, 1)
MAX_RANDOM_VALUE = 9999

_ROWS_PER_TASK = 2_000_000


def generate_transactions(
    spark: SparkSession,
    num_rows: int,
    *,
    countries: Iterable[str],
    seed: int,
    end_date: date,
) -> DataFrame:
    """Generate transactions between distinct `countries`, with uniformly distributed prices, quantities and dates.

    Values are derived from a hash of the seed and row number, so the output is deterministic regardless of
    partitioning. The id is formatted as a UUID and ends in the row number, which guarantees uniqueness.
    """
    country_codes = sorted(set(countries))
    if len(country_codes) < 2:
        raise ValueError("A transaction needs two different countries.")
    if end_date < FIRST_DATE:
        raise ValueError(f"The end date must not lie before {FIRST_DATE}.")

    def random_int(field: str, upper_bound: int) -> Column:
        return hash_to_bucket(upper_bound, seed, F.lit(field), "id")

    digest = seeded_md5(seed, F.col("id").cast("string"))
    uuid_groups = (
        F.substring(digest, start, length)
        for start, length in ((1, 8), (9, 4), (13, 3), (16, 3))
    )
    origin_index = random_int("origin", len(country_codes))
    destination_index = (
        origin_index + 1 + random_int("destination", len(country_codes) - 1)
    ) % len(country_codes)
    day_offset = random_int("date", (end_date - FIRST_DATE).days + 1)
    country_array = F.lit(country_codes)
    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_rows // _ROWS_PER_TASK
    )
    return spark.range(0, num_rows, numPartitions=num_partitions).select(
        F.format_string("%s-%s-4%s-8%s-%012x", *uuid_groups, "id").alias("tid"),
        F.get(country_array, origin_index.cast("int")).alias("origin"),
        F.get(country_array, destination_index.cast("int")).alias("destination"),
        F.lit("").alias("description"),
        random_int("price", MAX_RANDOM_VALUE + 1).alias("price"),
        random_int("quantity", MAX_RANDOM_VALUE + 1).alias("quantity"),
        F.date_add(F.lit(FIRST_DATE), day_offset.cast("int")).alias("transaction_date"),
    )
