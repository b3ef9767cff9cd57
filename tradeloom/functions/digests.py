"""Hashes of row values. They depend on nothing else, so a retried task draws the same numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def seeded_md5(seed: int, text: Column) -> Column:
    """The lower-case hex MD5 of '<seed>:<text>', which any other tool can reproduce."""
    return F.md5(F.concat(F.lit(f"{seed}:"), text))


def seeded_hash_int(seed: int, text: Column, hex_digits: int) -> Column:
    """The first `hex_digits` digits of `seeded_md5` as a number."""
    return F.conv(F.substring(seeded_md5(seed, text), 1, hex_digits), 16, 10).cast(
        "bigint"
    )


def hash_to_bucket(bound: int, seed: int, *values: Column | str) -> Column:
    """A whole number from 0 to `bound` - 1, uniform over different `values`."""
    return F.pmod(F.xxhash64(F.lit(seed), *values), F.lit(bound))


def hash_to_fraction(seed: int, *values: Column | str) -> Column:
    """A number above 0 and up to 1, uniform over different `values`."""
    return (hash_to_bucket(2**52, seed, *values) + 1) / 2**52


def content_digest(*columns: str) -> Column:
    """SHA-256 of the columns, so that rows with long texts are compared by shuffling 32 bytes.

    Null equals null and differs from every value, empty text included.
    """
    return F.unhex(F.sha2(F.to_json(F.struct(*columns), _TIMESTAMP_OPTIONS), 256))
