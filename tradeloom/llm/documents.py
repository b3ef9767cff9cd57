"""Column expressions and joins shared by the text operators. All of them run entirely in the JVM."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.operators.skew import (
    find_hot_keys,
    lookup_join,
    save_and_check_broadcast,
)

WHITESPACE = " \t\n\v\f\r"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the row belongs to `fold`, based on the CRC-32 of `doc_id` as a string. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row no matter how often lambdas in `func` reference it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def document_key() -> Column:
    """Return the `key` for joining results back to documents. Rows share a key only if both id and text match."""
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash")).alias(
        "key"
    )


def join_document_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join each document, wrapped in a `doc` struct, to `results`, which must have at most one row per `key`.

    The struct prevents name collisions between the caller's columns and the result columns. If the measured
    size of `results` is small enough, it is broadcast to avoid shuffling the texts.
    """
    keyed_docs = docs.select(F.struct("*").alias("doc"), document_key())
    results, can_broadcast = save_and_check_broadcast(results)
    if can_broadcast:
        return keyed_docs.join(F.broadcast(results), "key", "left")
    # A key can only be hot if its id is, so checking ids first almost always avoids scanning the texts.
    return lookup_join(
        keyed_docs,
        results,
        ["key"],
        "left",
        find_hot_keys(docs, ["doc_id"]) and find_hot_keys(keyed_docs, ["key"]),
    )
