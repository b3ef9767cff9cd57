import csv
import io
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from tests.helpers import create_df
from tradeloom.functions.digests import content_digest
from tradeloom.functions.prices import price_text, unit_price


def evaluate(spark, column_fn, texts):
    df = create_df(spark, [[text] for text in texts], "text string")
    return dict(df.select("text", column_fn(F.col("text"))).collect())


def test_unit_price_rounds_exact_double_value_to_nearest_cent(spark):
    rng = random.Random(1)
    half_cent_cases = [
        (Decimal(total), quantity)
        for total in range(-999, 4000)
        for quantity in (8, 40, 200, -1000)
    ]
    random_cases = [
        (
            Decimal(rng.randrange(10 ** rng.randint(1, 17))) / 100,
            rng.randint(1, 10 ** rng.randint(0, 18)),
        )
        for _ in range(20_000)
    ]
    trades = create_df(
        spark, half_cent_cases + random_cases, "price decimal(18,2), quantity bigint"
    )
    for total, quantity, price in trades.select("*", unit_price()).collect():
        assert price == Decimal(f"{float(total) / quantity:.2f}"), (total, quantity)


def test_unit_price_is_null_for_zero_quantity_null_input_or_overflow(spark):
    trades = create_df(
        spark,
        [(1, 0), (None, 1), (1, None), (10**16, 1), (2**63 - 1, -1)],
        "price bigint, quantity bigint",
    )
    assert trades.filter(unit_price().isNotNull()).isEmpty()


def test_price_text_strips_trailing_zero_but_keeps_one_decimal_place(spark):
    expected = {
        "1.25": "1.25",
        "2.50": "2.5",
        "100": "100.0",
        "0.05": "0.05",
        "12345678901.10": "12345678901.1",
    }
    assert evaluate(spark, price_text, expected) == expected


def test_content_digest_distinguishes_nulls_empty_strings_and_column_positions(spark):
    rows = [
        (None, "a"),
        ("a", None),
        ("", "a"),
        ("a", ""),
        ("null", "a"),
        (None, None),
        ("", ""),
    ]
    assert create_df(spark, rows * 2, "x string, y string").select(
        content_digest("x", "y")
    ).distinct().count() == len(rows)
