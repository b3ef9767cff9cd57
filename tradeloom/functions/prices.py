"""Price arithmetic that is exact to the cent."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradeloom.schemas import PRICE_TYPE, WIDE_PRICE_TYPE


def unit_value(total_col: str = "price", quantity_col: str = "quantity") -> Column:
    """Return the unrounded unit price as a double, or null if the quantity is zero."""
    return F.try_divide(
        F.col(total_col).cast("double"), F.col(quantity_col).cast("double")
    )


def unit_price(
    total_col: str = "price",
    quantity_col: str = "quantity",
    price_type: str = PRICE_TYPE,
) -> Column:
    """Return the unit price rounded to the cent: 107/40 gives 2.67, 1/40 gives 0.03 and 1/8 gives 0.12."""
    return round_to_cent(unit_value(total_col, quantity_col), price_type)


def round_to_cent(value: Column, price_type: str = PRICE_TYPE) -> Column:
    """Round the exact binary value of a double to the nearest cent, ties to even. Return null on overflow.

    Spark's built-in rounding uses a double's shortest decimal representation, so it treats 2.675 as a
    tie even though the binary value is slightly lower. A one-cent difference can change which loops
    exist. This function splits the fraction into high and low parts, each with few enough bits to be
    multiplied by 100 exactly, to determine whether the value is above or below the half cent.
    """
    nearest_int = F.rint(value)
    fraction = value - nearest_int
    high_part = fraction.cast("float").cast("double")
    half_cent = F.floor(fraction * 100) + 0.5
    direction = F.signum((high_part * 100 - half_cent) + (fraction - high_part) * 100)
    cents = F.rint(half_cent + direction * 0.25).cast("bigint")
    return (nearest_int.try_cast("bigint") + from_cents(cents)).try_cast(price_type)


def to_cents(price: Column) -> Column:
    """Convert a price to integer cents."""
    return (price * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a decimal price."""
    return (cents * F.expr("0.01BD")).cast(PRICE_TYPE)


def to_amount(value: Column) -> Column:
    """Cast a sum or product of prices to the maximum-precision decimal type."""
    return value.cast("decimal(38,2)")


def price_text(price: Column) -> Column:
    """Format a price for reports, dropping the second decimal digit if it is zero: 1.25, 2.5, 3.0."""
    return F.regexp_replace(price.cast(WIDE_PRICE_TYPE).cast("string"), "0$", "")
