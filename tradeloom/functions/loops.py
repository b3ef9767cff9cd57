"""Column expressions over the `root` column and `steps` array of a path or loop table."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradeloom.functions.prices import price_text
from tradeloom.schemas import PRICE_TYPE


def first_edge_field(field: str) -> Column:
    """Return `field` from the first edge of the path."""
    return F.element_at("steps", 1)[field]


def last_edge_field(field: str) -> Column:
    """Return `field` from the last edge of the path."""
    return F.element_at("steps", -1)[field]


def concat_edge_field(field: str) -> Column:
    """Concatenate `field` from every edge in path order, separated by commas."""
    return F.array_join(F.col("steps")[field].cast("array<string>"), ",")


def edge_ids() -> Column:
    """Return the path identifier: its comma-separated edge ids in path order."""
    return concat_edge_field("edge_id").alias("edge_ids")


def price_spread() -> Column:
    """Return the last edge's price minus the first edge's price."""
    return (
        (last_edge_field("price") - first_edge_field("price"))
        .cast(PRICE_TYPE)
        .alias("spread")
    )


def format_loop() -> Column:
    """Format the loop as 'B (1.25, 10) -> C (2.0, 4) -> B': each edge's origin, price and quantity, then the root."""

    def format_step(step: Column) -> Column:
        return F.format_string(
            "%s (%s, %s) -> ",
            step["origin"],
            price_text(step["price"]),
            step["quantity"],
        )

    return F.concat(F.array_join(F.transform("steps", format_step), ""), "root").alias(
        "line"
    )


def canonical_circuit() -> Column:
    """Return the loop's origins as an array in path order, rotated to start with the smallest."""
    origins = F.col("steps.origin")
    start = F.array_position(origins, F.array_min(origins)).cast("int")
    return F.slice(F.concat(origins, origins), start, F.size(origins))
