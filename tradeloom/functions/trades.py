"""Column expressions for grouping trades by endpoint, tariff code and date."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNDATED = "undated"


def explode_endpoints(output_col: str) -> Column:
    """Unpivot each edge's endpoints into `output_col`, with `sells` true for origin and false for destination."""
    return F.expr(
        f"stack(2, origin, true, destination, false) AS ({output_col}, sells)"
    )


def product_chapter() -> Column:
    """Return the tariff chapter: the first two characters of the product category."""
    return F.substring("product_category", 1, 2).alias("chapter")


def product_heading() -> Column:
    """Return the tariff heading: the first four characters of the product category."""
    return F.substring("product_category", 1, 4).alias("heading")


def slice_name() -> Column:
    """Return the trade's calendar year as a string, or 'undated' if the date is null."""
    return F.coalesce(F.year("transaction_date").cast("string"), F.lit(UNDATED)).alias(
        "slice_name"
    )
