"""Round-trip detection: sales followed within minutes by a higher-priced sale in the opposite direction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.operators.skew import JoinTable
from tradeloom.schemas import ROUTE_COLUMNS


def find_round_trips_within(sales: DataFrame, within_seconds: int) -> DataFrame:
    """Pair sales with higher-priced return legs up to `within_seconds` later, where at least one leg has just `arrived`.

    `sales` are edges with `message_id`, `sent_at` and `arrived`. The join key is route and time bucket, so a
    hot route is spread across buckets and only sales that are close in time are compared.
    """
    max_delay_micros = within_seconds * 1_000_000

    def time_bucket_sql(micros: str) -> str:
        return f"({micros}) div {2 * max_delay_micros + 1}"

    def is_round_trip_sql(out_leg: str, return_leg: str) -> str:
        return f"{return_leg}.price > {out_leg}.price AND {return_leg}.sent - {out_leg}.sent BETWEEN 0 AND {max_delay_micros}"

    valid_sales = sales.filter("price > 0 AND origin != destination").withColumn(
        "sent", F.unix_micros("sent_at")
    )
    sale_struct = "struct(message_id, origin, price, sent)"
    known_sales = valid_sales.selectExpr(
        *ROUTE_COLUMNS,
        f"{time_bucket_sql('sent')} AS slot",
        f"{sale_struct} AS known",
        "arrived",
    )
    new_sales = valid_sales.filter("arrived").selectExpr(
        "destination AS origin",
        "origin AS destination",
        f"explode(sequence({time_bucket_sql(f'sent - {max_delay_micros}')}, {time_bucket_sql(f'sent + {max_delay_micros}')})) AS slot",
        f"{sale_struct} AS new",
    )
    # Two new sales match twice in the join. Keep only the match where `new` is the return leg.
    is_pair = F.expr(
        f"({is_round_trip_sql('known', 'new')}) OR (NOT arrived AND {is_round_trip_sql('new', 'known')})"
    )
    pairs = JoinTable(new_sales, [*ROUTE_COLUMNS, "slot"]).join_skewed(
        known_sales, is_pair
    )
    legs = pairs.selectExpr(
        "if(known.price < new.price, array(known, new), array(new, known)) AS legs"
    )
    return legs.selectExpr(
        "legs[0].message_id AS out_id",
        "legs[1].message_id AS back_id",
        "legs[0].origin AS root",
        "legs[1].origin AS partner",
        "legs[0].price AS out_price",
        "legs[1].price AS back_price",
    )
