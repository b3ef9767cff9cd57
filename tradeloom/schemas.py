"""Schemas shared by readers, writers and operators.

On a transaction, `price` is the total paid. On an edge, `price` is per unit.
"""

PRICE_TYPE = "decimal(18,2)"
# The largest totals round up to 10^16 in double precision, so their unit price can need one more digit.
WIDE_PRICE_TYPE = "decimal(19,2)"

ROUTE_COLUMNS = ("origin", "destination")

EDGE_COLUMNS = (*ROUTE_COLUMNS, "price", "quantity")
EDGE_SCHEMA = f"origin string, destination string, price {PRICE_TYPE}, quantity bigint"
LOADED_EDGE_SCHEMA = f"edge_id bigint, {EDGE_SCHEMA}, load_no int"

TRANSACTION_COLUMNS = (
    "tid",
    *ROUTE_COLUMNS,
    "description",
    "price",
    "quantity",
    "transaction_date",
)
TRANSACTION_SCHEMA = (
    "tid string, origin string, destination string, description string, "
    f"price {PRICE_TYPE}, quantity bigint, transaction_date date"
)

TRADE_PROPERTIES = (
    *ROUTE_COLUMNS,
    "description",
    "price",
    "quantity",
    "unit",
    "transaction_date",
)
TRADE_EDGE_COLUMNS = ("id", *TRADE_PROPERTIES)
TRADE_EDGE_SCHEMA = (
    "id string, origin string, destination string, description string, "
    f"price {PRICE_TYPE}, quantity bigint, unit string, transaction_date date"
)

FEED_SCHEMA = (
    "message_id bigint, tid string, origin string, destination string, description string, "
    "price bigint, quantity bigint, transaction_date string, sent_at timestamp"
)

LINE_SCHEMA = "file_name string, line_no bigint, line string"
