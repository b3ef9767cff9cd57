"""DuckDB SQL fragments shared by the SQL equivalents of several queries."""

UNIT_PRICE = "TRY_CAST(printf('%.2f', price::DOUBLE / quantity) AS DECIMAL(18,2))"
WIDE_UNIT_PRICE = "printf('%.2f', price::DOUBLE / nullif(quantity, 0))::DECIMAL(19,2)"

IS_PRICEABLE = "origin IS NOT NULL AND destination IS NOT NULL AND price IS NOT NULL AND quantity <> 0"

PRICED_TRADES = (
    f"(SELECT *, {UNIT_PRICE} AS unit_price FROM trades WHERE {IS_PRICEABLE})"
)

IS_COMPLETE = "origin IS NOT NULL AND destination IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL"

SLICE_NAME = "coalesce(year(transaction_date)::VARCHAR, 'undated') AS slice_name"

_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^,"][^,]*|'

CSV_FIELDS = f"""
    CASE WHEN regexp_full_match(line || ',', '(?:(?:{_CSV_FIELD_PATTERN}),)*') THEN [
        if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(line || ',', '({_CSV_FIELD_PATTERN}),', 1)
    ] END"""


def parse_price_sql(expr: str) -> str:
    """Return SQL that parses `expr` as a price, yielding null if it is invalid."""
    return rf"if(regexp_full_match({expr}, '-?[0-9]+(\.[0-9][0-9]?)?'), TRY_CAST({expr} AS DECIMAL(18,2)), NULL)"


def parse_integer_sql(expr: str) -> str:
    """Return SQL that parses `expr` as an integer, yielding null if it is invalid."""
    return (
        f"if(regexp_full_match({expr}, '-?[0-9]+'), TRY_CAST({expr} AS BIGINT), NULL)"
    )


def parse_iso_date_sql(expr: str) -> str:
    """Return SQL that parses `expr` as a yyyy-MM-dd date, yielding null if it is invalid."""
    return f"if(TRY_CAST({expr} AS DATE)::VARCHAR = {expr} AND length({expr}) = 10, TRY_CAST({expr} AS DATE), NULL)"


TRANSACTION_LINES = f"""(
    SELECT *, CASE WHEN width IS DISTINCT FROM 7 THEN 'bad_shape'
                   WHEN origin = '' OR destination = '' THEN 'no_country'
                   WHEN price IS NULL THEN 'bad_price'
                   WHEN quantity IS NULL THEN 'bad_quantity' END AS fault
    FROM (SELECT line_id, file_name, len(f) AS width, f[1] AS tid, f[2] AS origin, f[3] AS destination,
                 f[4] AS description, {parse_price_sql("f[5]")} AS price, {parse_integer_sql("f[6]")} AS quantity,
                 {parse_iso_date_sql("f[7]")} AS transaction_date
          FROM (SELECT *, {CSV_FIELDS} AS f FROM trade_csv WHERE line_no <> 1)))"""


def build_loops_cte(edges_sql: str) -> str:
    """Build a recursive WITH clause that defines `edges` and enumerates all their rising-price `paths` and `loops`.

    `edges_sql` must select at least `graph`, `id`, `origin`, `destination`, `price` and `quantity`.
    """
    return f"""
WITH RECURSIVE edges AS MATERIALIZED ({edges_sql}),
paths AS (
    SELECT graph, origin AS root, destination AS tip, price AS last_price, [origin] AS origins, [e] AS steps
    FROM edges e WHERE price > 0
    UNION ALL
    SELECT p.graph, root, e.destination, e.price, list_append(origins, e.origin), list_append(steps, e)
    FROM paths p JOIN edges e ON e.graph = p.graph AND e.origin = p.tip AND e.price > p.last_price
    WHERE NOT list_contains(origins, tip)
),
loops AS MATERIALIZED (
    SELECT *, len(steps)::INT AS hops, array_to_string([s.id FOR s IN steps], ',') AS edge_ids,
           array_to_string([
               s.origin || ' (' || regexp_replace(s.price::VARCHAR, '0$', '') || ', ' || s.quantity || ') -> '
               FOR s IN steps
           ], '') || root AS line
    FROM paths WHERE tip = root AND len(steps) > 1
)"""


SITE_LOOPS_CTE = build_loops_cte(
    f"SELECT 0 AS graph, edge_id AS id, * FROM priced_edges WHERE {IS_COMPLETE}"
)
