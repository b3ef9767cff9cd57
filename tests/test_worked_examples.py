"""Tests for tie-breaking and null handling, using small tables with hand-computed expected results."""

from datetime import date
from decimal import Decimal

from tests.helpers import to_multiset, create_df, collect_multiset
from tradeloom.operators import ladders, quality, trade_statistics
from tradeloom.operators.edges import prepare_edges
from tradeloom.operators.sampling import sample_per_route
from tradeloom.schemas import EDGE_SCHEMA, LOADED_EDGE_SCHEMA, TRADE_EDGE_SCHEMA

TRADE_DATE = date(2020, 1, 31)


def trade(
    name,
    route="AB",
    price=10,
    quantity=1,
    day=TRADE_DATE,
    category="120100",
    unit="kg",
    description="",
):
    """Build a trade row. `route` is a two-letter string or an (origin, destination) pair that may contain None."""
    return (
        name,
        *route,
        description,
        price if price is None else Decimal(price),
        quantity,
        unit,
        day,
        category,
    )


def trades(spark, *rows):
    return create_df(spark, rows, f"{TRADE_EDGE_SCHEMA}, product_category string")


def edges(spark, *rows):
    return create_df(
        spark,
        [
            (*route, price and Decimal(price), quantity)
            for route, price, quantity in rows
        ],
        EDGE_SCHEMA,
    )


def check(actual_df, *expected_rows):
    assert collect_multiset(actual_df) == to_multiset(expected_rows)


def test_route_summary_includes_duplicates_and_negatives_and_ignores_null_dates(spark):
    included = [trade("a", price=107, quantity=40)] * 2
    included += [trade("b", price=1, quantity=-8, day=None), trade("c", "AA", day=None)]
    excluded = trade("d", quantity=0), trade("e", price=None), trade("f", (None, "B"))
    check(
        trade_statistics.summarize_routes(trades(spark, *included, *excluded)),
        (
            "A",
            "B",
            3,
            215,
            72,
            Decimal("-0.12"),
            Decimal("2.67"),
            TRADE_DATE,
            TRADE_DATE,
        ),
        ("A", "A", 1, 10, 1, 10, 10, None, None),
    )


def test_trade_balance_defaults_missing_side_to_zero_and_ignores_self_trades(spark):
    included = (
        trade("a"),
        trade("a"),
        trade("b", "BA", -3),
        trade("c", "CA", 5, day=date(1899, 12, 31)),
    )
    excluded = (
        trade("d", "AA"),
        trade("e", day=None),
        trade("f", "DA", None),
        trade("g", ("A", None)),
    )
    check(
        trade_statistics.compute_trade_balance(trades(spark, *included, *excluded)),
        ("A", 2020, 20, -3, 23),
        ("B", 2020, -3, 20, -23),
        ("C", 1899, 5, 0, 5),
        ("A", 1899, 0, 5, -5),
    )


def test_top_suppliers_break_ties_by_code_point_and_compute_share_over_all_suppliers(
    spark,
):
    rows = [trade(code, f"{code}M", 20) for code in "aZB"] + [
        trade("x", "XM", 40, category="120199")
    ]
    excluded = (
        trade("m", "MM", 99),
        trade("n", "NM", 0),
        trade("o", "OM", 99, category=None),
    )
    check(
        trade_statistics.get_top_suppliers(trades(spark, *rows, *excluded), count=3),
        ("M", "1201", 1, "X", 40, 0.4),
        ("M", "1201", 2, "B", 20, 0.2),
        ("M", "1201", 3, "Z", 20, 0.2),
    )


def test_monthly_ratio_requires_previous_month_with_same_unit(spark):
    december = date(2019, 12, 1)
    february = date(2020, 2, 1)
    march = date(2020, 3, 1)
    rows = (
        trade("a", price=2, day=december),
        trade("b", price=9),
        trade("c", price=3, quantity=3),
    )
    other_rows = (
        trade("e", unit="KG", day=february),
        trade("f", unit=None),
        trade("g", quantity=-1, day=february),
    )
    check(
        trade_statistics.compute_monthly_unit_values(
            trades(spark, *rows, trade("d", day=march), *other_rows)
        ),
        ("1201", "kg", december, 1, 2.0, None),
        ("1201", "kg", date(2020, 1, 1), 2, 3.0, 1.5),
        ("1201", "kg", march, 1, 10.0, None),
        ("1201", "KG", february, 1, 10.0, None),
    )


def test_null_unmatched_and_regionless_countries_map_to_unknown_region(spark):
    countries_df = create_df(
        spark, [("A", "north"), ("B", None)], "code string, region string"
    )
    trades_df = trades(
        spark, trade("a"), trade("b", "AZ", 5), trade("c", (None, "A"), None)
    )
    check(
        trade_statistics.rollup_region_flows(trades_df, countries_df),
        (2, "north", "unknown", 2, 15),
        (2, "unknown", "north", 1, None),
        (1, "north", "all", 2, 15),
        (1, "unknown", "all", 1, None),
        (0, "all", "all", 3, 15),
    )


def test_outliers_differ_from_lower_median_by_more_than_factor(spark):
    rows = [
        trade(str(price), price=price) for price in (1, 2, 10, 20, 50, 51, 51, 51)
    ] + [trade("alone", category="9")]
    outliers_df = trade_statistics.find_price_outliers(
        trades(spark, *rows, trade("free", price=0)), factor=5
    )
    check(
        outliers_df,
        ("1", "120100", 1.0, 10.0, "low"),
        ("51", "120100", 51.0, 10.0, "high"),
    )


def test_reexport_matches_latest_prior_import_and_breaks_ties_by_smallest_id(spark):
    import_date = date(2020, 1, 28)
    imports = (
        trade("a", day=date(2019, 1, 1)),
        trade("c", price=4, day=import_date),
        trade("b", "CB", 5, day=import_date),
    )
    ineligible = (
        trade("same day"),
        trade("undated", day=None),
        trade("other", day=date(2020, 1, 30), category="9"),
    )
    check(
        trade_statistics.compute_reexport_markups(
            trades(spark, *imports, *ineligible, trade("x", "BD"))
        ),
        ("x", "b", 3, 2.0),
    )


def test_sample_weights_sum_to_distinct_trade_count_per_route(spark):
    trades_df = trades(
        spark, *map(trade, "aabcdef"), trade("g", "AA"), trade("h", ("A", None))
    )
    check(
        sample_per_route(trades_df, per_route=3).drop("id"),
        *[("A", "B", 2.0)] * 3,
        ("A", "A", 1.0),
    )


def test_ladder_sorts_by_descending_price_and_quantity_then_id_and_accumulates_through_ties(
    spark,
):
    rows = (
        trade("b"),
        trade("a"),
        trade("a"),
        trade("c", price=20, quantity=2),
        trade("d", price=-33, quantity=-3),
    )
    edges_df = prepare_edges(
        trades(spark, *rows, trade("e", quantity=0), trade("f", quantity=None)),
        keep=["id"],
    )
    running_df = ladders.with_running_quantity(edges_df, ties=["id"]).select(
        "position", "id", "running_quantity"
    )
    check(running_df, (1, "d", -3), (2, "c", -1), (3, "a", 0), (4, "a", 1), (5, "b", 2))
    ladder = [(11, -3), (10, 2), (10, 1), (10, 1), (10, 1)]
    check(ladders.price_ladders(edges_df), ("A", "B", 5, ladder))
    check(
        ladders.paginate_ladders(edges_df, 3),
        ("A", "B", 1, 3, ladder[:3]),
        ("A", "B", 2, 2, ladder[3:]),
    )


def test_depth_includes_negative_prices_and_fill_uses_only_positive_prices(spark):
    edges_df = edges(
        spark,
        ("AB", 5, 2),
        ("AB", 5, 2),
        ("AB", 3, 4),
        ("AB", -1, 2),
        ("AB", 9, -1),
        ("AB", None, 7),
    )
    depth_df = ladders.compute_ladder_depth(edges_df).drop("origin", "destination")
    check(depth_df, (5, 2, 4, 4, 0.4), (3, 1, 4, 8, 0.8), (-1, 1, 2, 10, 1.0))
    for lot_size, expected_fill in {
        4: (4, 20, 5),
        5: (5, 23, 3),
        99: (8, 32, 3),
    }.items():
        check(ladders.ladder_fill(edges_df, lot_size), ("A", "B", *expected_fill))


def test_reconcile_distinguishes_null_from_empty_and_prioritizes_changes_over_count_mismatches(
    spark,
):
    source_df = trades(
        spark,
        trade("same", price=None),
        trade("missing"),
        trade("changed"),
        trade("doubled"),
    )
    stored_rows = [
        trade("same", price=None),
        trade("extra"),
        trade("changed"),
        trade("changed", description=None),
    ]
    check(
        quality.reconcile(
            source_df, trades(spark, *stored_rows, trade("doubled"), trade("doubled"))
        ),
        ("missing", "missing", 1, 0),
        ("extra", "extra", 0, 1),
        ("changed", "changed", 1, 2),
        ("doubled", "count_differs", 1, 2),
    )


def test_audit_counts_each_violation_once_per_row_and_duplicates_in_id_order(spark):
    rows = [
        (2, None, "A", None, 1, 1),
        (1, None, "A", None, 1, 2),
        (3, "X", "X", Decimal(0), None, 2),
    ]
    audit_df = quality.audit_loads(
        create_df(spark, rows, LOADED_EDGE_SCHEMA),
        create_df(spark, ["A"], "code string"),
    )
    check(audit_df, (1, 1, 1, 0, 0, 1, 0, 1), (2, 2, 1, 1, 1, 2, 1, 0))


def test_duplicate_detection_is_null_safe_case_sensitive_and_requires_distinct_ids(
    spark,
):
    rows = [trade(trade_id, unit=None) for trade_id in "bBb"] + [
        trade("c"),
        trade("c"),
        trade("d", unit="KG"),
    ]
    check(
        quality.find_duplicate_trades(trades(spark, *rows)),
        ("b", "B", 2),
        ("B", "B", 2),
    )


def test_resolve_countries_prefers_codes_and_leaves_ambiguous_names_unresolved(spark):
    countries = [("ESP", "España"), ("FRA", "esp"), ("COD", "Congo"), ("COG", "Congo")]
    routes = [(" esp ", "ESPAñA"), ("ESPAÑA", "fra"), ("Congo", None)]
    trades_df = trades(spark, *(trade("a", route) for route in routes))
    resolved_df = quality.resolve_countries(
        trades_df, create_df(spark, countries, "code string, name string")
    )
    check(
        resolved_df.select(
            "origin", "destination", "origin_resolved", "destination_resolved"
        ),
        ("ESP", "ESP", True, True),
        ("ESPAÑA", "FRA", False, True),
        ("Congo", None, False, False),
    )
