"""Tests that compare each model with a simple baseline on held-out trades."""

import math
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import create_df, collect_multiset, run_sql
from tradeloom.models.exporters import cluster_profiles, build_export_profiles
from tradeloom.models.headings import HeadingModel
from tradeloom.models.suspicious_loops import score_loops
from tradeloom.queries import predictions, product_loops
from tradeloom.schemas import EDGE_SCHEMA
from tradeloom.sources.tables import read_table, table_path

BEFORE_CUTOFF_FILTER = "transaction_date < '2023-01-01'"
DISTINCT_TRADES_SQL = (
    "(SELECT DISTINCT *, left(product_category, 4) AS heading FROM trades)"
)


@pytest.fixture(scope="module")
def other_future(spark, small_data, tmp_path_factory):
    """Write copies of the trades with prices or categories altered from 2024 onward, to check for data leakage."""
    output_dir = str(tmp_path_factory.mktemp("future"))
    overrides = {
        "price": "CAST(price * 3 AS decimal(18,2))",
        "product_category": "reverse(product_category)",
    }
    for column, expression in overrides.items():
        trades = read_table(spark, small_data, "trades")
        altered_trades = trades.withColumn(
            column,
            F.expr(f"if(year(transaction_date) >= 2024, {expression}, {column})"),
        )
        altered_trades.repartition(3).write.parquet(
            table_path(f"{output_dir}/{column}", "trades")
        )
    return output_dir


def test_unit_price_model_beats_heading_mean_baseline_without_leakage(
    spark, small_data, other_future
):
    means_sql = f"""SELECT heading, avg(ln(price / quantity)) AS mean
                FROM {DISTINCT_TRADES_SQL} WHERE {BEFORE_CUTOFF_FILTER} AND price > 0 AND quantity > 0"""
    baseline = dict(
        run_sql(
            small_data,
            f"SELECT id, mean FROM {DISTINCT_TRADES_SQL} JOIN ({means_sql} GROUP BY ALL) USING (heading)",
        )
    )
    result = predictions.predict_unit_price(spark, small_data)
    rows = [row for row in result.collect() if row["id"] in baseline]
    assert len(rows) > 1000
    model_error = sum(abs(row["actual"] - row["predicted"]) for row in rows)
    assert model_error < 0.9 * sum(
        abs(row["actual"] - baseline[row["id"]]) for row in rows
    )
    altered_result = predictions.predict_unit_price(spark, f"{other_future}/price")
    assert collect_multiset(altered_result.drop("actual")) == collect_multiset(
        result.drop("actual")
    )


def test_heading_model_beats_description_lookup_baseline_without_leakage(
    spark, small_data, other_future
):
    ((baseline_correct,),) = run_sql(
        small_data,
        f"""WITH memory AS (SELECT description, mode(heading) AS heading
                            FROM {DISTINCT_TRADES_SQL} WHERE {BEFORE_CUTOFF_FILTER} AND description <> '' GROUP BY ALL)
            SELECT count(*) FROM {DISTINCT_TRADES_SQL} JOIN memory USING (description, heading) WHERE NOT {BEFORE_CUTOFF_FILTER}""",
    )
    result = predictions.classify_trade_heading(spark, small_data)
    assert result.filter("heading = predicted").count() > baseline_correct
    altered_result = predictions.classify_trade_heading(
        spark, f"{other_future}/product_category"
    )
    assert collect_multiset(altered_result.drop("heading")) == collect_multiset(
        result.drop("heading")
    )


def test_heading_model_is_case_insensitive_and_does_not_truncate_text(spark):
    rows = [("soy beans", "1201"), ("soy meal", "1201"), ("steel pipe", "7304")]
    train_df = create_df(spark, rows, "description string, heading string")
    expected = {
        "STEEL": "7304",
        "filler " * 5000 + "Pipe": "7304",
        "unheard of": "1201",
        "!": "1201",
    }
    predicted = HeadingModel.fit(train_df).predict(
        create_df(spark, [[text] for text in expected], "description string")
    )
    assert dict(predicted.collect()) == expected


def test_heading_model_uses_rare_token_with_large_vocabulary_and_many_classes(spark):
    common_df = spark.range(90_000).selectExpr(
        "concat('goods w', id % 30000)", "string(id % 1000)"
    )
    rare_df = create_df(
        spark, [("goods zeolite", "530")], "description string, heading string"
    )
    test_df = create_df(
        spark, [["Zeolite goods"], ["goods w29999"]], "description string"
    )
    assert dict(
        HeadingModel.fit(rare_df.union(common_df)).predict(test_df).collect()
    ) == {
        "Zeolite goods": "530",
        "goods w29999": "999",
    }


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_recommended_markets_are_new_and_comparable_to_popularity_baseline(
    request, spark, data
):
    data = request.getfixturevalue(data)
    sales_sql = "SELECT product_category, destination FROM trades WHERE product_category || destination IS NOT NULL"
    train_pairs = set(run_sql(data, f"{sales_sql} AND {BEFORE_CUTOFF_FILTER}"))
    test_pairs = set(run_sql(data, f"{sales_sql} AND NOT {BEFORE_CUTOFF_FILTER}"))
    market_counts = Counter(destination for _, destination in train_pairs)
    ranked_markets = sorted(
        market_counts, key=lambda code: (-market_counts[code], code)
    )
    baseline = {
        category: [
            code for code in ranked_markets if (category, code) not in train_pairs
        ][:5]
        for category, _ in train_pairs
    }

    rows = predictions.predict_new_markets(spark, data).collect()
    predicted_pairs = {(category, destination) for category, _, destination in rows}
    baseline_rows = [
        (category, rank, code)
        for category, codes in baseline.items()
        for rank, code in enumerate(codes, 1)
    ]
    assert sorted(row[:2] for row in rows) == sorted(row[:2] for row in baseline_rows)
    assert len(predicted_pairs) == len(rows) and not predicted_pairs & train_pairs
    assert len(predicted_pairs & test_pairs) >= 0.9 * sum(
        (category, code) in test_pairs for category, _, code in baseline_rows
    )


def test_forecast_beats_seasonal_naive_baseline(spark, small_data):
    monthly_counts_sql = "SELECT (origin, year(transaction_date), month(transaction_date)), count(*) FROM trades GROUP BY ALL"
    counts = defaultdict(int, run_sql(small_data, monthly_counts_sql))
    rows = predictions.forecast_export_counts(spark, small_data).collect()
    exporters = {
        origin
        for origin, year, _ in counts
        if origin is not None and year in range(2015, 2024)
    }
    assert len(rows) == 12 * len(exporters)
    for origin, month, actual, forecast in rows:
        assert actual == counts[origin, 2024, month.month] and forecast >= 0
    baseline_error = sum(
        (actual - counts[origin, 2023, month.month]) ** 2
        for origin, month, actual, _ in rows
    )
    assert (
        sum((actual - forecast) ** 2 for *_, actual, forecast in rows)
        < 0.8 * baseline_error
    )


def test_clusters_are_non_empty_converged_and_deterministic(spark, small_data):
    clusters = dict(
        predictions.cluster_exporters(spark, small_data)
        .select("country", "cluster_no")
        .collect()
    )
    profiles = build_export_profiles(
        read_table(spark, small_data, "trades"),
        read_table(spark, small_data, "countries"),
    )
    profile_by_country = dict(profiles.select("country", "profile").collect())
    points = np.array([profile_by_country[country] for country in clusters])
    labels = np.array(list(clusters.values()))
    assert set(labels) == set(range(6))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(6)])
    assert (
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1) == labels
    ).all()
    repartitioned_clusters = cluster_profiles(profiles.repartition(5), 6, seed=9)
    assert (
        dict(repartitioned_clusters.select("country", "cluster_no").collect())
        == clusters
    )


@pytest.mark.parametrize("distinct", [2, 7])
def test_identical_profiles_share_a_cluster(spark, distinct):
    rows = [
        (f"{share}{suffix}", [share / 10, 1 - share / 10])
        for share in range(distinct)
        for suffix in "ab"
    ]
    clusters = dict(
        cluster_profiles(
            create_df(spark, rows, "country string, profile array<double>"), 6, seed=1
        ).collect()
    )
    assert all(
        clusters[f"{share}a"] == clusters[f"{share}b"] for share in range(distinct)
    )
    assert set(clusters.values()) == set(range(min(distinct, 6)))


def test_injected_anomalous_loop_ranks_first(spark):
    # Synthetic data: 60 normal trade pairs, plus one lot sold back the next day at 20 times the price.
    rows = [
        ("X", "Y", Decimal(1), 50, "out", date(2020, 1, 1), "staged"),
        ("Y", "X", Decimal(20), 50, "back", date(2020, 1, 2), "staged"),
    ]
    for i in range(60):
        rows.append(
            ("B", "C", Decimal(100), 10, f"a{i}", date(2015, 1 + i % 12, 1), str(i))
        )
        resale_date = date(2019, 1, 1) if i else None
        rows.append(("C", "B", Decimal(101 + i), 90 - i, f"b{i}", resale_date, str(i)))
    edges = create_df(
        spark,
        rows,
        f"{EDGE_SCHEMA}, id string, transaction_date date, product_category string",
    )
    ranked = sorted(score_loops(edges).collect())
    assert [row["place"] for row in ranked] == list(range(1, 62))
    assert (
        ranked[0]["trade_ids"] == "out,back"
        and ranked[0]["score"] > 1.5 * ranked[1]["score"]
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("query", "column"),
    [
        (predictions.predict_unit_price, "predicted"),
        (predictions.classify_trade_heading, "length(predicted)"),
        (predictions.cluster_exporters, "cluster_no"),
        (predictions.forecast_export_counts, "forecast"),
        (product_loops.score_suspicious_loops, "score"),
    ],
)
def test_model_outputs_are_finite_on_edge_case_data(spark, awkward_data, query, column):
    outputs = [
        row[0] for row in query(spark, awkward_data).selectExpr(column).collect()
    ]
    assert outputs and all(map(math.isfinite, outputs))
