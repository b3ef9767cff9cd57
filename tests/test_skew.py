"""Skew-aware operators must match Spark's built-in joins and windows and distribute hot keys across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import collect_multiset
from tradeloom.operators.skew import (
    JoinTable,
    find_hot_keys,
    is_hot_key,
    lookup_join,
    repeat_rows,
)
from tradeloom.operators.windows import (
    ROW_NUMBER,
    number_rows,
    group_aggregate,
    running_aggregate,
    top_per_group,
    with_group_median,
    with_group_totals,
    with_window_aggregates,
)
from tradeloom.session import session_settings

NUM_ROWS = 3000


@pytest.fixture
def skewed(spark):
    """Skewed data with many duplicate values: a third of the rows have key 0, and a fifth of the rest a null key."""
    return spark.range(0, NUM_ROWS, numPartitions=6).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 5 > 0 THEN id % 200 + 1 END AS key",
        "nullif(id % 7, 3) AS value",
    )


@pytest.fixture
def fixed_partitions(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def largest_task_share(df):
    partition_sizes = (
        df.select(F.spark_partition_id().alias("task"))
        .toPandas()["task"]
        .value_counts()
    )
    return partition_sizes.max() / partition_sizes.sum()


def test_small_tables_have_no_hot_keys(skewed):
    assert not find_hot_keys(skewed, ["key"])


@pytest.mark.usefixtures("as_if_large")
def test_finds_hot_keys_including_null(skewed):
    hot_df = skewed.where(is_hot_key(["key"], find_hot_keys(skewed, ["key"])))
    assert {row["key"] for row in hot_df.collect()} == {0, None}
    assert not find_hot_keys(skewed.limit(0), ["key"])


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_builtin_join_across_integer_types(spark, skewed, how):
    lookup_df = spark.range(0, 100, 2).selectExpr("int(id) AS key", "-id AS extra")
    assert collect_multiset(
        lookup_join(skewed, lookup_df, ["key"], how)
    ) == collect_multiset(skewed.join(lookup_df, "key", how))


@pytest.mark.usefixtures("either_size")
def test_join_table_matches_builtin_join_with_skew_on_both_sides(spark, skewed):
    probe_df = spark.range(90).selectExpr(
        "if(id < 60, id % 2 * 2, id % 10) AS key", "id % 4 AS floor"
    )
    table = JoinTable(skewed, ["key"])
    joined_df = table.join(
        probe_df, F.expr("value > floor"), crowded=table.crowded_keys(probe_df)
    )
    assert collect_multiset(joined_df) == collect_multiset(
        probe_df.join(skewed, "key").where("value > floor")
    )


@pytest.mark.usefixtures("as_if_large", "fixed_partitions")
def test_join_table_distributes_table_side_hot_key_across_tasks(spark):
    table = JoinTable(spark.range(NUM_ROWS).selectExpr("0L AS key", "id"), ["key"])
    assert largest_task_share(table.join(spark.range(1).toDF("key"))) < 0.6


@pytest.mark.usefixtures("as_if_large", "fixed_partitions")
def test_join_table_distributes_probe_side_hot_key_across_tasks(spark):
    table = JoinTable(spark.range(5).toDF("key"), ["key"])
    probe_df = spark.range(NUM_ROWS).selectExpr("id * 0 AS key", "id")
    assert (
        largest_task_share(table.join(probe_df, crowded=table.crowded_keys(probe_df)))
        < 0.6
    )


@pytest.mark.usefixtures("as_if_large")
def test_large_join_table_is_not_reshuffled(spark, skewed, capsys):
    JoinTable(skewed, ["key"]).join(spark.range(5).toDF("key")).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


@pytest.mark.usefixtures("as_if_large")
def test_window_aggregates_match_builtin_window_functions(skewed):
    order_by = [F.desc("value")]
    aggregates = {
        "place": ROW_NUMBER,
        "so_far": running_aggregate("sum", "value"),
        "lowest": running_aggregate("min", "if(value < 4, struct(value), NULL)"),
        "highest": group_aggregate("max", "value"),
    }
    window = (
        Window.partitionBy("key")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    expected_df = skewed.select(
        "*",
        F.row_number().over(window),
        F.sum("value").over(window),
        F.min(F.expr("if(value < 4, struct(value), NULL)")).over(window),
        F.max("value").over(Window.partitionBy("key")),
    )
    assert collect_multiset(
        with_window_aggregates(skewed, ["key"], order_by, **aggregates)
    ) == collect_multiset(expected_df)


@pytest.mark.usefixtures("as_if_large", "fixed_partitions")
def test_window_aggregates_distribute_identical_rows_across_tasks(spark):
    duplicates_df = spark.range(0, NUM_ROWS, numPartitions=16).selectExpr(
        "id * 0 AS key", "id * 0 AS value"
    )
    numbered_df = with_window_aggregates(
        duplicates_df, ["key"], ["value"], place=ROW_NUMBER
    ).where("place > 0")
    assert sorted(row["place"] for row in numbered_df.collect()) == list(
        range(1, NUM_ROWS + 1)
    )
    assert largest_task_share(numbered_df) < 0.6


@pytest.mark.usefixtures("as_if_large")
def test_group_totals_and_medians_match_builtin_window_functions(skewed):
    non_null_df = skewed.where("value IS NOT NULL")
    window = Window.partitionBy("key")
    totals_df = with_group_totals(non_null_df, ["key"], total=F.sum("value"))
    assert collect_multiset(totals_df) == collect_multiset(
        non_null_df.select("*", F.sum("value").over(window))
    )
    median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY value)").over(window)
    assert collect_multiset(
        with_group_median(non_null_df, ["key"], "value", "median")
    ) == collect_multiset(non_null_df.select("*", median))


@pytest.mark.parametrize("count", [2, 1001])
def test_top_per_group_keeps_first_n_rows(skewed, count):
    ranked_df = skewed.withColumn(
        "place", F.row_number().over(Window.partitionBy("key").orderBy("value"))
    )
    top_df = top_per_group(skewed, ["key"], ["value"], count, "place")
    assert collect_multiset(top_df) == collect_multiset(
        ranked_df.where(f"place <= {count}")
    )


@pytest.mark.usefixtures("fixed_partitions")
def test_number_rows_is_contiguous_across_partitions(spark):
    numbered_df = number_rows(spark.range(500), [F.desc("id")], "number", first=11)
    assert dict(numbered_df.collect()) == {
        499 - offset: 11 + offset for offset in range(500)
    }
    assert number_rows(spark.range(0), ["id"], "number").isEmpty()


@pytest.mark.usefixtures("as_if_large", "fixed_partitions")
def test_repeat_rows_numbers_copies_and_distributes_large_counts(spark):
    counts = [0, 1, 10, 11, 995]
    df = spark.range(1).select(F.explode(F.lit(counts)).alias("n"))
    repeated_df = repeat_rows(df.selectExpr("n", "bigint(n) AS copies"))
    assert sorted(repeated_df.collect()) == [
        (count, number) for count in counts for number in range(1, count + 1)
    ]
    assert largest_task_share(repeated_df) < 0.6
