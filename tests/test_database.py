"""Tests for the JDBC source, using Spark's bundled embedded Derby engine, which needs no server or port."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.helpers import collect_multiset
from tradeloom.operators.edges import filter_transactions
from tradeloom.operators.lineage import written
from tradeloom.plans import graph_loads, year_slices
from tradeloom.sources.saved_graph import SavedGraph
from tradeloom.sources.tables import read_table, table_path
from tradeloom.sources.trade_source import JdbcSource, read_trades


@pytest.fixture(scope="module")
def database(spark, tiny_data, tmp_path_factory):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path_factory.mktemp("derby") / "derby.log")
    )
    database = JdbcSource("jdbc:derby:memory:trades;create=true", connections=4)
    trades = read_table(spark, tiny_data, "trades")
    column_types = ", ".join(
        f"{name.upper()} VARCHAR(32000)"
        for name, dtype in trades.dtypes
        if dtype == "string"
    )
    # Spark binds null strings as CLOB for Derby, which VARCHAR columns reject. Write a placeholder, then restore the nulls.
    filled_trades = written(
        trades.fillna("<null>").toDF(*map(str.upper, trades.columns))
    )
    filled_trades.write.option("createTableColumnTypes", column_types).jdbc(
        database.url, database.table
    )
    connection = spark._jvm.java.sql.DriverManager.getConnection(database.url)
    for name in (name for name, dtype in trades.dtypes if dtype == "string"):
        connection.createStatement().execute(
            f"UPDATE {database.table} SET {name} = NULL WHERE {name} = '<null>'"
        )
    connection.close()
    return database


def test_partitioned_read_is_complete_and_balanced(spark, tiny_data, database):
    trades = read_trades(spark, database)
    assert collect_multiset(trades) == collect_multiset(
        read_table(spark, tiny_data, "trades")
    )
    partition_sizes = [
        row["count"] for row in trades.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)


def test_filters_are_pushed_down_to_database(spark, database, capsys):
    filter_transactions(
        read_trades(spark, database), "1201", date(1900, 1, 1), date(2100, 12, 31)
    ).explain("formatted")
    plan = capsys.readouterr().out
    for column, lower, upper in [
        ("PRODUCT_CATEGORY", "1201", "1201"),
        ("TRANSACTION_DATE", "1900-01-01", "2100-12-31"),
    ]:
        assert (
            f"GreaterThanOrEqual({column},{lower})" in plan
            and f"LessThanOrEqual({column},{upper})" in plan
        )


def test_partition_bounds_are_computed_from_filtered_rows(spark, tiny_data, database):
    date_range = {"start": date(2020, 1, 1), "end": date(2020, 12, 31)}
    trades = read_trades(spark, database, **date_range)
    assert collect_multiset(trades) == collect_multiset(
        read_trades(spark, table_path(tiny_data, "trades"), **date_range)
    )
    partition_sizes = [
        row["count"] for row in trades.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)
    assert read_trades(spark, database, category="o'clock").isEmpty()


def test_job_outputs_match_for_jdbc_and_file_sources(
    spark, tiny_data, database, tmp_path
):
    results = []
    for name, source in {
        "file": table_path(tiny_data, "trades"),
        "database": database,
    }.items():
        graph_loads.load_graph_from_table(
            spark, source, f"{tmp_path}/{name}", category="1201"
        )
        year_slices.extract_in_slices(
            spark, source, f"{tmp_path}/{name}", slices_per_pass=20
        )
        edges = SavedGraph(spark, f"{tmp_path}/{name}").edges.read()
        results.append(
            (
                collect_multiset(edges),
                collect_multiset(
                    year_slices.read_slices(spark, f"{tmp_path}/{name}/trades")
                ),
            )
        )
    assert results[0] == results[1] and all(results[0])


def test_jdbc_source_repr_hides_credentials():
    # The URL and password are dummy values.
    assert "secret" not in repr(
        JdbcSource(
            "jdbc:example://host/db?password=secret", options={"password": "secret"}
        )
    )
