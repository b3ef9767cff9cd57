"""Tests that run jobs against CSV files on disk. All transactions, including the malformed ones, are synthetic."""

import csv
import re
from datetime import date
from decimal import Decimal

import pytest

from tests.helpers import (
    read_all_lines,
    to_multiset,
    read_lines_by_file,
    collect_multiset,
    run_sql,
)
from tradeloom.operators.sampling import sample_edges
from tradeloom.plans import loop_reports, transaction_files
from tradeloom.queries import files
from tradeloom.session import session_settings
from tradeloom.sources.generator import generate_transactions
from tradeloom.sources.tables import read_table, table_path

TRANSACTIONS = """\
tid,origin,destination,description,price,quantity,transaction_date
t1,ESP,FRA,,100,10,2020-01-01
t2,DEU,ESP,"oil, ""extra"" fine",107,40,2020-01-02
t3,ESP,FRA,,50,00,2020-01-03
t4,ESP,FRA,,200,20,someday
t5,ESP,FRA,,25,2,2020-01-05

t6,FRA,ESP,,1,8,2020-01-07
t7,ESP,FRA,,100,10,2020-01-08
t8,FRA,ESP,,many,1,2020-01-09
"""
EDGE_LINES = "DEU,ESP,2.67,40 ESP,FRA,12.5,2 ESP,FRA,10.0,20 ESP,FRA,10.0,10 ESP,FRA,10.0,10 FRA,ESP,0.12,8".split()
EXPECTED_REPORT = sorted(
    f"FRA (0.12, 8) -> ESP ({return_leg}) -> FRA"
    for return_leg in ["12.5, 2", "10.0, 20", "10.0, 10", "10.0, 10"]
)


@pytest.fixture
def raw_file(tmp_path):
    path = tmp_path / "raw.csv"
    path.write_text(TRANSACTIONS)
    return path


def test_edge_file_and_report_jobs_are_idempotent_and_preserve_input(
    spark, raw_file, tmp_path
):
    for _ in range(2):
        transaction_files.prepare_edge_file(spark, str(raw_file), str(tmp_path))
        loop_reports.sampled_loop_report(
            spark, f"{tmp_path}/edge_list", str(tmp_path), fraction=1
        )
    assert read_all_lines(tmp_path / "edges") == [
        "origin,destination,price,quantity",
        *EDGE_LINES,
    ]
    assert read_all_lines(tmp_path / "edge_list") == EDGE_LINES
    assert sorted(read_all_lines(tmp_path / "report")) == EXPECTED_REPORT
    assert raw_file.read_text() == TRANSACTIONS


def test_edges_are_globally_sorted_across_part_files(spark, small_data, tmp_path):
    input_path = table_path(small_data, "trade_csv")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        transaction_files.prepare_edge_file(
            spark, input_path, str(tmp_path), layout="line-table"
        )
    parts = read_lines_by_file(tmp_path / "edges")
    records = (record for part in parts for record in csv.reader(part[1:]))
    sort_keys = [
        (origin, destination, -Decimal(price), -int(quantity))
        for origin, destination, price, quantity in records
    ]
    assert len(parts) > 1 and sort_keys == sorted(sort_keys)


def test_quarantine_records_file_line_number_text_and_status(spark, raw_file, tmp_path):
    transaction_files.validate_transaction_files(spark, str(raw_file), str(tmp_path))
    lines = TRANSACTIONS.splitlines()
    expected = {5: "bad_date", 7: "bad_shape", 10: "bad_price"}
    assert collect_multiset(
        spark.read.parquet(f"{tmp_path}/quarantine")
    ) == to_multiset(
        (f"file:{raw_file}", line_number, lines[line_number - 1], status)
        for line_number, status in expected.items()
    )
    transactions = spark.read.parquet(f"{tmp_path}/transactions")
    assert (
        transactions.where("tid = 't2'").first()["description"] == 'oil, "extra" fine'
    )


def test_restarted_pipeline_reuses_completed_stages(spark, raw_file, tmp_path):
    output_dir = str(tmp_path / "chain")
    with pytest.raises(RuntimeError, match="budget"):
        loop_reports.csv_to_loop_report(spark, str(raw_file), output_dir, max_paths=0)
    for _ in range(2):
        loop_reports.csv_to_loop_report(spark, str(raw_file), output_dir)
        assert sorted(read_all_lines(f"{output_dir}/report")) == EXPECTED_REPORT
    assert (
        len(list((tmp_path / "chain/edges").iterdir()))
        == len(list((tmp_path / "chain/loops").iterdir()))
        == 1
    )


def test_pipeline_recomputes_report_when_input_changes(spark, raw_file, tmp_path):
    other_file = tmp_path / "other.csv"
    output_dir = str(tmp_path / "chain")
    other_file.write_text("header\nt1,B,C,,1,1,\nt2,C,B,,2,1,\n")
    for path, expected in [
        (other_file, ["B (1.0, 1) -> C (2.0, 1) -> B"]),
        (raw_file, EXPECTED_REPORT),
    ]:
        loop_reports.csv_to_loop_report(spark, str(path), output_dir)
        assert sorted(read_all_lines(f"{output_dir}/report")) == expected
    raw_file.write_text("header\n")
    assert loop_reports.csv_to_loop_report(spark, str(raw_file), output_dir).isEmpty()


def test_unit_price_does_not_overflow_for_max_total(spark, tmp_path):
    (tmp_path / "raw.csv").write_text(
        "header\nt1,B,C,,5,1,\nt2,B,C,,9999999999999999.99,1,\n"
    )
    transaction_files.prepare_edge_file(spark, str(tmp_path / "raw.csv"), str(tmp_path))
    assert read_all_lines(tmp_path / "edge_list") == [
        "B,C,10000000000000000.0,1",
        "B,C,5.0,1",
    ]


@pytest.mark.parametrize(
    "line", ["B,C,cheap,1", "B,C,1.5,2.5", "B,C,1.5", ",C,cheap,1", 'B,C,"1,5",1']
)
def test_report_raises_on_malformed_edge_list(spark, tmp_path, line):
    (tmp_path / "edges.csv").write_text(f"C,B,1.0,1\n{line}\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        loop_reports.sampled_loop_report(
            spark, str(tmp_path / "edges.csv"), str(tmp_path)
        )


def test_edge_sample_depends_on_seed_not_row_order(spark, tiny_data):
    edges = read_table(spark, tiny_data, "edge_list")
    sample = collect_multiset(sample_edges(edges, 0.2))
    assert sample.total() == pytest.approx(0.2 * edges.count(), rel=0.1)
    assert (
        sample
        == collect_multiset(sample_edges(edges.repartition(7), 0.2))
        != collect_multiset(sample_edges(edges, 0.2, seed=10))
    )


def test_export_is_readable_by_standard_csv_parser(spark, awkward_data, tmp_path):
    transaction_files.export_transactions_csv(
        spark, table_path(awkward_data, "trades"), str(tmp_path)
    )
    exported = []
    for part in (tmp_path / "transactions").glob("part-*"):
        with part.open(encoding="utf-8", newline="") as csv_file:
            exported += [
                (record["tid"], record["description"])
                for record in csv.DictReader(csv_file)
            ]
    assert to_multiset(exported) == to_multiset(
        run_sql(awkward_data, "SELECT id, coalesce(description, '') FROM trades")
    )


def test_generated_transactions_are_valid_and_uniform(spark, small_data):
    rows = files.generate_transaction_file(spark, small_data).toPandas()
    codes = {code for (code,) in run_sql(small_data, "SELECT code FROM countries")}
    assert (
        len(rows)
        == rows["tid"].nunique()
        == read_table(spark, small_data, "trades").count()
    )
    assert all(
        re.fullmatch(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", tid)
        for tid in rows["tid"]
    )
    assert (rows["origin"] != rows["destination"]).all() and (
        rows["description"] == ""
    ).all()
    for endpoint in ("origin", "destination"):
        assert set(rows[endpoint]) == codes and rows[
            endpoint
        ].value_counts().max() < 2 * len(rows) / len(codes)
    epoch_days = (
        rows["transaction_date"].map(date.toordinal) - date(1970, 1, 1).toordinal()
    )
    for values, max_value in [
        (rows["price"], 9999),
        (rows["quantity"], 9999),
        (epoch_days, 20_088),
    ]:
        assert values.between(0, max_value).all() and values.mean() == pytest.approx(
            max_value / 2, rel=0.03
        )
    assert abs(rows["price"].corr(rows["quantity"])) < 0.05


def test_generated_rows_depend_on_seed_not_partitioning(spark):
    def generate(count, seed):
        return collect_multiset(
            generate_transactions(
                spark, count, countries="BCD", seed=seed, end_date=date(2000, 1, 1)
            )
        )

    assert generate(50, seed=1) < generate(333, seed=1)
    assert not generate(50, seed=1) & generate(50, seed=2)
