"""Jobs that generate, validate and convert transaction CSV files.

Each job writes to named subdirectories of `output_dir`. A rerun overwrites only those subdirectories.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tradeloom.operators.edges import prepare_edges
from tradeloom.operators.ladders import sort_within_pairs
from tradeloom.operators.lineage import checkpoint, written
from tradeloom.operators.validation import (
    accepted,
    check_edge_lines,
    check_transaction_lines,
    rejected_lines,
)
from tradeloom.schemas import EDGE_COLUMNS, WIDE_PRICE_TYPE
from tradeloom.sources.csv_files import (
    Layout,
    read_lines,
    read_transactions_csv,
    write_edges_csv,
    write_transactions_csv,
)
from tradeloom.sources.generator import generate_transactions
from tradeloom.sources.trade_source import Source, read_trades

MAX_COUNTRIES = 10_000


def generate_transaction_file(
    spark: SparkSession,
    countries_path: str,
    output_dir: str,
    *,
    seed: int,
    end_date: date,
    count: int = 1_000_000,
) -> None:
    """Generate mock transactions using the codes in a country table and write them to `transactions`."""
    country_codes = [
        row["code"]
        for row in spark.read.parquet(countries_path)
        .select("code")
        .take(MAX_COUNTRIES + 1)
    ]
    if len(country_codes) > MAX_COUNTRIES:
        raise ValueError(f"{countries_path} holds more than {MAX_COUNTRIES} countries.")
    transactions = generate_transactions(
        spark, count, countries=country_codes, seed=seed, end_date=end_date
    )
    write_transactions_csv(transactions, f"{output_dir}/transactions", "overwrite")


def export_transactions_csv(
    spark: SparkSession, source: Source, output_dir: str
) -> None:
    """Export all source trades to `transactions` as seven-column CSV, preserving text values."""
    transactions = read_trades(spark, source).withColumnRenamed("id", "tid")
    write_transactions_csv(transactions, f"{output_dir}/transactions", "overwrite")


def validate_transaction_files(
    spark: SparkSession, input_path: str, output_dir: str, *, layout: Layout = "csv"
) -> None:
    """Write valid lines to the typed `transactions` table and invalid lines to `quarantine` with a rejection reason."""
    validated_df = written(
        check_transaction_lines(read_lines(spark, input_path, layout))
    )
    accepted(validated_df).write.parquet(f"{output_dir}/transactions", "overwrite")
    rejected_lines(validated_df).write.parquet(f"{output_dir}/quarantine", "overwrite")


def validate_edge_files(
    spark: SparkSession, input_path: str, output_dir: str, *, layout: Layout = "csv"
) -> None:
    """Parse each edge file with its own header, writing typed rows to `edges` and invalid lines to `quarantine`."""
    validated_df = written(check_edge_lines(read_lines(spark, input_path, layout)))
    accepted(validated_df).write.parquet(f"{output_dir}/edges", "overwrite")
    rejected_lines(validated_df).write.parquet(f"{output_dir}/quarantine", "overwrite")


def prepare_edge_file(
    spark: SparkSession, input_path: str, output_dir: str, *, layout: Layout = "csv"
) -> None:
    """Convert raw transaction lines to unit-priced edges, grouped by route and sorted by descending price.

    Edges are written to `edges` with a header and to `edge_list` without one. Invalid lines go to `quarantine`.
    """
    validated_df = written(
        check_transaction_lines(
            read_lines(spark, input_path, layout), check_dates=False
        )
    )
    rejected_lines(validated_df).write.parquet(f"{output_dir}/quarantine", "overwrite")
    _write_edge_files(accepted(validated_df), output_dir, ties=["line_no", "file_name"])


def prepare_exported_edges(
    spark: SparkSession, input_path: str, output_dir: str, *, multiline: bool = False
) -> None:
    """Convert well-formed files to edges as `prepare_edge_file` does, but fail on any malformed record.

    Records that span lines require `multiline`, which reads each file in a single task. Files exported by this
    library need that option and are kept small enough for it.
    """
    transactions = read_transactions_csv(spark, input_path, multiline=multiline).filter(
        "origin != '' AND destination != ''"
    )
    indexed_df = written(
        transactions.selectExpr(
            *EDGE_COLUMNS, "monotonically_increasing_id() AS record"
        )
    )
    _write_edge_files(indexed_df, output_dir, ties=["record"])


def _write_edge_files(
    transactions: DataFrame, output_dir: str, ties: list[str]
) -> None:
    # The tiebreakers in `ties` let the sort split identical edges across partitions. Both outputs reuse one sort.
    priced_edges = prepare_edges(transactions, keep=ties, price_type=WIDE_PRICE_TYPE)
    sorted_edges = checkpoint(
        sort_within_pairs(priced_edges, ties).select(*EDGE_COLUMNS)
    )
    write_edges_csv(sorted_edges, f"{output_dir}/edges", "overwrite")
    write_edges_csv(sorted_edges, f"{output_dir}/edge_list", "overwrite", header=False)
