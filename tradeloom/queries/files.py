"""Queries that generate, validate, convert and extract transaction files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions.prices import to_amount
from tradeloom.operators.ladders import with_position
from tradeloom.operators.sampling import DEFAULT_SEED
from tradeloom.plans import transaction_files, year_slices
from tradeloom.queries.sql_parts import (
    CSV_FIELDS,
    IS_PRICEABLE,
    SLICE_NAME,
    TRANSACTION_LINES,
    WIDE_UNIT_PRICE,
    parse_integer_sql,
    parse_price_sql,
)
from tradeloom.schemas import ROUTE_COLUMNS
from tradeloom.sources.csv_files import read_prepared_edges, read_transactions_csv
from tradeloom.sources.folders import new_scratch_folder
from tradeloom.sources.tables import read_table, table_path


def generate_transaction_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate and read back a mock transaction CSV, using the stored countries and the row count of `trades`."""
    scratch_dir = new_scratch_folder(spark, "mock-transactions")
    transaction_files.generate_transaction_file(
        spark,
        table_path(data_dir, "countries"),
        scratch_dir,
        seed=DEFAULT_SEED,
        end_date=date(2024, 12, 31),
        count=read_table(spark, data_dir, "trades").count(),
    )
    transactions = read_transactions_csv(spark, f"{scratch_dir}/transactions")
    return transactions.withColumn("price", F.col("price").cast("bigint"))


def export_transactions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all trades to the seven-column CSV format and read them back."""
    scratch_dir = new_scratch_folder(spark, "export")
    transaction_files.export_transactions_csv(
        spark, table_path(data_dir, "trades"), scratch_dir
    )
    return read_transactions_csv(spark, f"{scratch_dir}/transactions", multiline=True)


EXPORT_TRANSACTIONS_CSV_SQL = """
SELECT id AS tid, coalesce(origin, '') AS origin, coalesce(destination, '') AS destination,
       coalesce(description, '') AS description, price, quantity, transaction_date
FROM trades"""


def validate_transaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each raw transaction line, with typed values when the status is 'ok'."""
    scratch_dir = new_scratch_folder(spark, "validation")
    transaction_files.validate_transaction_files(
        spark, table_path(data_dir, "trade_csv"), scratch_dir, layout="line-table"
    )
    return _read_validated_lines(spark, scratch_dir, "transactions")


VALIDATE_TRANSACTION_FILES_SQL = f"""
WITH checked AS (
    SELECT *, coalesce(fault, if(transaction_date IS NULL, 'bad_date', 'ok')) AS status FROM {TRANSACTION_LINES})
SELECT line_id, status, tid, origin, destination, description, price, quantity, transaction_date
FROM checked WHERE status = 'ok'
UNION ALL BY NAME
SELECT line_id, status FROM checked WHERE status <> 'ok'"""


def read_edges_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw edge line with its file's header and return its status, with typed values when it is 'ok'."""
    scratch_dir = new_scratch_folder(spark, "validation")
    transaction_files.validate_edge_files(
        spark, table_path(data_dir, "edge_csv"), scratch_dir, layout="line-table"
    )
    return _read_validated_lines(spark, scratch_dir, "edges")


READ_EDGES_CSV_SQL = f"""
WITH lines AS (SELECT line_id, file_name, line_no, {CSV_FIELDS} AS f FROM edge_csv),
headers AS (SELECT DISTINCT ON (file_name) file_name, f AS names FROM lines WHERE line_no = 1 ORDER BY line_id),
texts AS (
    SELECT *, [nullif(f[list_position(names, name)], '') FOR name IN ['origin', 'destination', 'price', 'quantity']] t
    FROM lines LEFT JOIN headers USING (file_name) WHERE line_no <> 1),
checked AS (
    SELECT line_id, t[1] AS origin, t[2] AS destination, {parse_price_sql("t[3]")} AS price,
           {parse_integer_sql("t[4]")} AS quantity,
           CASE WHEN names IS NULL THEN 'no_header'
                WHEN len(f) IS DISTINCT FROM len(names) THEN 'bad_shape'
                WHEN origin IS NULL OR destination IS NULL THEN 'no_country'
                WHEN price IS NULL AND t[3] IS NOT NULL THEN 'bad_price'
                WHEN quantity IS NULL AND t[4] IS NOT NULL THEN 'bad_quantity' ELSE 'ok' END AS status
    FROM texts)
SELECT line_id, status, origin, destination, price, quantity FROM checked WHERE status = 'ok'
UNION ALL BY NAME
SELECT line_id, status FROM checked WHERE status <> 'ok'"""


def prepare_edge_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw transaction lines to a CSV of unit-priced edges and read it back with row numbers per route."""
    scratch_dir = new_scratch_folder(spark, "edge-file")
    transaction_files.prepare_edge_file(
        spark, table_path(data_dir, "trade_csv"), scratch_dir, layout="line-table"
    )
    return _read_numbered_edges(spark, scratch_dir)


_POSITION = "row_number() OVER (PARTITION BY origin, destination ORDER BY unit_price DESC, quantity DESC) AS position"

PREPARE_EDGE_FILE_SQL = f"""
SELECT origin, destination, {_POSITION}, unit_price AS price, quantity
FROM (SELECT *, {WIDE_UNIT_PRICE} AS unit_price FROM {TRANSACTION_LINES} WHERE fault IS NULL AND quantity <> 0)"""


def prepare_exported_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and read back an edge CSV from exported trades, which may contain multiline descriptions."""
    scratch_dir = new_scratch_folder(spark, "exported-edges")
    transaction_files.export_transactions_csv(
        spark, table_path(data_dir, "trades"), scratch_dir
    )
    transaction_files.prepare_exported_edges(
        spark, f"{scratch_dir}/transactions", scratch_dir, multiline=True
    )
    return _read_numbered_edges(spark, scratch_dir)


PREPARE_EXPORTED_EDGES_SQL = f"""
SELECT origin, destination, {_POSITION}, unit_price AS price, quantity
FROM (SELECT *, {WIDE_UNIT_PRICE} AS unit_price FROM trades WHERE {IS_PRICEABLE} AND origin <> '' AND destination <> '')"""


def extract_trades_in_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each year partition of an extract that is stopped after its first batch and then resumed."""
    source = table_path(data_dir, "trades")
    scratch_dir = new_scratch_folder(spark, "extract")
    year_slices.extract_in_slices(spark, source, scratch_dir, stop_after=1)
    year_slices.extract_in_slices(spark, source, scratch_dir)
    return (
        year_slices.read_slices(spark, f"{scratch_dir}/trades")
        .groupBy("slice_name")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("id").alias("id_count"),
            to_amount(F.sum("price")).alias("total_price"),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
        )
    )


EXTRACT_TRADES_IN_SLICES_SQL = f"""
SELECT {SLICE_NAME}, count(*) AS row_count, count(DISTINCT id) AS id_count, sum(price) AS total_price,
       min(transaction_date) AS first_date, max(transaction_date) AS last_date
FROM trades GROUP BY ALL"""


def _read_validated_lines(spark: SparkSession, folder: str, typed: str) -> DataFrame:
    valid_df = (
        spark.read.parquet(f"{folder}/{typed}")
        .withColumn("status", F.lit("ok"))
        .drop("file_name", "line_no")
    )
    rejected_df = spark.read.parquet(f"{folder}/quarantine").select("line_id", "status")
    return rejected_df.unionByName(valid_df, allowMissingColumns=True)


def _read_numbered_edges(spark: SparkSession, folder: str) -> DataFrame:
    edges = read_prepared_edges(spark, f"{folder}/edges", multiline=True)
    return with_position(edges).select(*ROUTE_COLUMNS, "position", "price", "quantity")
