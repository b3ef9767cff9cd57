"""Streaming jobs that monitor the feed. Every message is processed; repeated trades are not deduplicated."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tradeloom.operators.edges import prepare_edges, drop_nulls
from tradeloom.operators.ladders import get_top_ladder_entries
from tradeloom.operators.lineage import checkpoint, scanned
from tradeloom.operators.round_trips import find_round_trips_within
from tradeloom.schemas import EDGE_SCHEMA, PRICE_TYPE
from tradeloom.sources.saved_table import SavedTable, UpsertTable
from tradeloom.streaming.history import HistoryTable
from tradeloom.streaming.job import StreamJob, foreach_batch

_SECONDS_PER_DAY = 86_400


@dataclass(frozen=True, kw_only=True)
class SlidingExportsJob(StreamJob):
    """Aggregate message count and total price per origin over sliding windows that start daily at midnight UTC."""

    has_state = True

    days: int = 7

    def writer(self, df: DataFrame) -> DataStreamWriter:
        windowed_df = (
            drop_nulls(df, "origin")
            .groupBy("origin", F.window("sent_at", f"{self.days} days", "1 day"))
            .agg(
                F.count("*").alias("message_count"), F.sum("price").alias("total_price")
            )
        )
        start_expr = f"date_from_unix_date(int(unix_seconds(window.start) div {_SECONDS_PER_DAY})) AS window_start"
        return _upsert_aggregates(
            windowed_df.selectExpr(
                "origin", start_expr, "message_count", "total_price"
            ),
            self._table(),
        )

    def result(self) -> DataFrame:
        return self._table().read()

    def _table(self) -> UpsertTable:
        schema = (
            "origin string, window_start date, message_count bigint, total_price bigint"
        )
        return _get_aggregate_table(self, schema, ["origin", "window_start"])


@dataclass(frozen=True, kw_only=True)
class UnknownCountriesJob(StreamJob):
    """Report each code missing from the country table, with its message count and first and last timestamps."""

    has_state = True

    countries_path: str

    def writer(self, df: DataFrame) -> DataStreamWriter:
        codes_df = df.selectExpr(
            "explode(array_distinct(array(origin, destination))) AS code", "sent_at"
        )
        code_stats_df = (
            drop_nulls(codes_df, "code")
            .groupBy("code")
            .agg(
                F.min("sent_at").alias("first_sent_at"),
                F.max("sent_at").alias("last_sent_at"),
                F.count("*").alias("message_count"),
            )
        )
        return _upsert_aggregates(code_stats_df, self._table())

    def result(self) -> DataFrame:
        # Filter known codes at read time, not in the stream, so adding a country removes it from the report.
        return (
            self._table()
            .read()
            .join(self.spark.read.parquet(self.countries_path), "code", "left_anti")
        )

    def _table(self) -> UpsertTable:
        schema = "code string, first_sent_at timestamp, last_sent_at timestamp, message_count bigint"
        return _get_aggregate_table(self, schema, ["code"])


@dataclass(frozen=True, kw_only=True)
class TopPricesJob(StreamJob):
    """Maintain the highest-priced entries of each route's price ladder. Lower-ranked entries are discarded."""

    entries: int = 5

    def writer(self, df: DataFrame) -> DataStreamWriter:
        return foreach_batch(
            prepare_edges(df, keep=["message_id"]), self._table().upsert
        )

    def result(self) -> DataFrame:
        return self._ranked(self._table().read_unmerged())

    def _ranked(self, edges_df: DataFrame) -> DataFrame:
        return get_top_ladder_entries(edges_df, self.entries, ties=["message_id"])

    def _table(self) -> UpsertTable:
        def get_top_entries(edges_df: DataFrame) -> DataFrame:
            return self._ranked(edges_df).drop("position")

        return UpsertTable(
            self.spark,
            self.output_dir,
            f"{EDGE_SCHEMA}, message_id bigint",
            get_top_entries,
            max_parts=0,
        )


@dataclass(frozen=True, kw_only=True)
class RoundTripAlertsJob(StreamJob):
    """Append an alert when a sale is followed within `within_seconds` by a higher-priced sale on the reverse route.

    Sales can arrive out of order and arbitrarily late, so all are stored in a table instead of streaming state.
    Each batch reads only the daily buckets that could contain a match for its sales.
    """

    within_seconds: int = 600

    def writer(self, df: DataFrame) -> DataStreamWriter:
        return foreach_batch(
            prepare_edges(df, keep=["message_id", "sent_at"]), self._store
        )

    def result(self) -> DataFrame:
        return self._alerts().read()

    def _alerts(self) -> SavedTable:
        price_fields = f"out_price {PRICE_TYPE}, back_price {PRICE_TYPE}"
        schema = f"out_id bigint, back_id bigint, root string, partner string, {price_fields}"
        return SavedTable(self.spark, f"{self.output_dir}/alerts", schema)

    def _store(self, batch_df: DataFrame, batch_label: str) -> None:
        def build_day_expr(offset_seconds: int) -> str:
            return f"(unix_seconds(sent_at) + {offset_seconds}) div {_SECONDS_PER_DAY}"

        sales_table = HistoryTable(
            self.spark,
            f"{self.output_dir}/sales",
            f"{EDGE_SCHEMA}, message_id bigint, sent_at timestamp",
        )
        new_df = checkpoint(batch_df)
        max_gap = self.within_seconds
        buckets_df = new_df.selectExpr(
            f"explode(sequence({build_day_expr(-max_gap)}, {build_day_expr(max_gap)})) AS bucket"
        )
        history_df = sales_table.read_buckets(buckets_df).selectExpr(
            *new_df.columns, "false AS arrived"
        )
        combined_df = new_df.selectExpr("*", "true AS arrived").unionByName(history_df)
        # Write the alerts first so the history never contains the batch being matched.
        self._alerts().append(
            find_round_trips_within(combined_df, self.within_seconds), batch_label
        )
        sales_table.append(
            new_df.selectExpr("*", f"{build_day_expr(0)} AS bucket"), batch_label
        )


def _get_aggregate_table(job: StreamJob, schema: str, keys: list[str]) -> UpsertTable:
    """Return an upsert table for aggregates. A key's `message_count` only grows, so the highest is the latest."""

    def get_latest_records(updates_df: DataFrame) -> DataFrame:
        latest_row = F.max_by(F.struct(*updates_df.columns), "message_count")
        return updates_df.groupBy(*keys).agg(latest_row.alias("row")).select("row.*")

    return UpsertTable(job.spark, job.output_dir, schema, get_latest_records)


def _upsert_aggregates(
    aggregates_df: DataFrame, table: UpsertTable
) -> DataStreamWriter:
    def upsert_batch(updates_df: DataFrame, batch_label: str) -> None:
        if table.has(batch_label):
            # A replayed batch must still be computed, or it would be missing from the aggregation state.
            scanned(updates_df)
        table.upsert(updates_df, batch_label)

    return foreach_batch(aggregates_df, upsert_batch, "update")
