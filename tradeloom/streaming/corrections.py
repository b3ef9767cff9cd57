"""Streaming jobs in which a correction replaces a trade's earlier version.

The current version of a `tid` is its message with the latest `sent_at`, with ties broken by the highest
`message_id`, so results do not depend on arrival order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tradeloom.operators.edges import filter_complete_edges
from tradeloom.operators.skew import JoinTable
from tradeloom.schemas import ROUTE_COLUMNS
from tradeloom.sources.saved_table import UpsertTable
from tradeloom.streaming.history import HistoryTable, hash_bucket
from tradeloom.streaming.job import StreamJob, foreach_batch

_VERSION_SCHEMA = (
    "tid string, message_id bigint, origin string, destination string, price bigint, quantity bigint, "
    "sent_at timestamp, message_count bigint"
)
_VERSION_COLUMNS = ("message_id", *ROUTE_COLUMNS, "price", "quantity", "sent_at")
_TOTAL_EXPRESSIONS = {
    "trade_count": "1L",
    "total_price": "price",
    "total_quantity": "quantity",
}


def current_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each trade, with `message_count` summed over all its versions."""
    latest_version = F.max_by(
        F.struct(*_VERSION_COLUMNS), F.struct("sent_at", "message_id")
    )
    trades = versions.groupBy("tid").agg(
        latest_version.alias("newest"), F.sum("message_count").alias("message_count")
    )
    return trades.select("tid", "newest.*", "message_count")


class CurrentTradesJob(StreamJob):
    """Maintain a table with the current version and message count of each trade."""

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        return foreach_batch(
            _to_trade_versions(messages),
            lambda batch_df, label: _get_trades_table(self).upsert(
                current_versions(batch_df), label
            ),
        )

    def result(self) -> DataFrame:
        return _get_trades_table(self).read()


class RouteTotalsJob(StreamJob):
    """Maintain the count, total price and total quantity of current trades per route.

    Each micro-batch looks up only its own trades, retracts their stored versions from the totals, and adds
    their current versions.
    """

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        return foreach_batch(_to_trade_versions(messages), self._apply)

    def result(self) -> DataFrame:
        return self._totals().read().filter("trade_count > 0")

    def _totals(self) -> UpsertTable:
        schema = "origin string, destination string, " + ", ".join(
            f"{name} bigint" for name in _TOTAL_EXPRESSIONS
        )
        return UpsertTable(
            self.spark, f"{self.output_dir}/totals", schema, _sum_by_route, max_parts=0
        )

    def _apply(self, batch_df: DataFrame, label: str) -> None:
        history = HistoryTable(
            self.spark, f"{self.output_dir}/versions", _VERSION_SCHEMA
        )
        batch_lookup = JoinTable(
            current_versions(batch_df).selectExpr("tid", "struct(*) AS version"),
            ["tid"],
        )
        batch_versions = batch_lookup.rows.select("version.*").select(
            "*", hash_bucket("tid")
        )
        previous_versions = current_versions(
            batch_lookup.join(history.read_buckets(batch_versions))
        )
        updated_versions = current_versions(
            previous_versions.unionByName(batch_versions.drop("bucket"))
        )
        # Commit the totals first: once the history includes this batch, a retry cannot tell which versions to retract.
        self._totals().upsert(
            _compute_route_deltas(updated_versions, 1).unionByName(
                _compute_route_deltas(previous_versions, -1)
            ),
            label,
        )
        history.append(batch_versions, label)


def _get_trades_table(job: StreamJob) -> UpsertTable:
    return UpsertTable(
        job.spark, f"{job.output_dir}/trades", _VERSION_SCHEMA, current_versions
    )


def _to_trade_versions(messages: DataFrame) -> DataFrame:
    return messages.selectExpr("tid", *_VERSION_COLUMNS, "1L AS message_count")


def _compute_route_deltas(versions: DataFrame, sign: int) -> DataFrame:
    delta_exprs = (
        f"{sign} * {expr} AS {name}" for name, expr in _TOTAL_EXPRESSIONS.items()
    )
    return filter_complete_edges(versions).selectExpr(*ROUTE_COLUMNS, *delta_exprs)


def _sum_by_route(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*ROUTE_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in _TOTAL_EXPRESSIONS)
    )
