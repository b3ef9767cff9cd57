"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import KW_ONLY, dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from tradeloom.schemas import FEED_SCHEMA
from tradeloom.session import session_settings, get_shuffle_partitions
from tradeloom.sources.folders import scratch_scope

# State grows unbounded without a watermark, so keep it on disk in RocksDB instead of on the executor heap.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob(ABC):
    """A streaming job that processes new files in `input_dir` and incrementally updates a result in `output_dir`.

    The job resumes from its checkpoint in `progress_dir` with exactly-once semantics. With a trigger `interval`
    such as '1 minute' it runs until stopped; without one it processes the available data and exits.
    Stateful jobs use `state_partitions` partitions, defaulting to the session's shuffle partitions;
    that number cannot change after the first run.
    """

    input_schema: ClassVar[str] = FEED_SCHEMA
    has_state: ClassVar[bool] = False

    spark: SparkSession
    input_dir: str
    output_dir: str
    progress_dir: str
    _: KW_ONLY
    interval: str | None = None
    max_batch_bytes: int = 64 * 2**30
    state_partitions: int | None = None

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the writer that processes the input stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last committed micro-batch."""

    def read(self, reader: DataStreamReader) -> DataFrame:
        """Read `input_dir` as a streaming DataFrame."""
        return reader.schema(self.input_schema).parquet(self.input_dir)

    def start(self) -> StreamingQuery:
        """Start the streaming query without blocking."""
        stream_df = self.read(
            self.spark.readStream.option("maxBytesPerTrigger", self.max_batch_bytes)
        )
        writer = self.writer(stream_df).option("checkpointLocation", self.progress_dir)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        num_partitions = str(
            (self.has_state and self.state_partitions)
            or get_shuffle_partitions(self.spark)
        )
        with session_settings(
            self.spark,
            {**_STATE_STORE_CONFIG, "spark.sql.shuffle.partitions": num_partitions},
        ):
            return writer.trigger(**trigger).start()

    def run(self) -> None:
        """Start the streaming query and block until it terminates."""
        self.start().awaitTermination()

    def replay(self, df: DataFrame, key: str, num_batches: int = 3) -> DataFrame:
        """Backfill from `df` and return the result.

        Rows are hash-partitioned by `key` into `num_batches` batches and appended to `input_dir` one batch
        at a time. The job starts and stops once per batch, as it would under a scheduler.
        """
        for batch_index in range(num_batches):
            df.filter(
                F.pmod(F.xxhash64(key), F.lit(num_batches)) == batch_index
            ).write.parquet(self.input_dir, "append")
            self.run()
        return self.result()


def foreach_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, str], None],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that calls `handler` with each micro-batch and an idempotency label that is stable on replay."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope(batch_df.sparkSession):
            handler(batch_df, f"stream-{query_id}-batch-{batch_id}")

    return stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
