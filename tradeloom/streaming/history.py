"""Stream history, clustered by bucket so that a micro-batch can read only the data it needs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.session import create_isolated_session
from tradeloom.sources.saved_table import SavedTable

MAX_BUCKETS_ASKED = 4096
ROW_GROUP_BYTES = 4 * 2**20

_KEY_BUCKETS = 2**20
_COUNT_FROM_FOOTERS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def hash_bucket(key: str) -> Column:
    """Return a hash-based `bucket` column for a key with no useful sort order."""
    return F.pmod(F.xxhash64(key), F.lit(_KEY_BUCKETS)).alias("bucket")


class HistoryTable(SavedTable):
    """A `SavedTable` whose commits are sorted by a bigint `bucket` and use small row groups to enable data skipping."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        super().__init__(spark, folder, f"{schema}, bucket bigint")

    def read_buckets(self, lookup_df: DataFrame) -> DataFrame:
        """Read the rows for each `bucket` in `lookup_df`, or the whole table above `MAX_BUCKETS_ASKED` buckets."""
        buckets = [
            row.bucket
            for row in lookup_df.select("bucket").distinct().take(MAX_BUCKETS_ASKED + 1)
        ]
        if len(buckets) > MAX_BUCKETS_ASKED:
            return self.read()
        bucket_literals = ", ".join(
            f"{bucket}L" for bucket in buckets if bucket is not None
        )
        return self.read().filter(
            f"bucket IN ({bucket_literals})" if bucket_literals else "false"
        )

    def row_count(self) -> int:
        """Count the stored rows using only Parquet footer metadata."""
        return (
            SavedTable(
                create_isolated_session(self.spark, _COUNT_FROM_FOOTERS),
                self.folder,
                self.schema,
            )
            .read()
            .count()
        )

    def _save(self, rows: DataFrame, folder: str) -> None:
        # Use the row hash as a secondary sort key so a skewed bucket can be split across partitions.
        sorted_df = rows.orderBy("bucket", F.xxhash64(*rows.columns))
        sorted_df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(folder)
