"""Skew-aware joins and row expansions that stay balanced when a hot key holds a large share of the rows.

Sampling only affects how the work is partitioned, never which rows are in a result.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from tradeloom.operators.lineage import bucketed, save_with_metrics, scanned
from tradeloom.session import (
    get_broadcast_threshold,
    get_hot_key_threshold,
    get_shuffle_partitions,
    compute_task_count,
)

HotKeys = Sequence[int]

MAX_HOT_KEYS = 4096

_SAMPLED_ROWS_PER_HOT_KEY = 100
# Salt buckets are hashed to tasks, so with only a few they could easily collide on the same task.
_MIN_SALT_BUCKETS = 32
_ROWS_PER_PYTHON_CALL = 100_000
_MIN_ROWS_PER_PYTHON_TASK = 5_000
_JOIN_KEY_PREFIX = "_table_"


def find_hot_keys(df: DataFrame, *key_sets: Sequence[str]) -> HotKeys:
    """Return the hashes of keys that would each fill more than half of an average shuffle partition.

    At most `MAX_HOT_KEYS` are returned, most frequent first. Multiple key sets, such as both endpoints of an
    edge, are measured in one pass.
    """
    return find_hot_keys_and_count(df, *key_sets)[0]


def find_hot_keys_and_count(
    df: DataFrame, *key_sets: Sequence[str], growth: int = 0
) -> tuple[HotKeys, int]:
    """Return the hot keys (see `find_hot_keys`) and a row count estimated from the same sample.

    If `growth` is set, the threshold uses the partition count of `repartition_by_keys` for `growth` times as many rows.
    """
    spark = df.sparkSession
    hot_key_threshold = get_hot_key_threshold(spark)
    sample_rate = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / hot_key_threshold)
    hashes = F.array(*(F.xxhash64(*keys) for keys in key_sets))
    counts = (
        df.sample(sample_rate, seed=1)
        .select(F.explode(hashes).alias("key"))
        .rollup("key")
        .count()
    )
    top_counts = dict(counts.orderBy(F.desc("count"), "key").take(MAX_HOT_KEYS + 1))
    sample_size = top_counts.pop(None, 0) / len(key_sets)
    row_count = round(sample_size / sample_rate)
    avg_partition_size = sample_size / max(
        get_shuffle_partitions(spark), compute_task_count(spark, row_count * growth)
    )
    hot_keys = [
        key
        for key, count in top_counts.items()
        if count > max(hot_key_threshold * sample_rate, avg_partition_size / 2)
    ]
    return hot_keys, row_count


def is_hot_key(keys: Sequence[Column | str], heavy: HotKeys) -> Column:
    """Return a predicate that is true when the row's key hash is among the hot keys in `heavy`."""
    return F.xxhash64(*keys).isin(list(heavy))


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by `keys`, scaling the partition count with the estimated `row_count` to keep task size bounded.

    By default, Spark coalesces partitions by compressed size, which is far below the memory needed to sort or group.
    """
    num_tasks = compute_task_count(df.sparkSession, row_count)
    if num_tasks <= 1:
        return df.repartition(*keys)
    return df.repartition(
        max(num_tasks, get_shuffle_partitions(df.sparkSession)), *keys
    )


def transform_groups(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, HotKeys], DataFrame],
    growth: int = 1,
) -> DataFrame:
    """Apply `transform`, which processes each group of `keys` independently and may expand a row into `growth` rows.

    Non-hot groups are partitioned by key into partitions of bounded size, so windows and aggregations need no further
    shuffle. Hot groups are passed in a second call, without repartitioning, along with their key hashes.
    """
    hot_keys, row_count = find_hot_keys_and_count(df, keys, growth=growth)
    is_hot = is_hot_key(keys, hot_keys)
    non_hot_result = transform(
        repartition_by_keys(df.filter(~is_hot), keys, row_count * growth), []
    )
    return (
        non_hot_result.unionByName(transform(df.filter(is_hot), hot_keys))
        if hot_keys
        else non_hot_result
    )


def aggregate_groups(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by high-cardinality, nearly unique `keys` in bounded memory.

    A plain aggregation first buffers every key of an input split, regardless of how many rows the split expands to.
    """
    return transform_groups(
        df, keys, lambda groups, _: groups.groupBy(*keys).agg(*aggregates)
    )


def total_bytes_sql(table: DataFrame, condition: str = "true") -> str:
    """Return a SQL aggregate that estimates the in-memory size of the rows of `table` matching `condition`."""
    row_bytes = " + ".join(
        _value_bytes_sql(f"`{field.name}`", field.dataType) for field in table.schema
    )
    return f"coalesce(sum(if({condition}, {row_bytes}, 0)), 0)"


def save_and_check_broadcast(
    table: DataFrame, joins_per_job: int = 1
) -> tuple[DataFrame, bool]:
    """Save `table` and report whether it is small enough to broadcast. The threshold scales with `joins_per_job`."""
    saved, metrics = save_with_metrics(table, bytes=total_bytes_sql(table))
    return saved, metrics["bytes"] <= joins_per_job * get_broadcast_threshold(
        table.sparkSession
    )


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    heavy: HotKeys | None = None,
    row_count: int = 0,
) -> DataFrame:
    """Join `df` to a lookup `table` that has at most one row per key.

    Rows with a hot key are never shuffled: the whole table is broadcast if it is small enough, and otherwise
    only its rows for the hot keys are. If the hot keys of `df` are known, pass them as `heavy` to skip the size
    check and sampling. Given an estimated `row_count`, the shuffle join is sized by `repartition_by_keys`.
    """
    keys = list(keys)
    if heavy is None:
        table, can_broadcast = save_and_check_broadcast(table)
        if can_broadcast:
            return df.join(F.broadcast(table), keys, how)
        heavy = find_hot_keys(df, keys)
    is_hot = is_hot_key(keys, heavy)
    non_hot_rows = df.filter(~is_hot) if heavy else df
    joined = (
        repartition_by_keys(non_hot_rows, keys, row_count)
        if row_count
        else non_hot_rows
    ).join(table, keys, how)
    if not heavy:
        return joined
    hot_lookup = table.filter(
        is_hot_key(
            [F.col(key).try_cast(df.schema[key].dataType) for key in keys], heavy
        )
    )
    return joined.unionByName(
        df.filter(is_hot).join(F.broadcast(hot_lookup), keys, how)
    )


def lookup_join_stored(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run `lookup_join` on a `table` read directly from files, measuring its size with a scan instead of a copy."""
    _, metrics = save_with_metrics(table, scanned, bytes=total_bytes_sql(table))
    if metrics["bytes"] <= get_broadcast_threshold(table.sparkSession):
        return df.join(F.broadcast(table), list(keys), how)
    return lookup_join(df, table, keys, how, *find_hot_keys_and_count(df, keys))


def repeat_rows(df: DataFrame, count_column: str = "copies") -> DataFrame:
    """Repeat each row the number of times given in `count_column`, numbering the copies from 1 in `copy_no`.

    Very large counts are first split into chunks, which are distributed across the cluster.
    """
    chunk_size = get_hot_key_threshold(df.sparkSession)
    single_chunk_rows = df.filter(
        F.col(count_column).between(1, chunk_size)
    ).withColumn("_first", F.lit(1).cast("bigint"))
    multi_chunk_rows = (
        df.filter(F.col(count_column) > chunk_size)
        .withColumn(
            "_first", F.expr(f"explode(sequence(1L, {count_column}, {chunk_size}L))")
        )
        .repartition(get_shuffle_partitions(df.sparkSession), "_first", *df.columns)
    )
    copy_numbers = F.expr(
        f"explode(sequence(_first, least(_first + {chunk_size - 1}, {count_column})))"
    )
    return (
        single_chunk_rows.unionByName(multi_chunk_rows)
        .withColumn("copy_no", copy_numbers)
        .drop("_first", count_column)
    )


def apply_to_small_groups(
    df: DataFrame,
    key: str,
    row_count: int,
    func: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` to batches of complete groups. The caller must have checked that the groups are small.

    One call per group would be dominated by the round-trip overhead between the JVM and Python.
    """
    num_batches = max(
        get_shuffle_partitions(df.sparkSession), row_count // _ROWS_PER_PYTHON_CALL
    )
    batched = df.withColumn(
        "_batch", F.pmod(F.xxhash64(key), F.lit(num_batches)).cast("int")
    )
    num_tasks = min(
        get_shuffle_partitions(df.sparkSession),
        2 + row_count // _MIN_ROWS_PER_PYTHON_TASK,
    )
    return (
        batched.repartitionById(num_tasks, "_batch")
        .groupBy("_batch")
        .applyInArrow(func, schema)
    )


class JoinTable:
    """A table with any number of rows per key, saved once and reused for the join in each iteration.

    It is broadcast if its measured size allows. Otherwise it is saved bucketed and sorted, so no iteration
    shuffles it again. In that case its hot keys are salted into at least one bucket (`_lane`) per task,
    and probe-side rows with those keys are replicated to every salt bucket.

    If the table is already saved, pass its measured `size` in bytes to avoid another copy.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        joins_per_job: int = 1,
        size: int | None = None,
    ):
        spark = table.sparkSession
        if size is None:
            self.rows, self.is_broadcast = save_and_check_broadcast(
                table, joins_per_job
            )
        else:
            self.rows = table
            self.is_broadcast = size <= joins_per_job * get_broadcast_threshold(spark)
        self._keys = list(keys)
        self._lanes = max(get_shuffle_partitions(spark), _MIN_SALT_BUCKETS)
        if self.is_broadcast:
            self._heavy, self._table = [], F.broadcast(self._as_table(self.rows))
            return

        self._heavy, row_count = find_hot_keys_and_count(self.rows, keys)
        table = self._as_table(self._in_one_lane(self.rows, self._heavy))
        bucket_columns = [
            name for name in table.columns if name.startswith(_JOIN_KEY_PREFIX)
        ]
        num_buckets = max(
            get_shuffle_partitions(spark), compute_task_count(spark, row_count)
        )
        self._table = bucketed(table, bucket_columns, num_buckets).hint("merge")

    def crowded_keys(self, df: DataFrame) -> HotKeys:
        """Return the hot keys of the probe side `df` that `join` needs to salt."""
        return (
            []
            if self.is_broadcast
            else [
                key for key in find_hot_keys(df, self._keys) if key not in self._heavy
            ]
        )

    def join(
        self,
        df: DataFrame,
        condition: Column | None = None,
        how: str = "inner",
        crowded: HotKeys = (),
    ) -> DataFrame:
        """Join `df`, which must contain the join keys, to the table's non-key columns.

        For the probe-side hot keys in `crowded`, salting is reversed: `df` is salted and the table's rows are
        replicated. A left join may return one unmatched copy per salt bucket for a row whose key is hot in the table.
        """
        if self.is_broadcast:
            return _join_on_renamed_keys(df, self._table, condition, how)
        if not crowded:
            return _join_on_renamed_keys(
                self._in_every_lane(df, self._heavy), self._table, condition, how
            )
        is_hot = is_hot_key(self._keys, crowded)
        replicated_table = self._as_table(
            self._in_every_lane(self.rows.filter(is_hot), crowded)
        )
        salted_result = _join_on_renamed_keys(
            self._in_one_lane(df.filter(is_hot), crowded),
            replicated_table,
            condition,
            how,
        )
        return self.join(df.filter(~is_hot), condition, how).unionByName(salted_result)

    def join_skewed(
        self, df: DataFrame, condition: Column | None = None, how: str = "inner"
    ) -> DataFrame:
        """Run `join` on an already saved `df` that may be skewed, detecting its hot keys first."""
        return self.join(df, condition, how, self.crowded_keys(df))

    def _in_one_lane(self, df: DataFrame, heavy: HotKeys) -> DataFrame:
        salt = F.pmod(F.xxhash64(*df.columns), F.lit(self._lanes)).cast("int")
        return (
            df.withColumn(
                "_lane", F.when(is_hot_key(self._keys, heavy), salt).otherwise(0)
            )
            if heavy
            else df
        )

    def _in_every_lane(self, df: DataFrame, heavy: HotKeys) -> DataFrame:
        if not heavy:
            return df
        max_salt = F.when(is_hot_key(self._keys, heavy), self._lanes - 1).otherwise(0)
        return df.withColumn("_lane", F.explode(F.sequence(F.lit(0), max_salt)))

    def _as_table(self, df: DataFrame) -> DataFrame:
        return df.withColumnsRenamed(
            {key: _JOIN_KEY_PREFIX + key for key in [*self._keys, "_lane"]}
        )


def _join_on_renamed_keys(
    df: DataFrame, table: DataFrame, condition: Column | None, how: str
) -> DataFrame:
    """Join on the table's renamed key columns, then drop them."""
    table_keys = [name for name in table.columns if name.startswith(_JOIN_KEY_PREFIX)]
    keys_match = F.expr(
        " AND ".join(
            f"`{name.removeprefix(_JOIN_KEY_PREFIX)}` = `{name}`" for name in table_keys
        )
    )
    return df.join(
        table, keys_match if condition is None else keys_match & condition, how
    ).drop("_lane", *table_keys)


def _value_bytes_sql(value: str, data_type: DataType) -> str:
    """Return SQL that estimates the in-memory size of a value in bytes."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16 + coalesce(octet_length({value}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16",
                *(
                    _value_bytes_sql(f"{value}.`{field.name}`", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"24 + 8 * coalesce(array_size({value}), 0)"
    if isinstance(data_type, ArrayType):
        return f"24 + coalesce(aggregate({value}, 0, (n, item) -> n + {_value_bytes_sql('item', data_type.elementType)}), 0)"
    return "8"
