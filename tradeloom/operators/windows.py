"""Skew-tolerant window functions.

Spark processes each window partition in a single task. Here that only applies to non-skewed keys. Hot
keys are range-partitioned by sort order, and each range is combined with the aggregates of preceding ranges.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tradeloom.operators.lineage import checkpoint
from tradeloom.operators.skew import HotKeys, find_hot_keys, is_hot_key
from tradeloom.session import get_hot_key_threshold, get_shuffle_partitions

AggregateKind = Literal["sum", "min", "max"]
SortOrder = Sequence[Column | str]

_AGGREGATE_FUNCTIONS: dict[AggregateKind, Callable[[Column], Column]] = {
    "sum": F.sum,
    "min": F.min,
    "max": F.max,
}
_COMBINE_FUNCTIONS: dict[AggregateKind, Callable[[Column, Column], Column]] = {
    "sum": lambda left, right: F.coalesce(left + right, left, right),
    "min": F.least,
    "max": F.greatest,
}


class WindowAggregate(NamedTuple):
    """The sum, minimum or maximum of a SQL expression within a group. Nulls are ignored."""

    kind: AggregateKind
    value: str
    whole_group: bool

    def aggregate(self) -> Column:
        """Return the aggregate expression."""
        return _AGGREGATE_FUNCTIONS[self.kind](F.expr(self.value))

    def over(self, window: WindowSpec, last_row: int = Window.currentRow) -> Column:
        """Return the aggregate as a window expression over `window`."""
        frame_end = Window.unboundedFollowing if self.whole_group else last_row
        return self.aggregate().over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )


def running_aggregate(kind: AggregateKind, value: str) -> WindowAggregate:
    """Define a cumulative aggregate through the current row. Tied rows accumulate one at a time (ROWS frame)."""
    return WindowAggregate(kind, value, whole_group=False)


def group_aggregate(kind: AggregateKind, value: str) -> WindowAggregate:
    """Define an aggregate over all rows in the group."""
    return WindowAggregate(kind, value, whole_group=True)


ROW_NUMBER = running_aggregate("sum", "1")


def with_window_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    heavy: HotKeys | None = None,
    **aggregates: WindowAggregate,
) -> DataFrame:
    """Add one column per window aggregate, partitioned by `keys` and sorted by `order`."""
    heavy = find_hot_keys(rows, keys) if heavy is None else heavy
    window = Window.partitionBy(*keys).orderBy(*order)
    columns = {name: agg.over(window) for name, agg in aggregates.items()}
    if not heavy:
        return rows.withColumns(columns)
    is_hot = is_hot_key(keys, heavy)
    return (
        rows.filter(~is_hot)
        .withColumns(columns)
        .unionByName(
            _aggregate_by_range_partition(rows.filter(is_hot), keys, order, aggregates)
        )
    )


def _aggregate_by_range_partition(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    aggregates: Mapping[str, WindowAggregate],
) -> DataFrame:
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    # The input partition ID is a tiebreaker, so even identical rows can be split across ranges. Range bounds
    # are sampled; the checkpoint ensures that both consumers below see the same bounds.
    partitioned_df = checkpoint(
        rows.withColumn("_input", F.spark_partition_id())
        .repartitionByRange(num_partitions, *keys, *order, "_input")
        .withColumn("_range", F.spark_partition_id())
    ).withColumn("_group", F.struct(*keys))

    # One row per range, plus one for each boundary between hot keys that falls inside a range.
    range_totals = partitioned_df.groupBy("_group", "_range").agg(
        *(agg.aggregate().alias(name) for name, agg in aggregates.items())
    )
    cross_range_window = Window.partitionBy("_group").orderBy("_range")
    carry_struct = F.struct(
        *(
            agg._replace(value=name).over(cross_range_window, -1).alias(name)
            for name, agg in aggregates.items()
        )
    )
    carry_df = range_totals.select("_group", "_range", carry_struct.alias("_carried"))

    local_window = Window.partitionBy("_group", "_range").orderBy(*order)

    def finalize_aggregate(name: str, agg: WindowAggregate) -> Column:
        carry = F.col("_carried")[name]
        return (
            carry
            if agg.whole_group
            else _COMBINE_FUNCTIONS[agg.kind](carry, agg.over(local_window))
        ).alias(name)

    joined_df = partitioned_df.repartitionById(num_partitions, "_range").join(
        F.broadcast(carry_df), ["_group", "_range"]
    )
    return joined_df.select(
        *rows.columns,
        *(finalize_aggregate(name, agg) for name, agg in aggregates.items()),
    )


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    heavy: HotKeys | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Add group-level aggregates to each row. Hot keys are aggregated separately without shuffling their rows."""
    heavy = find_hot_keys(rows, keys) if heavy is None else heavy
    columns = {
        name: agg.over(Window.partitionBy(*keys)) for name, agg in aggregates.items()
    }
    if not heavy:
        return rows.withColumns(columns)
    is_hot = is_hot_key(keys, heavy)
    return (
        rows.filter(~is_hot)
        .withColumns(columns)
        .unionByName(_join_hot_key_totals(rows.filter(is_hot), keys, aggregates))
    )


def _join_hot_key_totals(
    rows: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Broadcast-join per-key aggregates back to `rows`, which must contain only hot keys."""
    rows = rows.withColumn("_group", F.struct(*keys))
    totals = rows.groupBy("_group").agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    return rows.join(F.broadcast(totals), "_group").drop("_group")


def with_group_median(
    rows: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add each group's exact lower median of `value_col`, which must not contain nulls."""
    hot_keys = find_hot_keys(rows, keys)
    rank_aggregates = {"_place": ROW_NUMBER, "_size": group_aggregate("sum", "1")}
    median = F.max(F.when(F.expr("_place = (_size + 1) div 2"), F.col(value_col)))
    non_skewed_df = rows.filter(~is_hot_key(keys, hot_keys)) if hot_keys else rows
    result = with_window_aggregates(
        non_skewed_df, keys, [value_col], [], **rank_aggregates
    ).withColumn(output_col, median.over(Window.partitionBy(*keys)))
    if hot_keys:
        ranked_df = _aggregate_by_range_partition(
            rows.filter(is_hot_key(keys, hot_keys)), keys, [value_col], rank_aggregates
        )
        result = result.unionByName(
            _join_hot_key_totals(ranked_df, keys, {output_col: median})
        )
    return result.drop(*rank_aggregates)


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, limit: int, rank_col: str
) -> DataFrame:
    """Return the first `limit` rows of each group by `order`, with a 1-based row number in `rank_col`.

    Up to `windowGroupLimitThreshold`, Spark limits each input partition to `limit` rows per group before the shuffle.
    """
    if limit <= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = rows.withColumn(
            rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
    else:
        ranked_df = with_window_aggregates(rows, keys, order, **{rank_col: ROW_NUMBER})
    return ranked_df.filter(F.col(rank_col) <= limit).withColumn(
        rank_col, F.col(rank_col).cast("int")
    )


def collect_sorted_pages(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    page_size: int,
    *,
    ascending: bool = True,
) -> DataFrame:
    """Collect each group's sorted values into arrays of at most `page_size`, numbered from 1 in `page`."""
    ranked_df = with_window_aggregates(
        rows,
        keys,
        [F.asc(value_col) if ascending else F.desc(value_col)],
        _place=ROW_NUMBER,
    )
    pages = ranked_df.groupBy(
        *keys, F.expr(f"(_place - 1) div {page_size} + 1 AS page")
    )
    return pages.agg(
        F.sort_array(F.collect_list(value_col), ascending).alias(value_col)
    )


def collect_sorted_arrays(
    rows: DataFrame, keys: Sequence[str], value_col: str, *, ascending: bool = True
) -> DataFrame:
    """Collect `value_col` into one sorted array per group.

    Hot keys are sorted across multiple tasks and their sorted pages are concatenated. The array must still
    fit in one row, so prefer `collect_sorted_pages` when a group can have many millions of values.
    """
    hot_keys = find_hot_keys(rows, keys)
    is_hot = is_hot_key(keys, hot_keys)
    # collect_list does not reduce data size, so shuffling raw rows is cheaper than shuffling partial lists.
    non_skewed_df = rows.filter(~is_hot).repartition(*keys)
    arrays = non_skewed_df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(value_col), ascending).alias(value_col)
    )
    if not hot_keys:
        return arrays
    pages = collect_sorted_pages(
        rows.filter(is_hot),
        keys,
        value_col,
        get_hot_key_threshold(rows.sparkSession),
        ascending=ascending,
    )
    sorted_pages = F.sort_array(F.collect_list(F.struct("page", value_col)))[value_col]
    return arrays.union(pages.groupBy(*keys).agg(F.flatten(sorted_pages)))


def number_rows(
    rows: DataFrame, order: SortOrder, output_col: str, first: int = 1
) -> DataFrame:
    """Assign consecutive row numbers by `order`, using a distributed sort and per-partition offsets."""
    sorted_df = checkpoint(
        rows.orderBy(*order).withColumns(
            {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_row"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for partition_id, min_row_id, row_count in partition_stats:
        offsets[partition_id] = first - min_row_id
        first += row_count
    offset_expr = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    )
    return sorted_df.select(
        *rows.columns, (F.col("_row") + offset_expr).alias(output_col)
    )
