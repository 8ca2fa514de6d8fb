"""Running totals over ordered groups of any size.

A Spark window processes each group in one task, which fails when a large table is heavily skewed
towards one account or contract. :func:`transform_with_skew_handling` therefore uses two paths:

* Regular groups are shuffled once by their keys, with the partition count based on their row count.
  Every aggregate and window in the transform then reuses that partitioning.
* Hot groups are range-partitioned into consecutive slices across the cluster. Each slice runs its
  own window and is then offset by the totals of the preceding slices.

Both paths produce the same rows, so it is safe to choose between them from a sample.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from operator import and_
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, spark_partition_id, struct, when

from fillflow.functions.money import null_to_zero
from fillflow.joins import skew_join
from fillflow.sources.scratch import materialize

SortKey = Column | str

HOT_ROWS_SETTING = "spark.fillflow.hotGroupRows"
DEFAULT_HOT_ROWS = 500_000

SLICE_ROWS_SETTING = "spark.fillflow.sliceRows"
DEFAULT_SLICE_ROWS = 500_000

TASK_ROWS_SETTING = "spark.fillflow.taskRows"
DEFAULT_TASK_ROWS = 250_000

_SCAN_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
_BUFFERED_SCAN_BYTES = "32m"

_BYPASS_MERGE_THRESHOLD_SETTING = "spark.shuffle.sort.bypassMergeThreshold"
_DEFAULT_BYPASS_MERGE_THRESHOLD = 200

_SAMPLED_ROWS_AT_THRESHOLD = 50
_SLICE_COLUMN = "_slice"

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate over a window frame, with a function that combines two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    frame: tuple[int, int]


def _add(offset: Column, value: Column) -> Column:
    return null_to_zero(offset) + value


def _count_indicator(condition: Column | None) -> Column:
    return (lit(1) if condition is None else when(condition, 1)).cast("bigint")


def running_sum(value: Column | str) -> WindowAggregate:
    """Sum through the current row, preserving the type of ``value``. Nulls count as 0."""
    return WindowAggregate(null_to_zero(value), F.sum, _add, _CUMULATIVE_FRAME)


def running_count(condition: Column | None = None) -> WindowAggregate:
    """Count rows matching ``condition`` through the current row; without one, number the rows."""
    return running_sum(_count_indicator(condition))


def running_max(value: Column) -> WindowAggregate:
    """Take the maximum value through the current row.

    Pass a struct that starts with the ordering columns to get the latest non-null value.
    """
    return WindowAggregate(value, F.max, greatest, _CUMULATIVE_FRAME)


def preceding_max(value: Column) -> WindowAggregate:
    """Like :func:`running_max`, but excluding the current row."""
    return replace(running_max(value), frame=_PRECEDING_FRAME)


def group_sum(value: Column | str) -> WindowAggregate:
    """Sum over the whole group."""
    return replace(running_sum(value), frame=_UNBOUNDED_FRAME)


def group_count(condition: Column | None = None) -> WindowAggregate:
    """Count the rows in the whole group that match ``condition``."""
    return group_sum(_count_indicator(condition))


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``, which must be unique within a group."""

    _rows: DataFrame
    keys: Sequence[str]
    order: Sequence[SortKey]

    @property
    def rows(self) -> DataFrame:
        """The rows with all aggregate columns added so far."""
        return self._rows.drop(_SLICE_COLUMN)

    def accumulate(self, **columns: WindowAggregate) -> "OrderedGroups":
        """Add one column per window aggregate. Later calls may reference these columns."""
        return replace(
            self, _rows=self._rows.withColumns(self._windowed(self.keys, columns))
        )

    def _types(self, columns: dict[str, WindowAggregate]) -> dict[str, str]:
        values = [spec.value.alias(name) for name, spec in columns.items()]
        return dict(self._rows.select(*values).dtypes)

    def _windowed(
        self, keys: Sequence[str], columns: dict[str, WindowAggregate]
    ) -> dict[str, Column]:
        window = Window.partitionBy(*keys).orderBy(*self.order)
        types = self._types(columns)
        return {
            name: spec.aggregate(spec.value)
            .over(window.rowsBetween(*spec.frame))
            .cast(types[name])
            for name, spec in columns.items()
        }


@dataclass(frozen=True)
class _SlicedGroups(OrderedGroups):
    """Ordered groups that are range-partitioned into slices, with a slice id on each row."""

    slices: int
    is_spread: bool = False

    def accumulate(self, **columns: WindowAggregate) -> OrderedGroups:
        slice_keys = [*self.keys, _SLICE_COLUMN]
        types = self._types(columns)
        slice_aggregates = self._windowed(slice_keys, columns)

        def apply_offset(name: str) -> Column:
            offset = col(f"_offsets.{name}").cast(types[name])
            if columns[name].frame == _UNBOUNDED_FRAME:
                return offset
            return (
                columns[name].combine(offset, slice_aggregates[name]).cast(types[name])
            )

        rows = self._rows.join(materialize(self._offsets(columns)), slice_keys)
        if not self.is_spread:
            rows = rows.repartitionById(self.slices, _SLICE_COLUMN)
        rows = rows.withColumns({name: apply_offset(name) for name in columns}).drop(
            "_offsets"
        )
        return replace(self, _rows=rows, is_spread=True)

    def _offsets(self, columns: dict[str, WindowAggregate]) -> DataFrame:
        """For each slice, aggregate its group's preceding slices (all of them if unbounded)."""
        slice_totals = self._rows.groupBy(*self.keys, _SLICE_COLUMN).agg(
            *(spec.aggregate(spec.value).alias(name) for name, spec in columns.items())
        )
        slice_window = Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)

        def compute_offset(name: str) -> Column:
            frame = (
                _UNBOUNDED_FRAME
                if columns[name].frame == _UNBOUNDED_FRAME
                else _PRECEDING_FRAME
            )
            return (
                columns[name]
                .aggregate(col(name))
                .over(slice_window.rowsBetween(*frame))
                .alias(name)
            )

        offsets = struct(*map(compute_offset, columns))
        return slice_totals.select(*self.keys, _SLICE_COLUMN, offsets.alias("_offsets"))


class GroupSorter(Protocol):
    """Sorts the groups of ``rows`` by the ``order`` columns, ready for running totals."""

    def __call__(self, rows: DataFrame, *order: SortKey) -> OrderedGroups: ...


GroupTransform = Callable[[DataFrame, GroupSorter], DataFrame]


def _order_unsliced_groups(
    keys: Sequence[str], rows: DataFrame, *order: SortKey
) -> OrderedGroups:
    return OrderedGroups(rows, keys, order)


def _order_sliced_groups(
    keys: Sequence[str], num_slices: int, rows: DataFrame, *order: SortKey
) -> OrderedGroups:
    # Range bounds are resampled on each evaluation, so materialize to keep the slice ids stable.
    partitioned = rows.repartitionByRange(num_slices, *keys, *order)
    sliced = materialize(partitioned.withColumn(_SLICE_COLUMN, spark_partition_id()))
    return _SlicedGroups(sliced, keys, order, num_slices)


@dataclass(frozen=True)
class HotGroups:
    """A materialized table of all hot ``keys``, and the number of ``slices`` their rows need."""

    keys: DataFrame
    slices: int


def _measure_groups(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[float, HotGroups | None]:
    """Sample ``rows`` to estimate the total row count of regular groups and find any hot groups."""
    spark = rows.sparkSession
    hot_threshold = int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))
    rows_per_slice = int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))
    fraction = min(1.0, _SAMPLED_ROWS_AT_THRESHOLD / hot_threshold)
    size = col("count")
    is_hot = reduce(
        and_, (col(key).isNotNull() for key in keys), size > hot_threshold * fraction
    )
    key_counts = (
        rows.select(*keys)
        .sample(fraction=fraction, seed=0)
        .groupBy(*keys)
        .count()
        .persist()
    )
    try:
        totals = (
            null_to_zero(F.sum(when(condition, size)))
            for condition in (~is_hot, is_hot)
        )
        [(sampled_regular, sampled_hot)] = key_counts.agg(*totals).collect()
        if not sampled_hot:
            return sampled_regular / fraction, None
        hot_keys = materialize(key_counts.filter(is_hot).select(*keys))
    finally:
        key_counts.unpersist()
    num_slices = math.ceil(sampled_hot / fraction / rows_per_slice)
    hot_groups = HotGroups(
        hot_keys, max(num_slices, spark.sparkContext.defaultParallelism)
    )
    return sampled_regular / fraction, hot_groups


def find_hot_groups(rows: DataFrame, keys: Sequence[str]) -> HotGroups | None:
    """Return the groups that are too large for one task, or ``None``. Scans the keys once."""
    return _measure_groups(rows, keys)[1]


def _limit_scan_partition_bytes(spark: SparkSession, shuffle_partitions: int) -> None:
    """Reduce the scan partition size before a wide shuffle, unless the session already sets one.

    A map task that writes to many shuffle partitions buffers all of its rows, at about ten times
    their Parquet size. The setting is not restored, because files are split only when a query runs.
    """
    bypass_threshold = int(
        spark.conf.get(
            _BYPASS_MERGE_THRESHOLD_SETTING, str(_DEFAULT_BYPASS_MERGE_THRESHOLD)
        )
    )
    if (
        shuffle_partitions > bypass_threshold
        and spark.conf.get(_SCAN_BYTES_SETTING, None) is None
    ):
        spark.conf.set(_SCAN_BYTES_SETTING, _BUFFERED_SCAN_BYTES)


def deal_groups(rows: DataFrame, keys: Sequence[str], row_count: float) -> DataFrame:
    """Repartition by ``keys``, targeting at most :data:`TASK_ROWS_SETTING` rows per partition.

    By default, Spark sizes partitions by compressed bytes and never exceeds the session's shuffle
    partition count. The sorts and aggregates that share a task need many times those bytes.
    """
    spark = rows.sparkSession
    num_partitions = math.ceil(
        row_count / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    if num_partitions <= 1:
        return rows.repartition(*keys)
    num_partitions = max(num_partitions, spark.sparkContext.defaultParallelism)
    _limit_scan_partition_bytes(spark, num_partitions)
    return rows.repartition(num_partitions, *keys)


def transform_with_skew_handling(
    rows: DataFrame,
    keys: Sequence[str],
    transform: GroupTransform,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Apply ``transform(rows, sort_groups)``, splitting hot groups across tasks.

    The transform must process each ``keys`` group independently and compute running totals through
    ``sort_groups``. Finding the hot groups runs one job over the key columns of ``rows``. To avoid
    expensive recomputation, pass as ``sized_by`` a cheaper table whose groups are at least as
    large, such as the fills that ``rows`` was aggregated from.
    """
    sort_unsliced = partial(_order_unsliced_groups, keys)
    regular_row_count, hot_groups = _measure_groups(
        rows if sized_by is None else sized_by, keys
    )
    if hot_groups is None:
        return transform(deal_groups(rows, keys, regular_row_count), sort_unsliced)
    if sized_by is not None:
        return transform_with_skew_handling(materialize(rows), keys, transform)

    def join_hot_keys(join_type: str) -> DataFrame:
        return skew_join(rows, hot_groups.keys, keys, join_type).select(*rows.columns)

    regular_result = transform(
        deal_groups(join_hot_keys("anti"), keys, regular_row_count), sort_unsliced
    )
    return regular_result.unionByName(
        transform(
            join_hot_keys("semi"),
            partial(_order_sliced_groups, keys, hot_groups.slices),
        )
    )
