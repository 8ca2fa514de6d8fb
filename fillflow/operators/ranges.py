"""Range minimum and maximum queries over prices, without a range join.

Joining each time range to every price inside it scales quadratically with trading activity.
Instead, the prices of a contract-day are indexed and packed into blocks, and each block's minimum
and maximum form one cell of the next level, as in a segment tree. A query reads only the two
boundary blocks at each level and covers the blocks between them using the level above.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    call_function,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    when,
)

from fillflow.functions.money import null_to_zero
from fillflow.joins import skew_join, semi_join, anti_join
from fillflow.operators.ledger import merge_fills, with_trade_date
from fillflow.operators.ordered import (
    GroupSorter,
    deal_groups,
    find_hot_groups,
    running_count,
    running_sum,
    transform_with_skew_handling,
)
from fillflow.schemas import CONTRACT_DAY_KEY
from fillflow.sources.scratch import materialize

BLOCK_BITS = 6
"""A block has 2 ** BLOCK_BITS cells."""

_BLOCK_KEY = [*CONTRACT_DAY_KEY, "level", "block"]

_RepartitionFn = Callable[[DataFrame, Sequence[str]], DataFrame]
_JoinFn = Callable[[DataFrame, DataFrame, list[str]], DataFrame]


def _block_index(cell: Column) -> Column:
    return shiftright(cell, BLOCK_BITS)


def _assign_cell_indexes(fills: DataFrame, sorter: GroupSorter) -> DataFrame:
    high_low_aggs = (F.max("price").alias("high"), F.min("price").alias("low"))
    by_timestamp = merge_fills(fills).groupBy(*CONTRACT_DAY_KEY, "filled_at")
    cells = by_timestamp.agg(count("*").alias("fills"), *high_low_aggs)
    indexed = sorter(cells, "filled_at").accumulate(
        cell=running_count(), fills_so_far=running_sum("fills")
    )
    return indexed.rows.withColumn("cell", col("cell") - 1)


def _pack_blocks(
    cells: DataFrame, num_levels: int, repartition: _RepartitionFn
) -> DataFrame:
    """Build the blocks of every level, storing cell values in the ``highs`` and ``lows`` arrays."""
    high_low_aggs = (F.max("high").alias("high"), F.min("low").alias("low"))
    cell, level = col("cell"), col("level")
    upper_cells = (
        cells.groupBy(*CONTRACT_DAY_KEY, _block_index(cell).alias("cell"))
        .agg(*high_low_aggs)
        .withColumn(
            "level", explode(lit(list(range(1, num_levels))).cast("array<int>"))
        )
        .withColumn("cell", call_function("shiftright", cell, (level - 1) * BLOCK_BITS))
        .groupBy(*CONTRACT_DAY_KEY, "level", "cell")
        .agg(*high_low_aggs)
    )
    sorted_cells = sort_array(collect_list(struct("cell", "high", "low")))
    all_cells = (
        cells.select(*CONTRACT_DAY_KEY, lit(0).alias("level"), "cell", "high", "low")
        .unionByName(upper_cells)
        .withColumn("block", _block_index(cell))
    )
    return (
        repartition(all_cells, _BLOCK_KEY)
        .groupBy(*_BLOCK_KEY)
        .agg(sorted_cells["high"].alias("highs"), sorted_cells["low"].alias("lows"))
    )


def _covering_block_slices(first: Column, last: Column, num_levels: int) -> Column:
    """Return the block slices covering cells ``first`` to ``last``; unused entries are null."""

    def build_slice(level: int, block: Column, first: Column, last: Column) -> Column:
        block_start = shiftleft(block, BLOCK_BITS)
        first = greatest(first, block_start)
        return struct(
            lit(level).alias("level"),
            block.alias("block"),
            (first - block_start + 1).cast("int").alias("offset"),
            least(last - first + 1, lit(2**BLOCK_BITS)).cast("int").alias("length"),
        )

    slices = []
    for level in range(num_levels):
        left = _block_index(first)
        right = _block_index(last)
        slices.append(when(first <= last, build_slice(level, left, first, last)))
        slices.append(when(left < right, build_slice(level, right, first, last)))
        first, last = left + 1, right - 1
    return array(*slices)


def _query_ranges(
    ranges: DataFrame,
    cells: DataFrame,
    num_levels: int,
    repartition: _RepartitionFn,
    join: _JoinFn,
) -> DataFrame:
    with_bounds = ranges
    for bound, time_column in [("first", "entered_at"), ("last", "exited_at")]:
        bound_struct = struct("cell", "fills", "fills_so_far").alias(bound)
        cell_lookup = cells.select(
            "contract", col("filled_at").alias(time_column), bound_struct
        )
        with_bounds = join(with_bounds, cell_lookup, ["contract", time_column])

    first, last = col("first"), col("last")
    slices = with_bounds.select(
        *ranges.columns,
        (last["fills_so_far"] - first["fills_so_far"] + first["fills"]).alias(
            "market_fills"
        ),
        inline(_covering_block_slices(first["cell"], last["cell"], num_levels)),
    )
    slice_extrema = join(
        slices, _pack_blocks(cells, num_levels, repartition), _BLOCK_KEY
    ).select(
        *ranges.columns,
        "market_fills",
        array_max(F.slice("highs", "offset", "length")).alias("high"),
        array_min(F.slice("lows", "offset", "length")).alias("low"),
    )
    return (
        repartition(slice_extrema, ranges.columns)
        .groupBy(*ranges.columns, "market_fills")
        .agg(F.max("high").alias("high_price"), F.min("low").alias("low_price"))
    )


def with_price_range(ranges: DataFrame, fills: DataFrame) -> DataFrame:
    """Add ``market_fills``, ``high_price`` and ``low_price`` to distinct ``ranges``.

    A range covers the merged ``fills`` of its contract and day from ``entered_at`` to ``exited_at``
    inclusive. Both bounds must match the timestamp of one of those fills.

    Join inputs are repartitioned according to the row count. In a skewed contract-day, too many
    ranges may read the same block, so those joins rely on adaptive query execution (AQE), which
    can split a hot key across tasks.
    """
    cells = materialize(
        transform_with_skew_handling(
            with_trade_date(fills), CONTRACT_DAY_KEY, _assign_cell_indexes
        )
    )
    max_cell_index, cell_count = cells.agg(
        null_to_zero(F.max("cell")), count("*")
    ).first()
    num_levels = max_cell_index.bit_length() // BLOCK_BITS + 1
    ranges = materialize(ranges)
    repartition = partial(deal_groups, row_count=cell_count + ranges.count())

    def repartition_and_join(
        left: DataFrame, right: DataFrame, keys: list[str]
    ) -> DataFrame:
        return repartition(left, keys).join(repartition(right, keys), keys)

    hot_groups = find_hot_groups(ranges, CONTRACT_DAY_KEY)
    if hot_groups is None:
        return _query_ranges(
            ranges, cells, num_levels, repartition, repartition_and_join
        )
    non_skewed_inputs = (anti_join(df, hot_groups.keys) for df in (ranges, cells))
    skewed_inputs = (semi_join(df, hot_groups.keys) for df in (ranges, cells))
    non_skewed = _query_ranges(
        *non_skewed_inputs, num_levels, repartition, repartition_and_join
    )
    return non_skewed.unionByName(
        _query_ranges(*skewed_inputs, num_levels, repartition, skew_join)
    )
