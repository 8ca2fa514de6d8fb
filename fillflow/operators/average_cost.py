"""Realized profit at moving average cost.

The cost after a fill depends on the cost before it, a recurrence no window function can express.
The recurrence is linear, so a fill or any sequence of fills is an affine step with four
coefficients::

    cost after = cost_kept * cost before + cost_added
    realized   = proceeds - old_lots_closed * cost before

Two consecutive steps compose into one. Blocks of fills are reduced to steps in parallel, then
combined into daily steps. Only the daily steps of a position are scanned sequentially.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    col,
    collect_list,
    element_at,
    floor,
    inline,
    lit,
    max_by,
    signum,
    size,
    sort_array,
    struct,
    when,
)

from fillflow.functions.money import money_sum
from fillflow.operators.ledger import merge_fills
from fillflow.operators.lots import lots_closed, lots_opened
from fillflow.operators.ordered import GroupSorter, transform_with_skew_handling
from fillflow.operators.positions import with_point_value
from fillflow.operators.trips import track_position, position_before
from fillflow.schemas import ACCOUNT_CONTRACT_KEY

BLOCK_STEPS = 4096
"""Steps per block. Two levels of blocks reduce a day of 10^11 fills to about 6,000 steps."""

NEGLIGIBLE_PROFIT = 0.0001

_STEP_FIELDS = ("cost_kept", "cost_added", "proceeds", "old_lots_closed")


def _make_step(*values: Column | float) -> Column:
    fields = zip(values, _STEP_FIELDS, strict=True)
    return struct(*(lit(value).cast("double").alias(name) for value, name in fields))


def _fill_step() -> Column:
    price = col("price").cast("double")
    fill_weight = when(
        col("opened") > 0, col("opened") / F.abs("net_position")
    ).otherwise(0)
    signed_closed = col("closed") * signum(position_before())
    return _make_step(
        1 - fill_weight, fill_weight * price, signed_closed * price, signed_closed
    )


def _cost_after(step: Column, cost: Column) -> Column:
    return step["cost_kept"] * cost + step["cost_added"]


def _realized_pnl(step: Column, cost: Column) -> Column:
    return step["proceeds"] - step["old_lots_closed"] * cost


def _compose_steps(first: Column, second: Column) -> Column:
    return _make_step(
        second["cost_kept"] * first["cost_kept"],
        _cost_after(second, first["cost_added"]),
        first["proceeds"] + _realized_pnl(second, first["cost_added"]),
        first["old_lots_closed"] + second["old_lots_closed"] * first["cost_kept"],
    )


def _fold(steps: DataFrame, *block: Column) -> DataFrame:
    """Compose the steps of each day, or of each ``block`` within a day."""
    sorted_steps = sort_array(collect_list(struct("seq", "step")))["step"]
    return steps.groupBy(*ACCOUNT_CONTRACT_KEY, "trade_date", *block).agg(
        aggregate(sorted_steps, _make_step(1, 0, 0, 0), _compose_steps).alias("step"),
        max_by("net_position", "seq").alias("net_position"),
        F.max("seq").alias("seq"),
        money_sum("pnl").alias("pnl"),
    )


def _compute_daily_steps(fills: DataFrame, sorter: GroupSorter) -> DataFrame:
    steps = (
        track_position(merge_fills(fills), sorter)
        .rows.withColumns({"closed": lots_closed(), "opened": lots_opened()})
        .withColumn("step", _fill_step())
    )
    for block_size in (BLOCK_STEPS, BLOCK_STEPS**2):
        steps = _fold(steps, floor(col("seq") / block_size))
    return _fold(steps)


def average_cost_pnl(fills: DataFrame, contract_specs: DataFrame) -> DataFrame:
    """Compute daily closing position, cost, and realized and reported P&L per account-contract."""
    day_struct = struct("trade_date", "step", "net_position", "pnl")
    opening_costs = aggregate(
        col("days")["step"],
        array(lit(0.0)),
        lambda costs, step: array_append(
            costs, _cost_after(step, element_at(costs, -1))
        ),
    )
    daily_steps = (
        transform_with_skew_handling(fills, ACCOUNT_CONTRACT_KEY, _compute_daily_steps)
        .groupBy(*ACCOUNT_CONTRACT_KEY)
        .agg(sort_array(collect_list(day_struct)).alias("days"))
        .withColumn("cost", F.slice(opening_costs, 1, size("days")))
        .select(*ACCOUNT_CONTRACT_KEY, inline(arrays_zip("days", "cost")))
        .select(*ACCOUNT_CONTRACT_KEY, "days.*", "cost")
    )
    step, cost = col("step"), col("cost")
    realized = _realized_pnl(step, cost) * col("point_value")
    return with_point_value(daily_steps, contract_specs).select(
        *ACCOUNT_CONTRACT_KEY,
        "trade_date",
        "net_position",
        when(col("net_position") != 0, _cost_after(step, cost)).alias("average_cost"),
        when(F.abs(realized) < NEGLIGIBLE_PROFIT, 0.0)
        .otherwise(realized)
        .alias("realized_pnl"),
        col("pnl").alias("reported_pnl"),
    )
