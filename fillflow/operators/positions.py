"""Positions per account and contract, carried forward across days."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lag,
    lead,
    lit,
    posexplode,
    row_number,
    sequence,
    struct,
    when,
)

from fillflow.functions.clock import period_start
from fillflow.functions.fills import is_buy, net_profit, signed_volume
from fillflow.functions.money import (
    HIGH_PRECISION_DECIMAL,
    money_sum,
    null_to_zero,
    multiply_by_lots,
    points_to_money,
    integer_sum,
)
from fillflow.joins import skew_join
from fillflow.operators.ledger import usable_fills, with_trade_date
from fillflow.operators.ordered import (
    GroupSorter,
    running_sum,
    transform_with_skew_handling,
)
from fillflow.schemas import ACCOUNT_CONTRACT_KEY, CONTRACT_DAY_KEY
from fillflow.sources.scratch import materialize


def with_point_value(rows: DataFrame, contract_specs: DataFrame) -> DataFrame:
    """Add the contract's ``point_value`` as a double; null if it is not in ``contract_specs``."""
    point_values = contract_specs.select("contract", col("point_value").cast("double"))
    return rows.join(point_values, "contract", "left")


def _last_price() -> Column:
    return F.max(struct("filled_at", "price"))["price"]


def current_positions(fills: DataFrame) -> DataFrame:
    """Return lots traded, net position, profit and last fill per account and contract."""
    return (
        usable_fills(fills)
        .groupBy(*ACCOUNT_CONTRACT_KEY)
        .agg(
            integer_sum(when(is_buy(), col("volume"))).alias("bought_lots"),
            integer_sum(when(~is_buy(), col("volume"))).alias("sold_lots"),
            F.sum(signed_volume()).alias("net_position"),
            money_sum(net_profit()).alias("net"),
            F.max("filled_at").alias("last_at"),
            _last_price().alias("last_price"),
        )
    )


def overnight_positions(fills: DataFrame, contract_specs: DataFrame) -> DataFrame:
    """Return end-of-day open positions for each day a contract traded, marked to its last price.

    A position is computed only for the days on which its account traded and then forward-filled
    over the contract's trading days until the next trade, so the cost scales with the output size.
    """
    fills = usable_fills(fills)
    contract_window = Window.partitionBy("contract")
    calendar = materialize(
        fills.groupBy(*CONTRACT_DAY_KEY)
        .agg(_last_price().alias("mark_price"))
        .withColumn("day_no", row_number().over(contract_window.orderBy("trade_date")))
        .withColumn("last_day_no", F.max("day_no").over(contract_window))
    )
    position_window = Window.partitionBy(*ACCOUNT_CONTRACT_KEY).orderBy("day_no")
    held_until = coalesce(lead("day_no").over(position_window) - 1, "last_day_no")
    changes = fills.groupBy("account_id", *CONTRACT_DAY_KEY).agg(
        F.sum(signed_volume()).alias("change")
    )
    holdings = (
        skew_join(changes, calendar, CONTRACT_DAY_KEY)
        .select(
            *ACCOUNT_CONTRACT_KEY,
            F.sum("change").over(position_window).alias("net_position"),
            col("trade_date").alias("last_traded_on"),
            "day_no",
            held_until.alias("held_until"),
        )
        .filter(col("net_position") != 0)
        .withColumn("day_no", explode(sequence("day_no", "held_until")))
    )
    points = multiply_by_lots(col("mark_price"), col("net_position")).cast("double")
    mark_prices = with_point_value(calendar, contract_specs)
    return skew_join(holdings, mark_prices, ["contract", "day_no"]).select(
        *ACCOUNT_CONTRACT_KEY,
        "trade_date",
        "net_position",
        "last_traded_on",
        "mark_price",
        (points * col("point_value")).alias("market_value"),
    )


def _monthly_holdings(fills: DataFrame, contract_specs: DataFrame) -> DataFrame:
    """Return each position's month-end ``value`` whenever it or its mark price may have changed.

    ``traded`` holds the month's trade totals, or null if the account did not trade the contract.
    """
    contract_month_key = ["contract", "month_start"]
    contract_window = Window.partitionBy("contract")
    fills = usable_fills(fills).withColumn(
        "month_start", period_start(col("filled_at"), "month")
    )
    mark_prices = materialize(
        fills.groupBy(*contract_month_key)
        .agg(_last_price().alias("mark_price"))
        .join(contract_specs.select("contract", "point_value"), "contract")
        .withColumn(
            "month_no", row_number().over(contract_window.orderBy("month_start"))
        )
        .withColumn("last_month_no", F.max("month_no").over(contract_window))
    )
    net_cost_points = money_sum(multiply_by_lots(col("price"), signed_volume()))
    reported_totals = (money_sum(name).alias(name) for name in ("fees", "pnl"))
    totals = struct(net_cost_points.alias("paid"), *reported_totals)
    changes = fills.groupBy("account_id", *contract_month_key).agg(
        F.sum(signed_volume()).alias("change"), totals.alias("traded")
    )
    position_window = Window.partitionBy(*ACCOUNT_CONTRACT_KEY).orderBy("month_no")
    held_until = coalesce(lead("month_no").over(position_window) - 1, "last_month_no")
    last_month = when(col("lots") != 0, col("held_until")).otherwise(col("month_no"))
    months = posexplode(sequence("month_no", last_month)).alias(
        "months_held", "month_no"
    )
    holdings = (
        skew_join(changes, mark_prices, contract_month_key)
        .withColumns(
            {"lots": F.sum("change").over(position_window), "held_until": held_until}
        )
        .select(*ACCOUNT_CONTRACT_KEY, "lots", "traded", months)
        .withColumn("traded", when(col("months_held") == 0, col("traded")))
    )
    market_value = points_to_money(
        multiply_by_lots(col("mark_price"), col("lots")), col("point_value")
    )
    return skew_join(holdings, mark_prices, ["contract", "month_no"]).withColumn(
        "value", market_value
    )


def monthly_statements(fills: DataFrame, contract_specs: DataFrame) -> DataFrame:
    """Return each account's monthly mark-to-market P&L for the contracts in ``contract_specs``.

    A contract's mark price is its latest fill price across all accounts. An account gets a
    statement for each month in which it trades, or any account trades a contract that it holds.
    """
    position_window = Window.partitionBy(*ACCOUNT_CONTRACT_KEY).orderBy("month_no")
    revaluation = col("value") - null_to_zero(lag("value").over(position_window))

    def sum_as_decimal(amount: Column) -> Column:
        return null_to_zero(F.sum(amount)).cast(HIGH_PRECISION_DECIMAL)

    monthly_totals = (
        _monthly_holdings(fills, contract_specs)
        .withColumn("revaluation", revaluation)
        .groupBy("account_id", "month_start")
        .agg(
            sum_as_decimal(col("revaluation")).alias("revaluation"),
            sum_as_decimal(
                -points_to_money(col("traded.paid"), col("point_value"))
            ).alias("cash_flow"),
            money_sum("traded.fees").alias("fees"),
            money_sum("traded.pnl").alias("reported_pnl"),
        )
    )
    cumulative_window = Window.partitionBy("account_id").orderBy("month_start")
    value_change = col("revaluation")
    closing_value = (
        F.sum("revaluation").over(cumulative_window).cast(HIGH_PRECISION_DECIMAL)
    )
    return monthly_totals.select(
        "account_id",
        "month_start",
        (closing_value - value_change).cast("double").alias("opening_value"),
        closing_value.cast("double").alias("closing_value"),
        col("cash_flow").cast("double"),
        "fees",
        "reported_pnl",
        (value_change + col("cash_flow") - col("fees"))
        .cast("double")
        .alias("net_gain"),
    )


_EXPOSURES = {
    "long_lots": lambda position: greatest(position, lit(0)),
    "short_lots": lambda position: greatest(-position, lit(0)),
    "holders": lambda position: (position != 0).cast("bigint"),
}


def _sum_exposures() -> list[Column]:
    return [F.sum(name).alias(name) for name in _EXPOSURES]


def _compute_exposure_changes(fills: DataFrame, sort_groups: GroupSorter) -> DataFrame:
    """Compute the change in each exposure metric per account, contract and fill timestamp."""
    timestamp_totals = (
        usable_fills(fills)
        .groupBy(*ACCOUNT_CONTRACT_KEY, "trade_date", "filled_at")
        .agg(F.sum(signed_volume()).alias("change"))
    )
    position_after = col("position")
    position_before = position_after - col("change")
    positions = (
        sort_groups(timestamp_totals, "filled_at")
        .accumulate(position=running_sum("change"))
        .rows
    )
    changes = (
        (metric(position_after) - metric(position_before)).alias(name)
        for name, metric in _EXPOSURES.items()
    )
    return positions.select(*CONTRACT_DAY_KEY, "filled_at", *changes)


def _aggregate_daily_exposure_changes(
    changes: DataFrame, sort_groups: GroupSorter
) -> DataFrame:
    """Sum exposure changes per contract and day, with the peak intraday ``rise`` in gross lots."""
    timestamp_totals = changes.groupBy(*CONTRACT_DAY_KEY, "filled_at").agg(
        *_sum_exposures()
    )
    gross_change = col("long_lots") + col("short_lots")
    peak = F.min(struct((-col("rise")).alias("fall"), "filled_at"))
    return (
        sort_groups(timestamp_totals, "filled_at")
        .accumulate(rise=running_sum(gross_change))
        .rows.groupBy(*CONTRACT_DAY_KEY)
        .agg(
            *_sum_exposures(),
            F.max("rise").alias("rise"),
            peak["filled_at"].alias("peak_at"),
        )
    )


def contract_exposure(fills: DataFrame) -> DataFrame:
    """Return each contract's total end-of-day long and short lots and intraday peak gross lots.

    Only changes are summed, so an account adds no work on days when it does not trade.
    """
    fills = with_trade_date(fills)
    changes = transform_with_skew_handling(
        fills, ACCOUNT_CONTRACT_KEY, _compute_exposure_changes
    )
    daily_changes = transform_with_skew_handling(
        changes, CONTRACT_DAY_KEY, _aggregate_daily_exposure_changes, sized_by=fills
    )
    cumulative_window = Window.partitionBy("contract").orderBy("trade_date")
    gross_change = col("long_lots") + col("short_lots")
    opening_gross_lots = F.sum(gross_change).over(cumulative_window) - gross_change
    return daily_changes.select(
        *CONTRACT_DAY_KEY,
        *(F.sum(name).over(cumulative_window).alias(name) for name in _EXPOSURES),
        (opening_gross_lots + col("rise")).alias("peak_lots"),
        "peak_at",
    )
