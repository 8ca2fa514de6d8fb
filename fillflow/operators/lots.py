"""Lot tracking: match lots to their opening and closing fills."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    inline,
    least,
    lit,
    signum,
    struct,
    when,
)

from fillflow.functions.fills import is_buy, is_sell, is_trade
from fillflow.functions.money import money_sum, safe_divide, multiply_by_lots
from fillflow.operators.ledger import merge_fills
from fillflow.operators.ordered import (
    GroupSorter,
    running_count,
    running_max,
    running_sum,
    transform_with_skew_handling,
)
from fillflow.operators.positions import with_point_value
from fillflow.operators.trips import track_position, position_before
from fillflow.schemas import ACCOUNT_CONTRACT_KEY, FILL_ORDER


def lots_closed() -> Column:
    """Return the number of existing lots closed by a fill from ``track_position``."""
    prior_position = position_before()
    delta = col("signed_volume")
    is_opposite_side = signum(prior_position) * signum(delta) < 0
    return when(is_opposite_side, least(F.abs(prior_position), F.abs(delta))).otherwise(
        0
    )


def lots_opened() -> Column:
    """Return the lots opened by a fill from ``track_position``: its volume minus lots closed."""
    return F.abs("signed_volume") - lots_closed()


def _split_at_reversals(fills: DataFrame, sorter: GroupSorter) -> DataFrame:
    closed, opened = col("closed"), col("opened")
    starts_trip = (lots_opened() > 0) & (lots_opened() == F.abs("net_position"))
    numbered = (
        track_position(merge_fills(fills).filter(is_trade()), sorter)
        .accumulate(trips_started=running_count(starts_trip))
        .rows.withColumns({"closed": lots_closed(), "opened": lots_opened()})
    )

    def make_leg(is_entry: bool, lots: Column, trip_no: Column, pnl: Column) -> Column:
        fields = {
            "is_entry": lit(is_entry),
            "lots": lots,
            "trip_no": trip_no,
            "pnl": pnl,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    latest_trip_no = col("trips_started")
    exit_leg = make_leg(
        False, closed, latest_trip_no - (opened > 0).cast("bigint"), col("pnl")
    )
    entry_leg = make_leg(True, opened, latest_trip_no, when(closed == 0, col("pnl")))
    legs = numbered.select(
        *ACCOUNT_CONTRACT_KEY,
        *("filled_at", "side", "price", "volume", "fees"),
        inline(array(exit_leg, entry_leg)),
    ).filter(col("lots") > 0)

    is_entry = col("is_entry")
    lots = col("lots")
    fees = col("fees")
    is_unsplit = lots == col("volume")
    unsplit_fees = money_sum(when(is_unsplit, fees)).cast("double")
    prorated_fees = when(is_unsplit, 0.0).otherwise(
        safe_divide(fees, col("volume")) * lots
    )

    def total_lots(condition: Column) -> Column:
        return F.sum(when(condition, lots))

    def vwap(condition: Column) -> Column:
        turnover = F.sum(when(condition, multiply_by_lots(col("price"), lots)))
        return safe_divide(turnover, total_lots(condition))

    return (
        legs.groupBy(*ACCOUNT_CONTRACT_KEY, "trip_no")
        .agg(
            when(bool_or(is_entry & is_buy()), "Long")
            .otherwise("Short")
            .alias("trip_type"),
            F.min("filled_at").alias("entered_at"),
            F.max("filled_at").alias("exited_at"),
            total_lots(is_entry).alias("lots"),
            vwap(is_entry).alias("entry_price"),
            vwap(~is_entry).alias("exit_price"),
            money_sum("pnl").alias("pnl"),
            (unsplit_fees + F.sum(prorated_fees)).alias("fees"),
            (total_lots(is_entry) == total_lots(~is_entry)).alias("is_closed"),
        )
        .filter("is_closed")
        .drop("is_closed")
    )


def build_reversal_split_trips(fills: DataFrame) -> DataFrame:
    """Build closed, single-direction trips per contract with volume-weighted prices.

    A fill that reverses the position is split into an exit leg and an entry leg. All of its profit
    goes to the exit leg, because only closing realizes profit, and its fees are prorated by lots.
    """
    return transform_with_skew_handling(
        fills, ACCOUNT_CONTRACT_KEY, _split_at_reversals
    )


def _match_lots(fills: DataFrame, sorter: GroupSorter) -> DataFrame:
    """Number lots cumulatively per side and emit a match where buy and sell lot ranges overlap."""
    volume = col("volume")
    cumulative = sorter(merge_fills(fills).filter(is_trade()), *FILL_ORDER).accumulate(
        bought=running_sum(when(is_buy(), volume)),
        sold=running_sum(when(is_sell(), volume)),
    )
    end_lot = when(is_buy(), col("bought")).otherwise(col("sold"))
    fill = struct(end_lot.alias("end_lot"), "filled_at", "price")
    lot_ranges = cumulative.rows.select(
        *ACCOUNT_CONTRACT_KEY,
        "side",
        (end_lot - volume).alias("start_lot"),
        fill.alias("fill"),
    )
    buy, sell = col("buy"), col("sell")
    matched_lots = least(buy["end_lot"], sell["end_lot"]) - col("start_lot")
    is_match = buy.isNotNull() & sell.isNotNull() & (matched_lots > 0)
    return (
        sorter(lot_ranges, "start_lot", "side")
        .accumulate(
            buy=running_max(when(is_buy(), col("fill"))),
            sell=running_max(when(is_sell(), col("fill"))),
        )
        .accumulate(match_no=running_count(is_match))
        .rows.filter(is_match)
        .select(
            *ACCOUNT_CONTRACT_KEY, "match_no", matched_lots.alias("lots"), "buy", "sell"
        )
    )


def match_lots_fifo(fills: DataFrame, contract_specs: DataFrame) -> DataFrame:
    """Match bought and sold lots in FIFO order, returning one row per matched buy/sell pair."""
    buy, sell = col("buy"), col("sell")
    points = (sell["price"] - buy["price"]).cast("double") * col("lots")
    matches = transform_with_skew_handling(fills, ACCOUNT_CONTRACT_KEY, _match_lots)
    return with_point_value(matches, contract_specs).select(
        *ACCOUNT_CONTRACT_KEY,
        "match_no",
        "lots",
        buy["filled_at"].alias("bought_at"),
        buy["price"].alias("buy_price"),
        sell["filled_at"].alias("sold_at"),
        sell["price"].alias("sell_price"),
        when(buy["filled_at"] <= sell["filled_at"], "Long")
        .otherwise("Short")
        .alias("trip_type"),
        (points * col("point_value")).alias("gain"),
    )
