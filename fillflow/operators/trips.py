"""Round trips: sequences of fills from one flat (zero) position to the next.

Position tracking uses two running totals. The position is the running sum of signed volume, and a
fill's trip number is one plus the number of earlier fills that left the position flat.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    datediff,
    lit,
    max_by,
    struct,
    when,
)

from fillflow.functions.clock import format_time, seconds_between
from fillflow.functions.fills import is_buy, is_sell, net_profit, signed_volume
from fillflow.functions.money import money_sum, safe_divide, round_money
from fillflow.operators.ledger import merge_fills, usable_fills, with_trade_date
from fillflow.operators.ordered import (
    GroupSorter,
    OrderedGroups,
    preceding_max,
    group_count,
    running_count,
    running_sum,
    transform_with_skew_handling,
)
from fillflow.schemas import (
    ACCOUNT_CONTRACT_KEY,
    ACCOUNT_DAY_KEY,
    FILL_ORDER,
    FILL_VALUE_COLUMNS,
)

TRIP_KEY = (*ACCOUNT_DAY_KEY, "trip_no")


def track_position(
    merged: DataFrame, sorter: GroupSorter, *tiebreakers: str
) -> OrderedGroups:
    """Order merged fills and add ``signed_volume``, ``seq`` and the ``net_position`` after each."""
    signed = merged.withColumn("signed_volume", signed_volume())
    return sorter(signed, *FILL_ORDER, *tiebreakers).accumulate(
        seq=running_count(), net_position=running_sum("signed_volume")
    )


def position_before() -> Column:
    """Return the net position before each fill in the output of :func:`track_position`."""
    return col("net_position") - col("signed_volume")


def _number_trips(positions: OrderedGroups) -> DataFrame:
    is_flat = col("net_position") == 0
    trip_no = col("flats_so_far") + (~is_flat).cast("bigint")
    return (
        positions.accumulate(
            flats_so_far=running_count(is_flat), flats=group_count(is_flat)
        )
        .rows.withColumns(
            {
                "is_flat": is_flat,
                "trip_no": trip_no,
                "is_closed": trip_no <= col("flats"),
            }
        )
        .drop("flats_so_far", "flats")
    )


def _assign_trips(fills: DataFrame, sorter: GroupSorter) -> DataFrame:
    return _number_trips(track_position(merge_fills(fills), sorter))


def compute_running_position(
    fills: DataFrame, scope: Sequence[str] = ACCOUNT_DAY_KEY
) -> DataFrame:
    """Return each merged fill with its sequence number, resulting position and trip number.

    The position starts at 0 in each ``scope``. A trip ends only when the position is exactly 0;
    a fill that reverses the position through 0 does not end it.
    """
    return transform_with_skew_handling(with_trade_date(fills), scope, _assign_trips)


def _mean_price(side_filter: Column) -> Column:
    price = when(side_filter, col("price"))
    return safe_divide(F.sum(price), count(price))


def _build_trips(
    fills: DataFrame, sorter: GroupSorter, scope: Sequence[str]
) -> DataFrame:
    return _aggregate_trips(_assign_trips(fills, sorter), scope)


def _aggregate_trips(trip_fills: DataFrame, scope: Sequence[str]) -> DataFrame:
    is_first = position_before() == 0
    position = col("net_position")
    return trip_fills.groupBy(*scope, "trip_no").agg(
        bool_or("is_flat").alias("is_closed"),
        when(bool_or(is_first & is_sell()), "Short")
        .otherwise("Long")
        .alias("trip_type"),
        F.max(when(is_first, col("contract"))).alias("first_contract"),
        F.max(when(is_first, col("price"))).alias("first_price"),
        F.max(when(is_first, col("volume"))).alias("first_volume"),
        max_by("contract", "seq").alias("last_contract"),
        F.min("filled_at").alias("entered_at"),
        F.max("filled_at").alias("exited_at"),
        seconds_between(F.min("filled_at"), F.max("filled_at")).alias("seconds"),
        count("*").alias("row_count"),
        F.sum("fill_count").alias("fill_count"),
        F.sum("volume").alias("trip_size"),
        F.sum("signed_volume").alias("net_position"),
        _mean_price(is_buy()).alias("mean_buy_price"),
        _mean_price(is_sell()).alias("mean_sell_price"),
        money_sum(net_profit()).alias("net"),
        (F.min("contract") != F.max("contract")).alias("mixes_contracts"),
        ((F.min(position) < 0) & (F.max(position) > 0)).alias("reverses"),
    )


def build_all_trips(
    fills: DataFrame, scope: Sequence[str] = ACCOUNT_DAY_KEY
) -> DataFrame:
    """Return one row of unrounded metrics per trip, including any open trip that ends a ``scope``.

    The default scope tracks one position across all contracts and resets it daily.
    ``ACCOUNT_CONTRACT_KEY`` tracks one position per contract and carries it overnight.
    """
    return transform_with_skew_handling(
        with_trade_date(fills), scope, partial(_build_trips, scope=scope)
    )


def build_closed_trips(
    fills: DataFrame, scope: Sequence[str] = ACCOUNT_DAY_KEY
) -> DataFrame:
    """Return the trips from :func:`build_all_trips` whose position returned to 0."""
    return build_all_trips(fills, scope).filter("is_closed")


def build_trips_with_previous(fills: DataFrame, *columns: str) -> DataFrame:
    """Return each closed trip's key and ``columns``, plus the day's prior trip as ``previous``."""

    def add_previous_trip(df: DataFrame, sorter: GroupSorter) -> DataFrame:
        trips = _build_trips(df, sorter, ACCOUNT_DAY_KEY).filter("is_closed")
        trips = trips.select(*TRIP_KEY, *columns)
        previous = preceding_max(struct("trip_no", *columns))
        return sorter(trips, "trip_no").accumulate(previous=previous).rows

    return transform_with_skew_handling(
        with_trade_date(fills), ACCOUNT_DAY_KEY, add_previous_trip
    )


def entry_and_exit_prices(directional: bool) -> tuple[Column, Column]:
    """Return a trip's entry and exit prices as unweighted means over its merged fills.

    The classic summary reports sells as the entry and buys as the exit, even for long trips.
    ``directional`` swaps the two for long trips.
    """
    sell_price = col("mean_sell_price")
    buy_price = col("mean_buy_price")
    if not directional:
        return sell_price, buy_price
    is_long = col("trip_type") == "Long"
    return when(is_long, buy_price).otherwise(sell_price), when(
        is_long, sell_price
    ).otherwise(buy_price)


def summarize_round_trips(
    fills: DataFrame, directional_prices: bool = False
) -> DataFrame:
    """Build the trade summary: the closed trips of each account-day, formatted for display.

    ``trip_size`` counts both sides, so buying two lots and selling them gives 4. ``contract``
    comes from the closing fill, and ``pnl`` is net of fees.
    """
    return build_closed_trips(fills).select(
        *TRIP_KEY, *_format_summary_columns(directional_prices)
    )


def summarize_file_round_trips(
    lines: DataFrame, directional_prices: bool = False
) -> DataFrame:
    """Like :func:`summarize_round_trips`, but over each file's unmerged lines, across its dates."""
    scope = ("account_id", "file_id")

    def build_file_trips(df: DataFrame, sorter: GroupSorter) -> DataFrame:
        fills = usable_fills(df).withColumn("fill_count", lit(1))
        return _aggregate_trips(
            _number_trips(track_position(fills, sorter, "line_no")), scope
        )

    trips = transform_with_skew_handling(
        lines.select(*scope, "line_no", *FILL_VALUE_COLUMNS), scope, build_file_trips
    )
    return trips.filter("is_closed").select(
        *scope, "trip_no", *_format_summary_columns(directional_prices)
    )


def _format_summary_columns(directional_prices: bool) -> list[Column]:
    entry_price, exit_price = entry_and_exit_prices(directional_prices)
    return [
        col("last_contract").alias("contract"),
        col("trip_type"),
        format_time(col("entered_at")).alias("entered_at"),
        format_time(col("exited_at")).alias("exited_at"),
        col("trip_size"),
        round_money(entry_price).alias("entry_price"),
        round_money(exit_price).alias("exit_price"),
        round_money(col("net")).alias("pnl"),
    ]


def summarize_contract_round_trips(fills: DataFrame) -> DataFrame:
    """Summarize closed trips per contract with directional prices, carrying positions overnight."""
    entry_price, exit_price = entry_and_exit_prices(directional=True)
    return build_closed_trips(fills, ACCOUNT_CONTRACT_KEY).select(
        *ACCOUNT_CONTRACT_KEY,
        "trip_no",
        "trip_type",
        "entered_at",
        "exited_at",
        datediff("exited_at", "entered_at").alias("nights"),
        "trip_size",
        entry_price.alias("entry_price"),
        exit_price.alias("exit_price"),
        "net",
    )


def summarize_open_trips(fills: DataFrame) -> DataFrame:
    """Summarize trips still open at the end of each day, which the trade summary excludes."""
    return (
        build_all_trips(fills)
        .filter(~col("is_closed"))
        .select(
            *ACCOUNT_DAY_KEY,
            "net_position",
            "trip_type",
            col("last_contract").alias("contract"),
            "entered_at",
            col("exited_at").alias("last_at"),
            "row_count",
            "trip_size",
            "net",
        )
    )


def diff_trips(old_trips: DataFrame, new_trips: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes that turn ``old_trips`` into ``new_trips``."""

    def select_for_diff(alias: str, trips: DataFrame) -> DataFrame:
        compared_values = struct("entered_at", "exited_at", "trip_size", "net")
        return trips.select(*TRIP_KEY, compared_values.alias(alias))

    old, new = col("old"), col("new")
    change_kind = (
        when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    return (
        select_for_diff("old", old_trips)
        .join(select_for_diff("new", new_trips), list(TRIP_KEY), "full")
        .filter(~old.eqNullSafe(new))
        .select(
            *TRIP_KEY,
            change_kind.alias("change_kind"),
            old["trip_size"].alias("old_size"),
            new["trip_size"].alias("new_size"),
            old["net"].alias("old_net"),
            new["net"].alias("new_net"),
        )
    )
