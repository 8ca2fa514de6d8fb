"""Reports on each account's closed trips. A trip is a win if its ``net`` is positive."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    hour,
    lit,
    row_number,
    struct,
    weekday,
    when,
)

from fillflow.functions.clock import period_start, seconds_between
from fillflow.functions.money import as_money, money_sum, safe_divide
from fillflow.operators.ordered import (
    GroupTransform,
    GroupSorter,
    preceding_max,
    group_count,
    running_count,
    running_sum,
    transform_with_skew_handling,
)
from fillflow.operators.trips import (
    TRIP_KEY,
    build_closed_trips,
    build_trips_with_previous,
)
from fillflow.schemas import ACCOUNT_KEY

_TRIP_ORDER = ("trade_date", "trip_no")


def _run_report_per_account(
    fills: DataFrame, report: GroupTransform, *columns: str
) -> DataFrame:
    trips = build_closed_trips(fills).select(*TRIP_KEY, "net", *columns)
    return transform_with_skew_handling(trips, ACCOUNT_KEY, report, sized_by=fills)


def _outcome(net: Column) -> Column:
    return when(net > 0, "win").when(net < 0, "loss").when(net == 0, "even")


def trip_scorecard(fills: DataFrame) -> DataFrame:
    """Compute each account's win rate, expectancy, best and worst P&L, profit factor and exact
    median holding time.
    """
    net = col("net")
    wins = count_if(net > 0)
    trip_count = count("*")
    gross_profit = money_sum(when(net > 0, net))
    gross_loss = -money_sum(when(net < 0, net))
    is_median_row = F.abs(2 * col("rank") - col("trips") - 1) <= 1
    middle_seconds = when(is_median_row, col("seconds"))

    def build_scorecard(trips: DataFrame, sorter: GroupSorter) -> DataFrame:
        return (
            sorter(trips, "seconds", *_TRIP_ORDER)
            .accumulate(rank=running_count(), trips=group_count())
            .rows.groupBy("account_id")
            .agg(
                trip_count.alias("trip_count"),
                wins.alias("wins"),
                count_if(net < 0).alias("losses"),
                safe_divide(wins, trip_count).alias("win_rate"),
                money_sum(net).alias("total_net"),
                safe_divide(money_sum(net), trip_count).alias("mean_net"),
                F.max(net).alias("best_net"),
                F.min(net).alias("worst_net"),
                safe_divide(gross_profit, gross_loss).alias("profit_factor"),
                safe_divide(F.sum(middle_seconds), count(middle_seconds)).alias(
                    "median_seconds"
                ),
            )
        )

    return _run_report_per_account(fills, build_scorecard, "seconds")


def trip_streaks(fills: DataFrame, min_length: int = 3) -> DataFrame:
    """Find streaks of at least ``min_length`` wins or losses. A breakeven trip ends a streak."""
    outcome = _outcome(col("net"))
    is_run_start = ~outcome.eqNullSafe(_outcome(col("previous.net")))

    def find_streaks(trips: DataFrame, sorter: GroupSorter) -> DataFrame:
        streaks = (
            sorter(trips, *_TRIP_ORDER)
            .accumulate(previous=preceding_max(struct(*_TRIP_ORDER, "net")))
            .accumulate(run_no=running_count(is_run_start))
            .rows.filter(col("net") != 0)
            .groupBy("account_id", "run_no", outcome.alias("outcome"))
            .agg(
                count("*").alias("trip_count"),
                money_sum("net").alias("net"),
                F.min("entered_at").alias("started_at"),
                F.max("exited_at").alias("ended_at"),
            )
            .filter(col("trip_count") >= min_length)
        )
        return sorter(streaks, "run_no").accumulate(streak_no=running_count()).rows

    return _run_report_per_account(
        fills, find_streaks, "entered_at", "exited_at"
    ).select(
        "account_id",
        "streak_no",
        "outcome",
        "trip_count",
        "net",
        "started_at",
        "ended_at",
    )


def drawdown_episodes(fills: DataFrame) -> DataFrame:
    """Find each run of trips during which an account's cumulative P&L was below its prior peak."""
    cumulative_pnl = col("total")
    exited_at = col("exited_at")
    drawdown = as_money(
        greatest("earlier_peak", cumulative_pnl, lit(0)) - cumulative_pnl
    )
    is_in_drawdown = drawdown > 0
    was_in_drawdown = cumulative_pnl - col("net") < greatest("earlier_peak", lit(0))
    trough = F.min(struct((-drawdown).alias("level"), exited_at))

    def find_episodes(trips: DataFrame, sorter: GroupSorter) -> DataFrame:
        return (
            sorter(trips, *_TRIP_ORDER)
            .accumulate(total=running_sum("net"))
            .accumulate(earlier_peak=preceding_max(cumulative_pnl))
            .accumulate(episode_no=running_count(is_in_drawdown & ~was_in_drawdown))
            .rows.filter(is_in_drawdown | was_in_drawdown)
            .groupBy("account_id", "episode_no")
            .agg(
                count_if(is_in_drawdown).alias("trip_count"),
                F.max(drawdown).alias("depth"),
                F.min(exited_at).alias("started_at"),
                trough["exited_at"].alias("trough_at"),
                F.max(when(~is_in_drawdown, exited_at)).alias("recovered_at"),
            )
        )

    return _run_report_per_account(fills, find_episodes, "exited_at")


def pnl_by_entry_hour(fills: DataFrame) -> DataFrame:
    """Aggregate trips, wins and P&L by entry weekday (Monday is 1) and hour, split by direction."""
    net = col("net")
    is_short = col("trip_type") == "Short"
    directions = {"long": ~is_short, "short": is_short}.items()
    return (
        build_closed_trips(fills)
        .groupBy(
            "account_id",
            (weekday("trade_date") + 1).alias("entry_weekday"),
            hour("entered_at").alias("entry_hour"),
        )
        .agg(
            *(count_if(cond).alias(f"{name}_trips") for name, cond in directions),
            *(
                count_if(cond & (net > 0)).alias(f"{name}_wins")
                for name, cond in directions
            ),
            *(
                money_sum(when(cond, net)).alias(f"{name}_net")
                for name, cond in directions
            ),
        )
    )


def best_worst_trips(fills: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each account's largest wins and losses per month; ties go to the earlier trip.

    Spark applies the ``top_n`` limit to each list within every task before the shuffle.
    """
    partition_key = ("account_id", "month_start", "list_name")
    rank_window = Window.partitionBy(*partition_key).orderBy(
        F.abs("net").desc(), *_TRIP_ORDER
    )
    return (
        build_closed_trips(fills)
        .filter(col("net") != 0)
        .withColumn("month_start", period_start(col("trade_date"), "month"))
        .withColumn("list_name", when(col("net") > 0, "best").otherwise("worst"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            *partition_key,
            "place",
            *_TRIP_ORDER,
            col("last_contract").alias("contract"),
            "net",
        )
    )


def reentry_after_loss(fills: DataFrame) -> DataFrame:
    """Summarize each account's re-entry delay, size and P&L by previous same-day trip outcome."""
    previous = col("previous")
    reentry_delay = seconds_between(previous["exited_at"], col("entered_at"))
    return (
        build_trips_with_previous(fills, "entered_at", "exited_at", "trip_size", "net")
        .filter(previous.isNotNull())
        .groupBy("account_id", _outcome(previous["net"]).alias("previous_outcome"))
        .agg(
            count("*").alias("trip_count"),
            count_if(col("net") > 0).alias("wins"),
            money_sum("net").alias("total_net"),
            count_if(col("trip_size") > previous["trip_size"]).alias("larger_count"),
            safe_divide(F.sum(reentry_delay), count("*")).alias("mean_pause_seconds"),
        )
    )
