"""Profit by day, month and product, including both open and closed round trips.

The windows here run over one row per account and day or month, so the date range bounds their size.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lag,
    lit,
    stddev_samp,
    unix_date,
    when,
)

from fillflow.functions.clock import period_start
from fillflow.functions.fills import fill_sum_aggregates, net_profit
from fillflow.functions.money import as_money, money_sum, safe_divide
from fillflow.joins import skew_join
from fillflow.operators.ledger import daily_totals, usable_fills
from fillflow.operators.percentiles import cumulative_counts
from fillflow.schemas import ACCOUNT_DAY_KEY
from fillflow.sources.scratch import materialize


def _account_date_window() -> WindowSpec:
    return Window.partitionBy("account_id").orderBy(unix_date("trade_date"))


def equity_curve(fills: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each account's daily totals, cumulative profit, balance and drawdown."""
    cumulative_window = _account_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_net = col("total_net")
    peak = greatest(F.max(total_net).over(cumulative_window), lit(0))
    return (
        daily_totals(fills)
        .withColumn("total_net", as_money(F.sum("net").over(cumulative_window)))
        .join(accounts.select("account_id", "start_balance"), "account_id", "left")
        .withColumn("balance", as_money(col("start_balance") + total_net))
        .withColumn("drawdown", as_money(peak - total_net))
        .drop("start_balance")
    )


def rolling_performance(fills: DataFrame, days: int = 30) -> DataFrame:
    """Return rolling metrics per account and trading day over the last ``days`` calendar days."""
    rolling_window = _account_date_window().rangeBetween(1 - days, Window.currentRow)
    net = col("net")
    trading_days = count("*").over(rolling_window)
    total_net = as_money(F.sum(net).over(rolling_window))
    return daily_totals(fills).select(
        *ACCOUNT_DAY_KEY,
        trading_days.alias("trading_days"),
        count_if(net > 0).over(rolling_window).alias("winning_days"),
        total_net.alias("total_net"),
        safe_divide(total_net, trading_days).alias("mean_net"),
        stddev_samp(net).over(rolling_window).alias("net_stddev"),
        when(
            total_net > 0, safe_divide(F.max(net).over(rolling_window), total_net)
        ).alias("best_day_share"),
    )


def monthly_leaderboard(fills: DataFrame) -> DataFrame:
    """Rank all accounts by each month's profit after fees. Ties get the same rank."""
    monthly_totals = materialize(
        daily_totals(fills)
        .groupBy(
            period_start(col("trade_date"), "month").alias("month_start"), "account_id"
        )
        .agg(
            money_sum("net").alias("net"),
            count("*").alias("trading_days"),
            count_if(col("net") > 0).alias("winning_days"),
        )
    )
    account_count = col("in_group")
    cumulative_count = col("at_most")
    ranks = cumulative_counts(monthly_totals, ["month_start"], "net").select(
        "month_start",
        "net",
        (account_count - cumulative_count + 1).alias("place"),
        safe_divide(cumulative_count - col("equal"), account_count).alias(
            "share_beaten"
        ),
    )
    account_window = Window.partitionBy("account_id").orderBy("month_start")
    has_previous_month = lag("month_start").over(account_window) == add_months(
        "month_start", -1
    )
    return skew_join(monthly_totals, ranks, ["month_start", "net"]).select(
        *monthly_totals.columns,
        "place",
        "share_beaten",
        when(has_previous_month, lag("place").over(account_window)).alias(
            "previous_place"
        ),
    )


def pnl_rollup(fills: DataFrame, contract_specs: DataFrame) -> DataFrame:
    """Sum volume, profit and fees by month, asset class and product, with subtotals and a total."""
    dimensions = ("trade_month", "asset_class", "product")
    trade_month = col("trade_date").cast("string").substr(1, len("yyyy-MM"))
    enriched_fills = (
        usable_fills(fills)
        .join(
            contract_specs.select("contract", "asset_class", "product"),
            "contract",
            "left",
        )
        .fillna("unknown", ["asset_class", "product"])
        .withColumn("trade_month", trade_month)
    )

    def is_rolled_up(dimension: str) -> Column:
        return col(dimension).isNull()

    grain = (
        when(is_rolled_up("trade_month"), "total")
        .when(is_rolled_up("asset_class"), "month")
        .when(is_rolled_up("product"), "asset_class")
        .otherwise("product")
    )
    return (
        # A rollup copies each row once per grain, so pre-aggregate the fills by account.
        enriched_fills.groupBy(*dimensions, "account_id")
        .agg(count("*").alias("fill_count"), *fill_sum_aggregates())
        .rollup(*dimensions)
        .agg(
            F.sum("fill_count").alias("fill_count"),
            count_distinct("account_id").alias("account_count"),
            *fill_sum_aggregates(),
        )
        .select(grain.alias("grain"), "*", net_profit().alias("net"))
        .fillna("all", dimensions)
    )
