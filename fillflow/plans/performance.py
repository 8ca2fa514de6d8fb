"""Plans for account trading performance."""

from pyspark.sql import DataFrame, SparkSession

from fillflow.operators import performance, trip_reports
from fillflow.sources.tables import read_fills, read_table


def equity_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute daily P&L net of fees, running balance and drawdown per account."""
    accounts = read_table(spark, tables_dir, "accounts")
    return performance.equity_curve(read_fills(spark, tables_dir), accounts)


def rolling_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute trailing 30-day P&L, its volatility and the best day's contribution."""
    return performance.rolling_performance(read_fills(spark, tables_dir))


def monthly_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank all accounts by monthly P&L and include their rank in the previous month."""
    return performance.monthly_leaderboard(read_fills(spark, tables_dir))


def pnl_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll up volume, P&L and fees by month, asset class and product, with subtotals."""
    contract_specs = read_table(spark, tables_dir, "contract_specs")
    return performance.pnl_rollup(read_fills(spark, tables_dir), contract_specs)


def trip_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each account's win rate, profit factor, expectancy, best and worst P&L and median
    holding time.
    """
    return trip_reports.trip_scorecard(read_fills(spark, tables_dir))


def trip_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find streaks of three or more winning or losing trips."""
    return trip_reports.trip_streaks(read_fills(spark, tables_dir))


def drawdown_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find drawdowns in each account's cumulative trip P&L, with depth, trough and recovery."""
    return trip_reports.drawdown_episodes(read_fills(spark, tables_dir))


def pnl_by_entry_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate trip results by entry weekday and hour, with separate long and short columns."""
    return trip_reports.pnl_by_entry_hour(read_fills(spark, tables_dir))


def best_worst_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each account's three best and three worst trips per month."""
    return trip_reports.best_worst_trips(read_fills(spark, tables_dir))


def reentry_after_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each account's re-entry delay, trip size and P&L after losses and after wins."""
    return trip_reports.reentry_after_loss(read_fills(spark, tables_dir))
