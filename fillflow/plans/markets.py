"""Plans for positions and prices across all accounts."""

from pyspark.sql import DataFrame, SparkSession

from fillflow.operators import market, positions
from fillflow.sources.tables import read_fills, read_table


def overnight_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each account's end-of-day positions, valued at the day's last price."""
    contract_specs = read_table(spark, tables_dir, "contract_specs")
    return positions.overnight_positions(read_fills(spark, tables_dir), contract_specs)


def mark_to_market_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each account's monthly realized and unrealized P&L with the broker's booked P&L."""
    contract_specs = read_table(spark, tables_dir, "contract_specs")
    return positions.monthly_statements(read_fills(spark, tables_dir), contract_specs)


def contract_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute end-of-day and peak intraday exposure in lots per contract, across all accounts."""
    return positions.contract_exposure(read_fills(spark, tables_dir))


def contract_price_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build five-minute price and volume bars per contract."""
    return market.build_price_bars(read_fills(spark, tables_dir))


def execution_vs_vwap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each account's execution prices with all other accounts' VWAP per contract-hour."""
    return market.execution_vs_vwap(read_fills(spark, tables_dir))


def trip_excursions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each trip's maximum favorable and adverse excursion (MFE and MAE)."""
    return market.trip_excursions(read_fills(spark, tables_dir))
