"""Data quality checks for missing, invalid, late and misleading data."""

from pyspark.sql import DataFrame, SparkSession

from fillflow.operators import market, quality
from fillflow.sources.tables import read_fills, read_table


def validate_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return fills that are missing required fields, with the names of those fields."""
    return quality.find_incomplete_fills(read_fills(spark, tables_dir))


def timestamp_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each account's raw timestamps by the reason a strict conversion would fail."""
    return quality.audit_timestamps(read_table(spark, tables_dir, "raw_fills"))


def fill_rule_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count fills that conflict with the contract and account lookup tables, by account and rule."""
    contract_specs = read_table(spark, tables_dir, "contract_specs")
    accounts = read_table(spark, tables_dir, "accounts")
    return quality.count_rule_violations(
        read_fills(spark, tables_dir), contract_specs, accounts
    )


def price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return fills that deviate by more than 10% from the contract's daily price across accounts."""
    return market.find_price_outliers(read_fills(spark, tables_dir))


def late_fill_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report late and out-of-order fill arrivals for each trading day."""
    return quality.late_fill_report(read_fills(spark, tables_dir))


def ledger_control_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile each account's row counts and PnL across dropped, closed-trip and open fills."""
    return quality.compute_control_totals(read_fills(spark, tables_dir))


def misleading_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return summary trips that mix contracts, reverse direction or ignore a carried-over position."""
    return quality.find_misleading_trips(read_fills(spark, tables_dir))
