"""Plans for approximate aggregates, samples and confidence intervals."""

from pyspark.sql import DataFrame, SparkSession

from fillflow.jobs.estimates import store_account_sketches, write_audit_sample
from fillflow.operators import estimates
from fillflow.operators.ledger import daily_totals
from fillflow.sources.scratch import scratch_folder
from fillflow.sources.tables import read_fills


def approx_active_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate distinct accounts per contract by day, week and month from stored daily sketches."""
    sketch_dir = scratch_folder(spark, "sketches")
    return estimates.estimate_active_accounts(
        store_account_sketches(read_fills(spark, tables_dir), sketch_dir)
    )


def approx_dominant_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find accounts that make up at least 2% of a contract's volume."""
    return estimates.find_dominant_accounts(read_fills(spark, tables_dir))


def approx_trip_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate quantiles of trip P&L and holding time per contract, including the tails."""
    return estimates.estimate_trip_quantiles(read_fills(spark, tables_dir))


def account_day_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return totals for a deterministic 10% sample of account-days, storing its fills for audit."""
    sample = write_audit_sample(
        read_fills(spark, tables_dir), scratch_folder(spark, "audit")
    )
    return daily_totals(sample).drop("pnl", "fees")


def bootstrap_trip_expectancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bootstrap a 90% confidence interval for each account's mean P&L per trip."""
    return estimates.bootstrap_expectancy(read_fills(spark, tables_dir))
