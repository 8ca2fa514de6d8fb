"""Plans for building, refreshing, archiving and reconciling the daily ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, when

from fillflow.functions.clock import period_start
from fillflow.functions.fills import fill_sum_aggregates
from fillflow.jobs.imports import import_csv_files
from fillflow.jobs.ledger import build_ledger, load_in_batches, refresh_ledger
from fillflow.operators import ledger
from fillflow.plans.shared import download_folder, merged_rows, stored_ledger
from fillflow.schemas import ACCOUNT_DAY_KEY, MERGED_VALUE_COLUMNS
from fillflow.sources.ledger import Ledger
from fillflow.sources.replay import replay_export
from fillflow.sources.scratch import scratch_folder
from fillflow.sources.tables import read_fills, read_table, with_numeric_account


def daily_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the ledger from a CSV export, merging partial fills and partitioning by day."""
    scratch_dir = scratch_folder(spark, "ledger")
    replay_export(read_fills(spark, tables_dir), f"{scratch_dir}/export")
    build_ledger(spark, f"{scratch_dir}/export", f"{scratch_dir}/ledger")
    return merged_rows(Ledger(spark, f"{scratch_dir}/ledger").read())


def import_csv_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the ledger from overlapping CSV files, using the latest file for each account-day."""
    paths = download_folder(spark, tables_dir), scratch_folder(spark, "ledger")
    provenance_columns = (
        col("fill_count").alias("line_count"),
        "file_id",
        "superseded_files",
    )
    imported = with_numeric_account(import_csv_files(spark, *paths).rows)
    return imported.select(*ACCOUNT_DAY_KEY, *MERGED_VALUE_COLUMNS, *provenance_columns)


def ledger_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overwrite the refetched account-days and return the updated ledger."""
    ledger_table = stored_ledger(spark, tables_dir)
    refresh_ledger(
        read_table(spark, tables_dir, "refetched_fills"), ledger_table.folder.path
    )
    return merged_rows(ledger_table.read())


def ledger_incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert fills in batches, one per quarter of arrivals, and return the resulting ledger."""
    ledger_table = load_in_batches(
        read_fills(spark, tables_dir), scratch_folder(spark, "ledger")
    )
    return ledger_table.read().select(
        *ACCOUNT_DAY_KEY,
        *MERGED_VALUE_COLUMNS,
        "fill_count",
        "first_batch",
        "last_batch",
    )


def ledger_monthly_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive completed months and return each account's totals per stored period."""
    ledger_table = stored_ledger(spark, tables_dir)
    ledger_table.archive_finished_months()
    grain = col("stored_by")
    trade_date = col("trade_date")
    start_date = when(grain == "month", period_start(trade_date, "month")).otherwise(
        trade_date
    )
    return (
        with_numeric_account(ledger_table.read())
        .groupBy(
            "account_id", grain.alias("period_kind"), start_date.alias("period_start")
        )
        .agg(
            count("*").alias("row_count"),
            count_distinct(trade_date).alias("day_count"),
            *fill_sum_aggregates(),
        )
    )


def daily_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List each account's ledger days with their labels and row counts."""
    return ledger.build_daily_manifest(read_fills(spark, tables_dir))


def ledger_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the merged fills that the refetched export adds, removes or changes."""
    refetched = read_table(spark, tables_dir, "refetched_fills")
    return ledger.find_restatements(read_fills(spark, tables_dir), refetched)
