"""Streaming jobs run by replaying a table as a file stream. Each returns its final output table."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from fillflow.functions.fills import fill_sum_aggregates
from fillflow.sources.replay import replay_arrivals, replay_downloads
from fillflow.sources.scratch import scratch_folder
from fillflow.sources.tables import read_fills, read_table, with_numeric_account
from fillflow.streaming.base import StreamJob
from fillflow.streaming.books import LedgerStream, PositionStream, RoundTripStream
from fillflow.streaming.ingest import (
    FetchCompletionStream,
    NormalizeStream,
    OrganizeStream,
)
from fillflow.streaming.monitors import (
    ContractFlowStream,
    LossAlertStream,
    SessionStream,
)

REPLAY_BATCHES = 2
"""Number of micro-batches per replay. Results do not depend on this value."""


def _replay(
    job: StreamJob, rows: DataFrame, arrival_column: str = "loaded_at"
) -> DataFrame:
    folder = scratch_folder(job.spark, "arrivals")
    files_per_batch = job.spark.sparkContext.defaultParallelism
    replay_arrivals(rows, folder, arrival_column, files_per_batch * REPLAY_BATCHES)
    return job.catch_up(folder, files_per_batch)


def stream_normalize_fills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalize incoming broker records, dropping duplicate deliveries and invalid timestamps."""
    job = NormalizeStream(spark, scratch_folder(spark, "normalized"))
    return _replay(job, read_table(spark, tables_dir, "raw_fills"), "received_at")


def stream_fetch_completion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track which fetches are complete and the next missing page for each incomplete fetch."""
    job = FetchCompletionStream(spark, scratch_folder(spark, "fetch-status"))
    return _replay(job, read_table(spark, tables_dir, "trade_pages"), "saved_at")


def stream_organize_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest lines from a watched download folder and return weekly totals per account."""
    folder = scratch_folder(spark, "downloads")
    file_count = replay_downloads(read_table(spark, tables_dir, "export_files"), folder)
    job = OrganizeStream(spark, scratch_folder(spark, "organized"))
    lines_df = job.catch_up(folder, math.ceil(file_count / REPLAY_BATCHES))
    return (
        with_numeric_account(lines_df)
        .groupBy("account_id", "week_start")
        .agg(
            count("*").alias("row_count"),
            count_distinct("file_id").alias("file_count"),
            *fill_sum_aggregates(),
        )
    )


def stream_daily_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update the merged ledger as partial fills arrive, with no limit on lateness."""
    job = LedgerStream(spark, scratch_folder(spark, "ledger"))
    return _replay(job, read_fills(spark, tables_dir))


def stream_round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emit round trips as they close and update them when late fills affect their trade date."""
    job = RoundTripStream(spark, scratch_folder(spark, "trips"))
    return _replay(job, read_fills(spark, tables_dir))


def stream_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track the current position, last price and PnL per account and contract."""
    job = PositionStream(spark, scratch_folder(spark, "positions"))
    return _replay(job, read_fills(spark, tables_dir))


def stream_loss_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the days on which an account reached its loss limit and how much it traded afterwards."""
    accounts = read_table(spark, tables_dir, "accounts")
    job = LossAlertStream(spark, scratch_folder(spark, "alerts"), accounts)
    return _replay(job, read_fills(spark, tables_dir))


def stream_contract_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate buys and sells per contract over 15-minute sliding windows, dropping late fills."""
    job = ContractFlowStream(spark, scratch_folder(spark, "flow"))
    return _replay(job, read_fills(spark, tables_dir))


def stream_trading_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessionize each account's fills, splitting on inactivity gaps longer than 30 minutes."""
    job = SessionStream(spark, scratch_folder(spark, "sessions"))
    return _replay(job, read_fills(spark, tables_dir))
