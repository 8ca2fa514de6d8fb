"""Individual steps of the export, ledger and summary pipelines, for tracing how values are derived."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fillflow.functions import clock, fills, money
from fillflow.jobs import organize
from fillflow.operators import export_lines, history, ledger, normalize, pages, trips
from fillflow.operators.ledger import LEDGER_KEY
from fillflow.operators.normalize import FILL_ID
from fillflow.operators.trips import TRIP_KEY
from fillflow.plans.shared import download_folder, merged_rows, stored_ledger
from fillflow.schemas import FILL_VALUE_COLUMNS
from fillflow.sources.exports import (
    EXPORT_COLUMNS,
    FILL_EXPORT,
    read_export,
    read_records,
)
from fillflow.sources.replay import replay_export, replay_records
from fillflow.sources.scratch import scratch_folder
from fillflow.sources.stored import StoredTable
from fillflow.sources.tables import read_fills, read_table, with_numeric_account


def records_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write broker records to JSON files and read them back."""
    folder = scratch_folder(spark, "records")
    replay_records(read_table(spark, tables_dir, "raw_fills"), folder)
    return with_numeric_account(read_records(spark, folder))


def valid_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return fetches with a valid user-entered account number, along with the trimmed number."""
    account_number = pages.account_number(col("account_text")).alias("account_number")
    return (
        read_table(spark, tables_dir, "fetch_runs")
        .select("fetch_id", account_number)
        .dropna()
    )


def canonical_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rename broker record columns to match the fill table, leaving values unchanged."""
    return normalize.canonical_columns(read_table(spark, tables_dir, "raw_fills"))


def parse_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each record's raw timestamp string and its parsed Chicago time."""
    broker_time = clock.parse_local_timestamp(col("time_stamp")).alias("broker_time")
    return read_table(spark, tables_dir, "raw_fills").select(
        *FILL_ID, "time_stamp", broker_time
    )


def convert_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each record's timestamp in both Chicago and New York time."""
    filled_at = clock.to_ledger_time(col("broker_time")).alias("filled_at")
    return parse_timestamps(spark, tables_dir).select(
        *FILL_ID, "broker_time", filled_at
    )


def trade_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derive each record's trade date in New York time."""
    return ledger.with_trade_date(convert_zone(spark, tables_dir))


def sort_newest_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each fill its row number in the account's export, newest first."""
    return history.number_newest_first(read_fills(spark, tables_dir))


def csv_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the fill table as a sorted CSV export and read it back."""
    export_table = StoredTable(spark, scratch_folder(spark, "export"), FILL_EXPORT)
    export_table.overwrite(read_fills(spark, tables_dir))
    return with_numeric_account(export_table.read())


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read fills from a replayed CSV export, resolving columns by header name."""
    folder = scratch_folder(spark, "export")
    replay_export(read_fills(spark, tables_dir), folder)
    return with_numeric_account(read_export(spark, folder))


def drop_null_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop fills with a missing timestamp, contract, side or price."""
    return read_fills(spark, tables_dir).filter(ledger.is_usable())


def merge_fills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate partial fills into merged fills, each with its source row count."""
    return ledger.merge_fills(read_fills(spark, tables_dir))


def daily_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write merged fills partitioned by date and read them back."""
    return merged_rows(stored_ledger(spark, tables_dir).read())


def latest_day_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read each account's latest trading day from the stored ledger."""
    return merged_rows(stored_ledger(spark, tables_dir).latest_days())


def signed_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the signed position change for each merged fill."""
    position_delta = fills.signed_volume().alias("signed_volume")
    return merge_fills(spark, tables_dir).select(*LEDGER_KEY, "volume", position_delta)


def _load_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.compute_running_position(read_fills(spark, tables_dir))


def sort_chronological(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each merged fill's sequence number within its account and trade date."""
    return _load_positions(spark, tables_dir).select(*LEDGER_KEY, "seq")


def flat_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return merged fills that bring the position to zero, with the trip each one closes."""
    return (
        _load_positions(spark, tables_dir)
        .filter("is_flat")
        .select(*LEDGER_KEY, "seq", "trip_no")
    )


def trip_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the trip number for each merged fill."""
    return _load_positions(spark, tables_dir).select(
        *LEDGER_KEY, "trip_no", "is_closed"
    )


def side_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the ``Buy`` and ``Sell`` fills used to compute mean prices for closed trips."""
    is_averaged = col("is_closed") & (fills.is_buy() | fills.is_sell())
    return (
        _load_positions(spark, tables_dir)
        .filter(is_averaged)
        .select(*LEDGER_KEY, "trip_no")
    )


def _load_closed_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.build_closed_trips(read_fills(spark, tables_dir))


def closed_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return trips that end with a flat position, with their merged and original fill counts."""
    return _load_closed_trips(spark, tables_dir).select(
        *TRIP_KEY, "row_count", "fill_count"
    )


def trip_direction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each trip's direction (long or short)."""
    return _load_closed_trips(spark, tables_dir).select(*TRIP_KEY, "trip_type")


def trip_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each trip's entry and exit timestamps and the contract of its closing fill."""
    return _load_closed_trips(spark, tables_dir).select(
        *TRIP_KEY, "entered_at", "exited_at", "last_contract"
    )


def trip_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each trip's combined buy and sell volume."""
    return _load_closed_trips(spark, tables_dir).select(*TRIP_KEY, "trip_size")


def trip_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each trip's unweighted mean sell and buy prices at full precision."""
    return _load_closed_trips(spark, tables_dir).select(
        *TRIP_KEY, "mean_sell_price", "mean_buy_price"
    )


def trip_net_pnl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each trip's exact PnL net of fees."""
    return _load_closed_trips(spark, tables_dir).select(*TRIP_KEY, "net")


def round_money(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each trip's net PnL, both exact and rounded to cents for the summary."""
    return trip_net_pnl(spark, tables_dir).withColumn(
        "pnl", money.round_money(col("net"))
    )


def format_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each fill's timestamp and the formatted string used in the summary."""
    formatted_time = clock.format_time(col("filled_at")).alias("printed_at")
    return read_fills(spark, tables_dir).select(
        "account_id", "filled_at", formatted_time
    )


def drop_bad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop incomplete or malformed download lines and return the rest with their line numbers."""
    lines_df = export_lines.file_lines(read_table(spark, tables_dir, "export_files"))
    valid_df = export_lines.check_lines(lines_df).filter(col("reason").isNull())
    return valid_df.select("file_id", "line_no", "account_id", *FILL_VALUE_COLUMNS)


def _organize_by_period(spark: SparkSession, tables_dir: str, period: str) -> DataFrame:
    folder = scratch_folder(spark, "organized")
    organize.organize_folder(
        spark, download_folder(spark, tables_dir), folder, [period]
    )
    stored_df = organize.period_table(spark, folder, period).read()
    return with_numeric_account(stored_df.select(f"{period}_start", *EXPORT_COLUMNS))


def weekly_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write valid download lines partitioned by week and return them with their partition value."""
    return _organize_by_period(spark, tables_dir, "week")


def monthly_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write valid download lines partitioned by month and return them with their partition value."""
    return _organize_by_period(spark, tables_dir, "month")
