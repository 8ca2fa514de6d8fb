"""Jobs that build and incrementally update the daily ledger."""

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_add, lit, trunc

from fillflow.functions.fills import fill_sum_aggregates
from fillflow.operators.ledger import merge_fills
from fillflow.schemas import FILL_ORDER, MERGED_VALUE_COLUMNS
from fillflow.sources.exports import read_export
from fillflow.sources.ledger import Ledger
from fillflow.sources.scratch import materialize, scratch_scope
from fillflow.sources.stored import TableLayout, partition_by_period
from fillflow.sources.upserts import UpsertTable

logger = logging.getLogger(__name__)

BATCH_PERIODS = ("day", "week", "month", "quarter")

BATCHED_LEDGER = TableLayout(
    {
        "account_id": "bigint",
        **MERGED_VALUE_COLUMNS,
        "fill_count": "bigint",
        "first_batch": "date",
        "last_batch": "date",
    },
    partition_by_period("day"),
    order=("account_id", *FILL_ORDER),
)


def store_ledger(fills: DataFrame, ledger_folder: str) -> dict[str, int]:
    """Merge ``fills`` into the daily ledger and return the number of rows written per date.

    Only account-days with valid rows in ``fills`` are overwritten, so the write is idempotent and
    exports can be applied one account at a time.
    """
    spark = fills.sparkSession
    with scratch_scope(spark):
        merged_df = materialize(merge_fills(fills))
        account_day_key = "account_id", col("filled_at").cast("date")
        rows_per_date = Ledger(spark, ledger_folder).supersede(
            merged_df, *account_day_key
        )
    for date, row_count in rows_per_date.items():
        logger.info(
            "Wrote %d merged fills for %s to %s", row_count, date, ledger_folder
        )
    return rows_per_date


def build_ledger(
    spark: SparkSession, export_folder: str, ledger_folder: str
) -> dict[str, int]:
    """Run :func:`store_ledger` on a CSV export."""
    return store_ledger(read_export(spark, export_folder), ledger_folder)


def refresh_ledger(newer_fills: DataFrame, ledger_folder: str) -> int:
    """Run :func:`store_ledger` and return the total rows written. The ledger must already exist."""
    Ledger(newer_fills.sparkSession, ledger_folder).open()
    return sum(store_ledger(newer_fills, ledger_folder).values())


def _aggregate_ledger_rows(ledger_df: DataFrame) -> DataFrame:
    return ledger_df.groupBy("account_id", *FILL_ORDER).agg(
        *fill_sum_aggregates(),
        F.sum("fill_count").alias("fill_count"),
        F.min("first_batch").alias("first_batch"),
        F.max("last_batch").alias("last_batch"),
    )


def load_batch(
    ledger: UpsertTable, batch_date: datetime.date, fills: DataFrame
) -> bool:
    """Upsert a batch of fills into a ``BATCHED_LEDGER``; return ``False`` if it has no new rows.

    Each load records the batch's row count and ``loaded_at`` high watermark. If the batch has grown
    since, only rows past the watermark are added. The load fails if rows at or before the watermark
    do not match a recorded count, because new rows cannot be distinguished from loaded ones.
    """
    ledger.recover()
    batch_id = batch_date.isoformat()
    commits = [
        ledger.note_of(change_id)
        for change_id in ledger.applied_changes()
        if change_id.startswith(batch_id)
    ]
    if None in commits:
        raise ValueError(f"Batch {batch_id} was applied without a record of its rows")
    last_commit = max(
        commits, key=lambda commit: commit["rows"], default={"rows": 0, "until": None}
    )
    is_loaded = col("loaded_at") <= lit(last_commit["until"]).cast("timestamp_ntz")
    aggregates = count("*"), count_if(is_loaded), F.max("loaded_at").cast("string")
    total_count, loaded_count, high_watermark = fills.agg(*aggregates).first()
    if loaded_count not in (0, *(commit["rows"] for commit in commits)):
        detail = f"{loaded_count} rows up to {last_commit['until']}"
        raise ValueError(
            f"Batch {batch_id} has {detail}, but {last_commit['rows']} were applied"
        )
    if loaded_count == total_count:
        return False

    batch_col = lit(batch_date)
    change_id = f"{batch_id}.{len(commits) + 1}" if commits else batch_id
    with scratch_scope(ledger.spark):
        merged_df = materialize(
            merge_fills(fills.filter(~is_loaded) if loaded_count else fills)
        )
        updates_df = merged_df.withColumns(
            {"first_batch": batch_col, "last_batch": batch_col}
        )
        ledger.merge(
            change_id,
            updates_df,
            _aggregate_ledger_rows,
            {
                "rows": last_commit["rows"] + total_count - loaded_count,
                "until": high_watermark,
            },
        )
    logger.info("Applied batch %s to %s", change_id, ledger.folder.path)
    return True


def load_in_batches(
    fills: DataFrame, ledger_folder: str, period: str = "quarter"
) -> UpsertTable:
    """Load ``fills`` as one batch per calendar ``period`` of ``loaded_at``, oldest first.

    Each batch is identified by its period's start date. Previously loaded rows are skipped, so a
    rerun resumes an interrupted load or picks up newly arrived rows.
    """
    if period not in BATCH_PERIODS:
        raise ValueError(
            f"period must be one of {', '.join(BATCH_PERIODS)}, not {period!r}"
        )
    ledger = UpsertTable(fills.sparkSession, ledger_folder, BATCHED_LEDGER)
    loaded_at = col("loaded_at")
    load_date = loaded_at.cast("date")
    batch_col = load_date if period == "day" else trunc(load_date, period)
    batch_ranges = fills.groupBy(batch_col).agg(date_add(F.max(load_date), 1)).collect()
    for start_date, end_date in sorted(batch_ranges):
        # A range filter on the raw column is pushed down to the Parquet scan; a filter on the
        # truncated date would not be.
        start, end = (
            lit(date).cast("timestamp_ntz") for date in (start_date, end_date)
        )
        load_batch(
            ledger, start_date, fills.filter((loaded_at >= start) & (loaded_at < end))
        )
    return ledger
