"""Jobs that write the audit sample and the daily account sketches."""

import logging

from pyspark.sql import DataFrame

from fillflow.operators.estimates import (
    build_daily_account_sketches,
    sample_account_days,
)
from fillflow.schemas import FILLS_SCHEMA
from fillflow.sources.stored import TableLayout, StoredTable

logger = logging.getLogger(__name__)

AUDIT_FILLS = TableLayout(FILLS_SCHEMA)
ACCOUNT_SKETCHES = TableLayout(
    {
        "contract": "string",
        "trade_date": "date",
        "fill_count": "bigint",
        "accounts": "binary",
    }
)


def write_audit_sample(
    fills: DataFrame, audit_folder: str, fraction: float = 0.1
) -> DataFrame:
    """Write and return all valid fills for a deterministic ``fraction`` of account-days."""
    audit_table = StoredTable(fills.sparkSession, audit_folder, AUDIT_FILLS)
    rows_written = audit_table.overwrite(sample_account_days(fills, fraction))
    logger.info("Wrote %d fills for audit to %s", rows_written, audit_folder)
    return audit_table.read()


def store_account_sketches(fills: DataFrame, sketch_folder: str) -> DataFrame:
    """Write and return one sketch of active accounts per contract and day."""
    sketch_table = StoredTable(fills.sparkSession, sketch_folder, ACCOUNT_SKETCHES)
    rows_written = sketch_table.overwrite(build_daily_account_sketches(fills))
    logger.info("Wrote %d sketches to %s", rows_written, sketch_folder)
    return sketch_table.read()
