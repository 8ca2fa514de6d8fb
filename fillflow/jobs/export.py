"""Jobs that build the fill export from broker records or saved responses."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from fillflow.operators import pages
from fillflow.operators.normalize import normalize_records
from fillflow.schemas import TRADE_PAGES_SCHEMA
from fillflow.sources.exports import (
    DEFAULT_ACCOUNT,
    FILL_EXPORT,
    account_exports,
    read_records,
)
from fillflow.sources.scratch import materialize, scratch_scope
from fillflow.sources.stored import TableLayout, StoredTable

logger = logging.getLogger(__name__)

UNREADABLE_RESPONSES = TableLayout(TRADE_PAGES_SCHEMA)
FAILED_FETCHES = TableLayout(
    {
        "fetch_id": "bigint",
        "account_number": "string",
        "outcome": "string",
        "end_page": "int",
    }
)


@dataclass(frozen=True)
class FetchReport:
    """Row and failure counts returned by :func:`export_fetches`."""

    rows_written: int
    failed_fetches: int


def export_records(
    spark: SparkSession,
    records_folder: str,
    export_folder: str,
    strict: bool = False,
    default_account: str = DEFAULT_ACCOUNT,
) -> int:
    """Normalize JSON records into a CSV export and return the number of rows written.

    Records without an account are assigned to ``default_account``. The previous export is preserved
    if the input is empty, or if the run fails on a malformed record or, with ``strict``, on an
    invalid timestamp.
    """
    with scratch_scope(spark):
        records = read_records(spark, records_folder, default_account)
        fills = materialize(normalize_records(records, strict=strict))
        if fills.isEmpty():
            logger.warning(
                "No records in %s; %s is unchanged", records_folder, export_folder
            )
            return 0
        rows_written = StoredTable(spark, export_folder, FILL_EXPORT).overwrite(fills)
    logger.info("Wrote %d fills to %s", rows_written, export_folder)
    return rows_written


def export_fetches(
    fetch_runs: DataFrame,
    trade_pages: DataFrame,
    export_folder: str,
    failures_folder: str,
    strict: bool = False,
) -> FetchReport:
    """Overwrite each account's export with the fills from its latest successful fetch.

    An account whose fetches were all empty or failed keeps its previous export. Failed fetches,
    including those with an invalid account number, are written to ``failures_folder``.
    """
    spark = trade_pages.sparkSession
    with scratch_scope(spark):
        parsed_pages = materialize(pages.parse_pages(trade_pages).drop("body"))
        pagination_df = materialize(pages.walk_pages(parsed_pages))
        outcomes = pages.fetch_outcomes(fetch_runs, pagination_df)
        records = pages.current_records(outcomes, pagination_df, parsed_pages)
        fills = materialize(normalize_records(records, strict=strict))

        export_table = account_exports(
            spark, export_folder, expected_rows=fills.count()
        )
        row_counts = export_table.supersede(fills, "account_id")
        failures_table = StoredTable(spark, failures_folder, FAILED_FETCHES)
        failed_fetches = failures_table.overwrite(
            outcomes.filter(~pages.has_succeeded())
        )
        report = FetchReport(sum(row_counts.values()), failed_fetches)
    logger.info("Wrote %d fills to %s", report.rows_written, export_folder)
    if report.failed_fetches:
        logger.warning(
            "%d fetches failed; see %s", report.failed_fetches, failures_folder
        )
    return report


def unpack_responses(trade_pages: DataFrame, quarantine_folder: str) -> DataFrame:
    """Return the records from all successful responses, with their source metadata.

    Responses whose body is not a JSON object are written to ``quarantine_folder``.
    """
    is_malformed = col("stop_reason") == "bad_json"
    parsed_pages = pages.parse_pages(pages.distinct_responses(trade_pages))
    parsed_pages = materialize(
        parsed_pages.withColumn("body", when(is_malformed, col("body")))
    )
    quarantine = StoredTable(
        trade_pages.sparkSession, quarantine_folder, UNREADABLE_RESPONSES
    )
    quarantined_count = quarantine.overwrite(parsed_pages.filter(is_malformed))
    logger.info(
        "Set %d unreadable responses aside in %s", quarantined_count, quarantine_folder
    )
    return pages.page_entries(parsed_pages, *pages.RESPONSE_KEY, "total_pages")
