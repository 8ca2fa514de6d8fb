"""Streaming ingestion of broker records, saved pages and downloaded files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, struct, to_json, unhex, when
from pyspark.sql.streaming import DataStreamReader

from fillflow.functions.clock import time_verdict
from fillflow.jobs.organize import REJECTED_LINES
from fillflow.operators import pages
from fillflow.operators.export_lines import check_lines, good_lines, rejected_lines
from fillflow.operators.normalize import FILL_ID, normalize_records
from fillflow.schemas import (
    FILL_VALUE_COLUMNS,
    RAW_FILLS_SCHEMA,
    RECORD_VALUE_COLUMNS,
    TRADE_PAGES_SCHEMA,
)
from fillflow.sources.batch_log import BatchLog, StreamLog, keep_latest_batch
from fillflow.sources.downloads import number_lines, scan_downloads
from fillflow.sources.exports import EXPORT_COLUMNS
from fillflow.sources.scratch import materialize
from fillflow.sources.stored import (
    TableLayout,
    partition_by_period,
    resolve_bucketed_layout,
)
from fillflow.streaming.base import StreamJob

NORMALIZED_FILLS_LAYOUT = TableLayout(
    {
        "account_id": "bigint",
        "fill_id": "bigint",
        **FILL_VALUE_COLUMNS,
        "digest": "binary",
    },
    partition_by_period("week"),
    order=("filled_at", *FILL_ID),
)
QUARANTINE_LAYOUT = TableLayout({**RAW_FILLS_SCHEMA, "verdict": "string"})

PAGE_FACTS_LAYOUT = TableLayout(
    {
        "fetch_id": "bigint",
        "page_no": "int",
        "attempt": "int",
        "stop_reason": "string",
        "entry_count": "bigint",
        "total_pages": "int",
    },
    order=pages.RESPONSE_KEY,
)
FETCH_STATUS_LAYOUT = TableLayout(
    {
        "fetch_id": "bigint",
        "is_complete": "boolean",
        "waiting_for_page": "int",
        "page_count": "int",
        "fill_count": "bigint",
    },
    order=("fetch_id",),
)

WEEKLY_LINES_LAYOUT = TableLayout(
    {**EXPORT_COLUMNS, "file_id": "bigint"},
    partition_by_period("week"),
    order=("-filled_at", "account_id"),
    is_csv=True,
)


class NormalizeStream(StreamJob):
    """Appends normalized, deduplicated fills and quarantines records with invalid timestamps.

    A record is a duplicate if it has a fill ID and all its values match an earlier record of any
    age. Each stored fill includes a digest of those values. Because they include the timestamp,
    the earlier record can only be in the same partition.
    """

    input_columns = RAW_FILLS_SCHEMA

    def __init__(self, spark: SparkSession, output_folder: str) -> None:
        super().__init__(spark, output_folder)
        self.fills = StreamLog(spark, f"{output_folder}/fills", NORMALIZED_FILLS_LAYOUT)
        self.quarantine = BatchLog(
            spark, f"{output_folder}/quarantine", QUARANTINE_LAYOUT
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        has_time = col("filled_at").isNotNull()
        has_id = col("fill_id").isNotNull()
        digest = unhex(sha2(to_json(struct(*FILL_ID, *RECORD_VALUE_COLUMNS)), 256))
        passthrough_columns = [
            *FILL_ID,
            digest.alias("digest"),
            struct("*").alias("record"),
        ]
        fills = normalize_records(batch_df, passthrough_columns)
        fills = materialize(fills.withColumn("record", when(~has_time, col("record"))))

        invalid_records = fills.filter(~has_time).select("record.*")
        quarantine_reason = time_verdict(col("time_stamp"))
        self.quarantine.append(
            batch_id, invalid_records.withColumn("verdict", quarantine_reason)
        )

        valid_fills = fills.filter(has_time).drop("record")
        stored_fills = self.fills.matching(valid_fills.select("filled_at", "digest"))
        seen_digests = stored_fills.filter(col("batch_id") < batch_id).select("digest")
        new_fills = (
            valid_fills.filter(has_id).distinct().join(seen_digests, "digest", "anti")
        )
        self.fills.append(batch_id, new_fills.unionByName(valid_fills.filter(~has_id)))

    def result(self) -> DataFrame:
        return self.fills.read().select(*FILL_ID, *FILL_VALUE_COLUMNS)


class FetchCompletionStream(StreamJob):
    """Maintains one status row per fetch as its pages arrive, possibly out of order."""

    input_columns = TRADE_PAGES_SCHEMA

    def __init__(self, spark: SparkSession, output_folder: str) -> None:
        super().__init__(spark, output_folder)
        pages_layout, status_layout = (
            resolve_bucketed_layout(spark, output_folder, layout, "fetch_id")
            for layout in (PAGE_FACTS_LAYOUT, FETCH_STATUS_LAYOUT)
        )
        keep_latest = keep_latest_batch(["fetch_id"], never_null="is_complete")
        self.pages = StreamLog(spark, f"{output_folder}/pages", pages_layout)
        self.status = StreamLog(
            spark, f"{output_folder}/status", status_layout, keep_latest
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        page_metadata = materialize(
            pages.parse_pages(batch_df).select(*PAGE_FACTS_LAYOUT.columns)
        )
        self.pages.append(batch_id, page_metadata)
        pagination_state = pages.walk_pages(
            self.pages.matching(page_metadata.select("fetch_id"))
        )
        self.status.append(
            batch_id, materialize(pages.fetch_completion(pagination_state))
        )

    def result(self) -> DataFrame:
        return self.status.current()


class OrganizeStream(StreamJob):
    """Partitions valid lines of new ``*.csv`` downloads by week and quarantines invalid ones."""

    def __init__(self, spark: SparkSession, output_folder: str) -> None:
        super().__init__(spark, output_folder)
        self.weeks = StreamLog(spark, f"{output_folder}/by_week", WEEKLY_LINES_LAYOUT)
        self.rejected = BatchLog(spark, f"{output_folder}/rejected", REJECTED_LINES)

    def arrivals(self, reader: DataStreamReader, input_folder: str) -> DataFrame:
        return scan_downloads(reader, input_folder)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        checked_lines = materialize(check_lines(number_lines(batch_df)))
        self.weeks.append(batch_id, good_lines(checked_lines))
        self.rejected.append(batch_id, rejected_lines(checked_lines))

    def result(self) -> DataFrame:
        return self.weeks.read().drop("batch_id")
