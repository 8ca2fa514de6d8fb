"""Replay archived tables as input files for the ingestion jobs, for backfills and test runs.

Only the format changes: no row is added, dropped or altered.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, timestamp_diff

from fillflow.operators.pages import RESPONSE_KEY, distinct_responses
from fillflow.schemas import BROKER_JSON_KEYS
from fillflow.sources.downloads import tagged_name
from fillflow.sources.exports import ACCOUNT_KEY, EXPORT_COLUMNS
from fillflow.sources.folders import Location
from fillflow.sources.stored import TableLayout, StoredTable


def replay_records(records: DataFrame, folder: str) -> None:
    """Write broker records as JSON Lines using the broker's field names."""
    records.withColumnsRenamed(
        {"account_id": ACCOUNT_KEY, **BROKER_JSON_KEYS}
    ).write.json(folder)


def replay_export(fills: DataFrame, folder: str) -> None:
    """Write fills as a CSV export in input order."""
    StoredTable(
        fills.sparkSession, folder, TableLayout(EXPORT_COLUMNS, is_csv=True)
    ).overwrite(fills)


def replay_arrivals(
    df: DataFrame, folder: str, arrival_column: str, file_count: int
) -> None:
    """Write ``df`` as Parquet files range-partitioned by ``arrival_column``."""
    df.repartitionByRange(file_count, arrival_column).write.mode("append").parquet(
        folder
    )


def replay_downloads(export_files: DataFrame, folder: str) -> int:
    """Write each archived download to a separate file and return the file count."""
    file_name = tagged_name(
        ["account_id", "file_id", _epoch_microseconds("modified_at")], col("file_name")
    )
    return _write_files(export_files, folder, file_name, "file_text")


def replay_responses(fetch_runs: DataFrame, trade_pages: DataFrame, folder: str) -> int:
    """Write each distinct response of a known fetch to a separate file and return the file count."""
    tag_columns = [*RESPONSE_KEY, "http_status", _epoch_microseconds("started_at")]
    file_name = tagged_name(tag_columns, concat_ws("", "account_text", lit(".json")))
    responses = distinct_responses(trade_pages).join(fetch_runs, "fetch_id")
    return _write_files(responses, folder, file_name, "body")


def _epoch_microseconds(timestamp_column: str) -> Column:
    return timestamp_diff(
        "MICROSECOND", lit("1970-01-01").cast("timestamp_ntz"), timestamp_column
    )


def _write_files(
    df: DataFrame, folder: str, file_name: Column, text_column: str
) -> int:
    # PyArrow expects the s3:// scheme rather than Hadoop's s3a://.
    target_uri = (
        Location(df.sparkSession, folder).make_folder().replace("s3a://", "s3://", 1)
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(target_uri)
        for batch in batches:
            for name, content in zip(batch["name"], batch["content"], strict=True):
                path = f"{root}/{name.as_py()}"
                if "/" in name.as_py():
                    file_system.create_dir(path.rpartition("/")[0])
                with file_system.open_output_stream(path, compression=None) as file:
                    file.write(content.as_buffer())
            yield batch.select(["name"])

    content = coalesce(text_column, lit("")).cast("binary")
    files_df = df.select(file_name.alias("name"), content.alias("content"))
    return files_df.mapInArrow(write_partition, "name string").count()
