"""Sort-based exact deduplication on the full document text."""

from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import Literal, NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    first,
    row_number,
    sha2,
    spark_partition_id,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fillflow.joins import skew_join
from fillflow.llm.batches import Batches, rebatch_by_text_size, map_batches
from fillflow.llm.documents import (
    ROW_KEY,
    filter_kept_documents,
    row_key,
    text_or_empty,
)
from fillflow.sources.scratch import materialize

SPLITTER_BYTES = 48
MAX_RUN_LENGTH = 100_000

_ROWS_PER_BATCH = 10_000
_MARKED_SCHEMA = pa.schema(
    {
        ROW_KEY: pa.struct({"doc_id": pa.int64(), "hash": pa.int64()}),
        "text_sha256": pa.string(),
        "is_first": pa.bool_(),
        "keep_id": pa.int64(),
        "group_size": pa.int64(),
        "edge": pa.int64(),
        "edge_content": pa.binary(),
    }
)


class _Run(NamedTuple):
    """Consecutive rows with equal content. ``at_edge`` means another run may share that content."""

    content: bytes
    digest: str
    keys: list[dict]
    at_edge: bool


def _lowercase_batches(batches: Batches) -> Batches:
    for batch in batches:
        content = pc.ascii_lower(batch["text"]).cast(pa.binary())
        yield pa.record_batch({ROW_KEY: batch[ROW_KEY], "content": content})


def _iter_runs(batches: Batches) -> Iterator[_Run]:
    """Yield the runs of a sorted partition, splitting long runs into chunks flagged ``at_edge``."""
    rows = (
        row
        for batch in rebatch_by_text_size(batches, "content")
        for row in batch.to_pylist()
    )
    pending_runs: list[_Run] = []
    for group_index, (_, group_rows) in enumerate(
        groupby(rows, itemgetter("head", "rest"))
    ):
        yield from pending_runs
        pending_runs = []
        for content_and_digest, run_rows in groupby(
            group_rows, itemgetter("content", "text_sha256")
        ):
            keys = map(itemgetter(ROW_KEY), run_rows)
            at_edge = group_index == 0
            while len(chunk := list(islice(keys, MAX_RUN_LENGTH))) == MAX_RUN_LENGTH:
                at_edge = True
                yield _Run(*content_and_digest, chunk, at_edge)
            pending_runs.append(_Run(*content_and_digest, chunk, at_edge))
    yield from (run._replace(at_edge=True) for run in pending_runs)


def _mark_runs(batches: Batches) -> Batches:
    """Annotate each row with run metadata. Only the first row of a boundary run keeps its content."""
    marked_rows: list[dict] = []
    for run_index, run in enumerate(_iter_runs(batches)):
        run_fields = {
            "text_sha256": run.digest,
            "keep_id": run.keys[0]["doc_id"],
            "group_size": len(run.keys),
            "edge": (
                TaskContext.get().partitionId() << 32 | run_index
                if run.at_edge
                else None
            ),
        }
        first_row_fields = {
            "is_first": True,
            "edge_content": run.content if run.at_edge else None,
        }
        for position, key in enumerate(run.keys):
            marked_rows.append(
                {
                    ROW_KEY: key,
                    **run_fields,
                    **({"is_first": False} if position else first_row_fields),
                }
            )
            if len(marked_rows) == _ROWS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(marked_rows, _MARKED_SCHEMA)
                marked_rows = []
    yield pa.RecordBatch.from_pylist(marked_rows, _MARKED_SCHEMA)


def find_exact_duplicates(
    documents_df: DataFrame, keep: Literal["smallest", "largest"] = "smallest"
) -> DataFrame:
    """Group documents whose texts are identical after ASCII lowercasing.

    The normalised bytes are range-partitioned on sampled boundaries, and Spark's external sort
    makes equal texts adjacent. Adjacent rows are compared in full, so hash collisions cannot cause
    false matches. The partition key consists of a text prefix, a content hash and an id, so it
    stays small for any text length and spreads large duplicate groups over several partitions.
    Runs at partition boundaries, about two per partition, are then merged by content.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the group's smallest or largest id, per
    ``keep``), ``group_size``, ``kept``, ``text_sha256`` and ``row_key``. Null texts are treated as
    empty. Exactly one row per group is kept, even among fully identical rows; a null id is kept
    only if the group has no other id. Other columns are ignored, and empty input returns no rows.
    """
    sort_order = {"smallest": asc_nulls_last, "largest": desc_nulls_last}[keep]
    normalised_df = map_batches(
        documents_df.select(row_key(), text_or_empty()),
        _lowercase_batches,
        f"{ROW_KEY} struct<doc_id: long, hash: long>, content binary",
    ).withColumns(
        {"head": substring("content", 1, SPLITTER_BYTES), "rest": xxhash64("content")}
    )
    id_order = sort_order(f"{ROW_KEY}.doc_id")
    # Salt with the source partition id so that identical rows can be split across partitions.
    sorted_df = (
        normalised_df.withColumn("origin", spark_partition_id())
        .repartitionByRange("head", "rest", id_order, f"{ROW_KEY}.hash", "origin")
        .sortWithinPartitions("head", "rest", "content", id_order, f"{ROW_KEY}.hash")
        .withColumn("text_sha256", sha2("content", 256))
    )
    marked_df = materialize(
        map_batches(sorted_df, _mark_runs, from_arrow_schema(_MARKED_SCHEMA))
    )

    rank_window = Window.partitionBy("edge_content").orderBy(
        sort_order("keep_id"), "edge"
    )
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    boundary_runs_df = marked_df.where(col("edge_content").isNotNull()).select(
        "edge",
        first("keep_id").over(group_window).alias("joint_keep_id"),
        F.sum("group_size").over(group_window).alias("joint_size"),
        (row_number().over(rank_window) == 1).alias("leads"),
    )
    merged_df = skew_join(marked_df, boundary_runs_df, ["edge"]).withColumns(
        {
            "keep_id": col("joint_keep_id"),
            "group_size": col("joint_size"),
            "is_first": col("is_first") & col("leads"),
        }
    )
    result_df = marked_df.where(col("edge").isNull()).unionByName(
        merged_df.select(*marked_df.columns)
    )
    is_kept = col("is_first").alias("kept")
    return result_df.select(
        f"{ROW_KEY}.doc_id", "keep_id", "group_size", is_kept, "text_sha256", ROW_KEY
    )


def drop_exact_duplicates(documents_df: DataFrame) -> DataFrame:
    """Deduplicate documents using :func:`find_exact_duplicates`, preserving all columns."""
    return filter_kept_documents(documents_df, find_exact_duplicates(documents_df))
