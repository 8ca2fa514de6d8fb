"""Helpers for processing Arrow batches in Python workers with bounded memory."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession

from fillflow.llm.arrays import slice_by_weight, run_offsets

Batches = Iterator[pa.RecordBatch]

TEXT_BYTES_PER_BATCH = 2 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_workers(spark: SparkSession) -> None:
    """Add this library to the Python workers' ``PYTHONPATH`` and limit the Arrow batch size.

    Workers use the driver's path to the library, which works on a single machine or a shared
    filesystem. Otherwise, install it on the executors or pass it with ``--py-files``. Batches are
    off-heap in both the JVM and Python, so they are capped at a few megabytes unless the session
    already sets a limit.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 2 * TEXT_BYTES_PER_BATCH)
    import_root = str(Path(__file__).resolve().parents[2])
    worker_env = spark.sparkContext.environment
    # Use the system allocator so Arrow and NumPy can reuse each other's freed memory.
    worker_env.setdefault("ARROW_DEFAULT_MEMORY_POOL", "system")
    paths = [
        path for path in worker_env.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if import_root not in paths:
        worker_env["PYTHONPATH"] = os.pathsep.join([*paths, import_root])


def map_batches(df: DataFrame, func: Callable[[Batches], Batches], schema) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` after configuring workers to import this library."""

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        # Workers are reused and would otherwise retain their peak memory through later stages.
        pa.default_memory_pool().release_unused()

    configure_workers(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def group_round_robin(df: DataFrame, index_col: str) -> GroupedData:
    """Group by a zero-based index column, partitioning groups round-robin instead of by hash."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    indexed_df = df.withColumn(index_col, df[index_col].cast("int"))
    return indexed_df.repartitionById(num_partitions, index_col).groupBy(index_col)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    limit: int = TEXT_BYTES_PER_BATCH,
) -> Batches:
    """Split batches to about ``limit`` bytes of ``column`` each. One large value may exceed it."""
    for batch in batches:
        for row_slice in slice_by_weight(
            pc.binary_length(batch[column]).to_numpy(), limit
        ):
            yield batch[row_slice]


def rebatch_by_group(batches: Iterable[pa.RecordBatch], keys: Sequence[str]) -> Batches:
    """Rebatch rows so no group spans batches. Input must be sorted by the numeric ``keys``."""
    pending_group = None
    for batch in filter(len, batches):
        if pending_group is not None:
            batch = pa.concat_batches([pending_group, batch])
        last_group_start = run_offsets(*(batch[key].to_numpy() for key in keys))[-2]
        if last_group_start:
            yield batch[:last_group_start]
        pending_group = batch[last_group_start:]
    if pending_group is not None:
        yield pending_group
