"""Append-only tables written one batch at a time."""

from collections import Counter
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fillflow.joins import semi_join
from fillflow.sources.stored import TableLayout, StoredTable
from fillflow.sources.upserts import MergeFn, UpsertTable

BATCHES_PER_COMPACTION = 32

_COMPACTED_BATCH = -1


class BatchLog(StoredTable):
    """A table partitioned by batch ID so that batch writes are idempotent."""

    def __init__(self, spark: SparkSession, folder: str, layout: TableLayout) -> None:
        super().__init__(spark, folder, layout)
        self._folder_columns["batch_id"] = "bigint"

    def append(self, batch_id: int, df: DataFrame) -> int:
        """Write one batch and return its row count."""
        if self.layout.partitioning:
            batch_df = df.withColumn("batch_id", lit(batch_id))
            return sum(self.overwrite_partitions(batch_df).values())
        batch_folder = self.folder / f"batch_id={batch_id}"
        return StoredTable(self.spark, batch_folder.path, self.layout).overwrite(df)


class StreamLog(BatchLog, UpsertTable):
    """A partitioned merge-on-read log that compacts the small files of a long-running stream.

    Batches only append, so write cost scales with batch size rather than table size. ``fold``
    defines how rows add to or replace earlier ones and is applied on read. A stream can only retry
    its current batch, so earlier batches are safe to compact periodically.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        layout: TableLayout,
        fold: MergeFn = lambda df: df,
    ) -> None:
        super().__init__(spark, folder, layout)
        self._fold = fold

    def current(self) -> DataFrame:
        """Return the merged view of all batches. Fails during compaction, when it is incomplete."""
        if self._pending.exists():
            raise RuntimeError(
                f"{self.folder.path} is being compacted; let its stream finish"
            )
        return self._fold(self.read()).select(*self.layout.columns)

    def append(self, batch_id: int, df: DataFrame) -> int:
        self.recover()
        if batch_id > 0 and batch_id % BATCHES_PER_COMPACTION == 0:
            is_earlier_batch = col("batch_id") < batch_id
            fragmented = self._fragmented_partitions()
            self.revise(
                fragmented,
                lambda stored_df: self._fold(stored_df.filter(is_earlier_batch)),
            )
        return super().append(batch_id, df)

    def _fragmented_partitions(self) -> list[str]:
        batch_folders = (self._partition_folder("*") / "batch_id=*").matches()
        batch_counts = Counter(self._partition_value(path) for path in batch_folders)
        return [partition for partition, count in batch_counts.items() if count > 1]

    def _publish(self, staged_df: DataFrame, partitions: Collection[str]) -> None:
        compacted_df = staged_df.withColumn("batch_id", lit(_COMPACTED_BATCH))
        for partition in partitions:
            self._clear_partition(partition, compacted_df)
        self.overwrite_partitions(compacted_df)


def with_tombstones(keys_df: DataFrame, df: DataFrame) -> DataFrame:
    """Add a tombstone row to ``df`` for each key in ``keys_df``, for :func:`keep_latest_batch`.

    Tombstones supersede rows from earlier batches when a key no longer has any rows.
    """
    return df.unionByName(keys_df.distinct(), allowMissingColumns=True)


def keep_latest_batch(key_columns: Sequence[str], never_null: str) -> MergeFn:
    """Return a merge function that keeps each key's rows from its latest batch, except tombstones."""

    def merge_batches(log_df: DataFrame) -> DataFrame:
        latest_batches_df = log_df.groupBy(*key_columns).agg(
            F.max("batch_id").alias("batch_id")
        )
        return semi_join(log_df.filter(col(never_null).isNotNull()), latest_batches_df)

    return merge_batches
