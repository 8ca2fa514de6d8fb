"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from fillflow.schemas import FILLS_SCHEMA, ColumnTypes, to_ddl
from fillflow.sources.folders import batched_listing
from fillflow.sources.scratch import scratch_scope


class StreamJob(ABC):
    """Watches a directory and applies each micro-batch of new files to tables in ``output_folder``.

    The checkpoint is stored alongside those tables so that batch IDs stay in sync with them. After
    a restart, Spark replays the unfinished batch with the same ID, so :meth:`apply` must be
    idempotent.
    """

    input_columns: ColumnTypes = FILLS_SCHEMA

    def __init__(self, spark: SparkSession, output_folder: str) -> None:
        self.spark = spark
        self.output_folder = output_folder

    def arrivals(self, reader: DataStreamReader, input_folder: str) -> DataFrame:
        """Return the source stream for :meth:`apply`. Reads Parquet files by default."""
        return reader.schema(to_ddl(self.input_columns)).parquet(input_folder)

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the output tables with one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the rows the job has stored so far."""

    def start(
        self,
        input_folder: str,
        files_per_batch: int | None = None,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval`` or, if unset, stopping once caught up."""
        # By default Spark skips new files last modified over a week before the newest it has seen.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.arrivals(reader, input_folder)
            .writeStream.option(
                "checkpointLocation", f"{self.output_folder}/_checkpoint"
            )
            .trigger(**trigger)
            .foreachBatch(self._apply_with_scratch)
            .start()
        )

    def catch_up(
        self, input_folder: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Process all new files and return :meth:`result`."""
        with batched_listing(self.spark):
            self.start(input_folder, files_per_batch).awaitTermination()
        return self.result()

    def _apply_with_scratch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.apply(batch_df, batch_id)
