"""Maintain the current record for each broker fill across redeliveries and corrections."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct

from fillflow.operators.normalize import FILL_ID, current_versions, tally_versions
from fillflow.schemas import RAW_FILLS_SCHEMA, RECORD_VALUE_COLUMNS
from fillflow.sources.batch_log import BatchLog
from fillflow.sources.scratch import materialize, scratch_scope
from fillflow.sources.stored import TableLayout, resolve_bucketed_layout

logger = logging.getLogger(__name__)

_VERSION_COLUMNS = {
    "account_id": "bigint",
    "fill_id": "bigint",
    **RECORD_VALUE_COLUMNS,
    "received_at": "timestamp_ntz",
    "deliveries": "bigint",
}
VERSION_HISTORY = TableLayout(_VERSION_COLUMNS, order=("fill_id",))
CURRENT_VERSIONS = TableLayout(
    {**_VERSION_COLUMNS, "versions": "bigint"}, order=("fill_id",)
)


class FillVersionStore:
    """Stores each fill's ``current`` record and version ``history``, plus a ``quarantine`` table.

    The history distinguishes a new version of a fill from a redelivery of an old one. Each batch
    reads only the history buckets for its own fills and appends their updated records.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.updates, self.history = (
            BatchLog(
                spark,
                f"{folder}/{name}",
                resolve_bucketed_layout(spark, folder, layout, "fill_id"),
            )
            for name, layout in [
                ("current", CURRENT_VERSIONS),
                ("history", VERSION_HISTORY),
            ]
        )
        self.quarantine = BatchLog(
            spark, f"{folder}/quarantine", TableLayout(RAW_FILLS_SCHEMA)
        )

    def current(self) -> DataFrame:
        """Return each fill's current record, which is the update with the most deliveries."""
        current_record = max_by(struct(*CURRENT_VERSIONS.columns), "deliveries").alias(
            "record"
        )
        return (
            self.updates.read().groupBy(*FILL_ID).agg(current_record).select("record.*")
        )

    def upsert(self, batch_id: int, records: DataFrame) -> None:
        """Upsert a batch of records. Batches are idempotent and may arrive out of order."""
        has_id = col("fill_id").isNotNull()
        quarantined_count = self.quarantine.append(batch_id, records.filter(~has_id))
        with scratch_scope(self.spark):
            deliveries = records.filter(has_id).withColumn("deliveries", lit(1))
            incoming_df = materialize(tally_versions(deliveries))
            self.history.append(batch_id, incoming_df)
            history_df = self.history.matching(
                incoming_df.select("fill_id", "account_id")
            )
            self.updates.append(
                batch_id, materialize(current_versions(tally_versions(history_df)))
            )
        logger.info(
            "Applied batch %d; %d records had no fill id", batch_id, quarantined_count
        )
