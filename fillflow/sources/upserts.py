"""Crash-safe upserts into partitioned tables, without lost or duplicated rows.

Overwriting a partition with rows that were computed from it is unsafe: a failure mid-write destroys
the only copy. The new data is therefore staged first and recorded in a marker file, so publishing
can be retried until it succeeds. A table must have only one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct

from fillflow.joins import anti_join
from fillflow.schemas import to_ddl
from fillflow.sources.folders import Location
from fillflow.sources.stored import StoredTable

MergeFn = Callable[[DataFrame], DataFrame]


class UpsertTable(StoredTable):
    """A partitioned table in which each change rewrites only the affected partitions.

    The DataFrames used to find those partitions are evaluated more than once, so materialize them
    first if they are expensive to compute.
    """

    def applied_changes(self) -> list[str]:
        """List the IDs of all committed changes."""
        return [
            path.rpartition("/applied-")[2] for path in self._applied("*").matches()
        ]

    def is_applied(self, change_id: str) -> bool:
        """Recover any pending change, then return whether ``change_id`` is committed."""
        self.recover()
        return self._applied(change_id).exists()

    def note_of(self, change_id: str) -> dict | None:
        """Return the metadata recorded when the change was committed."""
        return json.loads(self._applied(change_id).read_text() or "{}").get("note")

    def merge(
        self,
        change_id: str,
        updates: DataFrame,
        merge_fn: MergeFn,
        metadata: dict | None = None,
    ) -> None:
        """Write ``merge_fn(stored rows + updates)``, unless the change is already committed."""
        if self.is_applied(change_id):
            return
        partitions = self.partitions_of(updates)
        self.revise(
            partitions,
            lambda stored: merge_fn(self._extend(stored, updates)),
            change_id,
            metadata,
        )

    def replace(self, keys: DataFrame, updates: DataFrame) -> None:
        """Delete the stored rows that match a row of ``keys`` and insert ``updates``.

        ``keys`` must cover every row of ``updates`` and include the partitioning's source column.
        """
        partitions = self.partitions_of(keys)
        self.revise(
            partitions, lambda stored: self._extend(anti_join(stored, keys), updates)
        )

    def supersede(
        self,
        updates: DataFrame,
        *key_cols: Column | str,
        row_counts: dict[str, int] | None = None,
    ) -> dict[str, int]:
        """Upsert ``updates`` by ``key_cols`` and return the upserted row count per partition.

        Rows with the same key must share a partition. If all target partitions are new, there is no
        existing data at risk and staging is skipped.
        """
        self.recover()
        row_counts = self.partitions_of(updates) if row_counts is None else row_counts
        if not self._holds_any(row_counts):
            return self.overwrite_partitions(updates, row_counts)
        updates = self.layout.conform(updates).withColumn("_key", struct(*key_cols))

        def upsert(stored: DataFrame) -> DataFrame:
            unmatched = anti_join(
                stored.withColumn("_key", struct(*key_cols)), updates.select("_key")
            )
            return self._extend(unmatched, updates)

        self.revise(row_counts, upsert)
        return row_counts

    def revise(
        self,
        partitions: Collection[str],
        transform: MergeFn,
        change_id: str | None = None,
        metadata: dict | None = None,
    ) -> None:
        """Rewrite ``partitions`` with the result of applying ``transform`` to their rows."""
        self.recover()
        if not partitions:
            if change_id:
                self._applied(change_id).create_text(json.dumps({"note": metadata}))
            return
        manifest = {"change": change_id or uuid.uuid4().hex, "note": metadata}
        with self._journal.working_folder() as staging_dir:
            self.layout.conform(transform(self.read(partitions))).write.parquet(
                staging_dir.path
            )
            manifest |= {"staged": staging_dir.name, "partitions": sorted(partitions)}
            self._pending.create_text(json.dumps(manifest))
            self.recover()

    def recover(self) -> None:
        """Publish and commit the pending staged change, if there is one."""
        if not self._pending.exists():
            return
        manifest = json.loads(self._pending.read_text())
        staged_path = (self._journal / manifest["staged"]).path
        staged = self.spark.read.schema(to_ddl(self.layout.columns)).parquet(
            staged_path
        )
        self._publish(staged, manifest["partitions"])
        self._pending.rename(self._applied(manifest["change"]))

    def _publish(self, staged: DataFrame, partitions: Collection[str]) -> None:
        partitions_to_clear = set(partitions).difference(
            self.overwrite_partitions(staged)
        )
        for value in sorted(partitions_to_clear):
            if self._partition_folder(value).exists():
                self._clear_partition(value, staged)

    def _extend(self, stored: DataFrame, updates: DataFrame) -> DataFrame:
        return stored.select(*self.layout.columns).unionByName(
            updates.select(*self.layout.columns)
        )

    def _holds_any(self, partitions: Collection[str]) -> bool:
        return not set(partitions).isdisjoint(self.partitions())

    @property
    def _journal(self) -> Location:
        return self.folder / "_changes"

    @property
    def _pending(self) -> Location:
        return self._journal / "pending"

    def _applied(self, change_id: str) -> Location:
        return self._journal / f"applied-{change_id}"
