"""Tables stored as plain directories of CSV or Parquet files."""

import math
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc, col, desc, lit, pmod, xxhash64

from fillflow.functions.clock import period_start
from fillflow.joins import semi_join
from fillflow.schemas import CSV_HEADERS, ColumnTypes, to_ddl
from fillflow.sources.folders import Location, batched_listing

ROWS_PER_FILE = 2_000_000
LARGE_PARTITION_ROWS = 250_000

BUCKETS_SETTING = "spark.fillflow.buckets"
DEFAULT_BUCKETS = 16
ROWS_PER_BUCKET = 10_000_000

_OWN_FILE_PREFIXES = ("part-", "_SUCCESS", "_temporary", ".part-", "._SUCCESS")

CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "enforceSchema": "false",
    "mode": "FAILFAST",
}

_CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Multiline CSV is not splittable, so each file is read by one task and must stay small.
    "maxRecordsPerFile": str(ROWS_PER_FILE),
}


@dataclass(frozen=True)
class Partitioning:
    """A table's partition column and how it is derived from the ``source`` column."""

    name: str
    data_type: str
    source: str
    derive: Callable[[Column], Column]

    def add_to(self, rows: DataFrame) -> DataFrame:
        """Add the partition column to ``rows`` if it is missing."""
        if self.name in rows.columns:
            return rows
        return rows.withColumn(self.name, self.derive(col(self.source)))


def partition_by_period(period: str, time_column: str = "filled_at") -> Partitioning:
    """Partition by the ``trade_date``, ``week_start`` or ``month_start`` of ``time_column``."""
    name = "trade_date" if period == "day" else f"{period}_start"
    return Partitioning(name, "date", time_column, lambda ts: period_start(ts, period))


def partition_by_bucket(num_buckets: int, key: str) -> Partitioning:
    """Partition by ``bucket``, derived from a hash of the ``key`` column."""
    return Partitioning(
        "bucket", "bigint", key, lambda value: pmod(xxhash64(value), num_buckets)
    )


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, partitioning, sort order and file format.

    ``order`` lists the sort columns, with a leading ``-`` for descending. The order holds across a
    directory's files when they are read by file name. Partitioned tables require it because it is
    also used to split large partitions across tasks. Unpartitioned tables may be sorted by columns
    they do not store.
    """

    columns: ColumnTypes
    partitioning: Partitioning | None = None
    order: Sequence[str] = ()
    is_csv: bool = False

    def __post_init__(self) -> None:
        if self.partitioning and not self.order:
            raise ValueError("A partitioned layout needs an order")

    def conform(self, rows: DataFrame, *extra_columns: str) -> DataFrame:
        """Select the schema's columns, cast to their types, followed by ``extra_columns``."""
        cast_exprs = (
            f"CAST({name} AS {data_type})" for name, data_type in self.columns.items()
        )
        return rows.selectExpr(*cast_exprs, *extra_columns)


def resolve_bucketed_layout(
    spark: SparkSession,
    folder: str,
    layout: TableLayout,
    key: str,
    expected_rows: int = 0,
) -> TableLayout:
    """Return the layout for a table in ``folder`` that is hash-partitioned by ``key``.

    The bucket count is chosen at table creation and persisted. Unless set in the session config,
    it scales with ``expected_rows`` so that rewriting a bucket stays cheap.
    """
    bucket_count_file = Location(spark, folder) / "_buckets"
    if not bucket_count_file.exists():
        default_count = max(DEFAULT_BUCKETS, math.ceil(expected_rows / ROWS_PER_BUCKET))
        bucket_count_file.create_text(
            spark.conf.get(BUCKETS_SETTING, str(default_count))
        )
    return replace(
        layout,
        partitioning=partition_by_bucket(int(bucket_count_file.read_text()), key),
    )


def empty_dataframe(spark: SparkSession, columns: ColumnTypes) -> DataFrame:
    """Return an empty DataFrame that the optimizer prunes from any plan that uses it."""
    null_exprs = (
        f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in columns.items()
    )
    return spark.range(1).selectExpr(*null_exprs).limit(0)


class StoredTable:
    """A table backed by a directory of files with a declared layout."""

    def __init__(self, spark: SparkSession, folder: str, layout: TableLayout) -> None:
        self.spark = spark
        self.folder = Location(spark, folder)
        self.layout = layout
        partitioning = layout.partitioning
        self._folder_columns = (
            {partitioning.name: partitioning.data_type} if partitioning else {}
        )

    def partitions(self) -> list[str]:
        """List the values of the existing partition directories as strings."""
        return list(map(self._partition_value, self._partition_folder("*").matches()))

    def partitions_of(self, rows: DataFrame) -> dict[str, int]:
        """Count ``rows`` by partition, collecting one entry per period or bucket."""
        partitioning = self.layout.partitioning
        counts = partitioning.add_to(rows).groupBy(partitioning.name).count()
        counts_by_value = counts.select(col(partitioning.name).cast("string"), "count")
        return dict(sorted(counts_by_value.collect()))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table or only the given partitions. A table without files is empty."""
        if partitions is None:
            folders = [self.folder] if self.folder.exists() else []
        else:
            existing_partitions = sorted(
                set(partitions).intersection(self.partitions())
            )
            folders = [self._partition_folder(value) for value in existing_partitions]
        columns = {**self.layout.columns, **self._folder_columns}
        if not folders:
            return empty_dataframe(self.spark, columns)

        file_columns = {
            self._heading(name): dtype for name, dtype in self.layout.columns.items()
        }
        reader = self.spark.read.schema(
            to_ddl({**file_columns, **self._folder_columns})
        )
        if self.layout.is_csv:
            reader = reader.format("csv").options(
                **CSV_READ_OPTIONS, multiLine=True, lineSep="\n"
            )
        else:
            reader = reader.format("parquet")
        with batched_listing(self.spark):
            rows = reader.load(
                [folder.path for folder in folders], basePath=self.folder.path
            )
        return rows.toDF(*columns)

    def matching(self, keys: DataFrame) -> DataFrame:
        """Return the stored rows that match a row of ``keys`` (a semi join).

        Partitions are pruned if ``keys`` includes the partitioning's source column. Min/max filters
        on the key columns are pushed down so that Parquet can skip data outside those ranges.
        """
        key_types = {name: dtype for name, dtype in keys.dtypes if dtype != "binary"}
        ranges = (
            array(F.min(name), F.max(name)).cast("array<string>") for name in key_types
        )
        partitioning = self.layout.partitioning
        can_prune = partitioning is not None and partitioning.source in keys.columns
        rows = self.read(self.partitions_of(keys) if can_prune else None)
        for (name, dtype), bounds in zip(
            key_types.items(), keys.agg(*ranges).first(), strict=True
        ):
            rows = rows.filter(
                col(name).between(*(lit(bound).cast(dtype) for bound in bounds))
            )
        return semi_join(rows, keys)

    def overwrite(self, rows: DataFrame) -> int:
        """Overwrite an unpartitioned table and return the number of rows written.

        Raises ``FileExistsError`` if the target holds anything other than previous output, since
        the path is then probably a mistake.
        """
        for path in (self.folder / "*").matches():
            if not path.rpartition("/")[2].startswith(_OWN_FILE_PREFIXES):
                raise FileExistsError(
                    f"Will not overwrite {self.folder.path}: it holds {path}"
                )
        if self.folder.is_file():
            raise FileExistsError(
                f"Will not overwrite {self.folder.path}: it is not a folder"
            )

        write_metrics = Observation()
        sort_columns = (name.removeprefix("-") for name in self.layout.order)
        sort_only_columns = [
            name for name in sort_columns if name not in self.layout.columns
        ]
        rows = self.layout.conform(rows, *sort_only_columns)
        if self.layout.order:
            rows = rows.repartitionByRange(*self._sort_keys())
        rows = self._sorted(rows.observe(write_metrics, F.count("*").alias("rows")))
        self._writer(rows.drop(*sort_only_columns)).save(self.folder.path)
        return write_metrics.get["rows"]

    def overwrite_partitions(
        self, rows: DataFrame, row_counts: dict[str, int] | None = None
    ) -> dict[str, int]:
        """Overwrite the partitions present in ``rows`` and return the row count of each.

        Unless ``row_counts`` is provided, ``rows`` is counted before it is written, so materialize
        it first if it is expensive to compute.
        """
        row_counts = self.partitions_of(rows) if row_counts is None else row_counts
        rows = self.layout.conform(
            self.layout.partitioning.add_to(rows), *self._folder_columns
        )
        rows = self._sorted(self._distribute(rows, row_counts))
        writer = self._writer(rows).option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*self._folder_columns).save(self.folder.path)
        return row_counts

    def _distribute(self, rows: DataFrame, row_counts: dict[str, int]) -> DataFrame:
        """Repartition by the partition column, or by range if any partition needs several tasks."""
        min_tasks = min(len(row_counts), self.spark.sparkContext.defaultParallelism)
        num_tasks = max(
            1, min_tasks, math.ceil(sum(row_counts.values()) / ROWS_PER_FILE)
        )
        if any(count > LARGE_PARTITION_ROWS for count in row_counts.values()):
            num_tasks = max(num_tasks, self.spark.sparkContext.defaultParallelism)
            return rows.repartitionByRange(num_tasks, *self._sort_keys())
        return rows.repartition(num_tasks, self.layout.partitioning.name)

    def _partition_folder(self, value: str) -> Location:
        return self.folder / f"{self.layout.partitioning.name}={value}"

    def _partition_value(self, path: str) -> str:
        return path.rpartition(f"/{self.layout.partitioning.name}=")[2].partition("/")[
            0
        ]

    def _clear_partition(self, value: str, template_df: DataFrame) -> None:
        """Empty a partition with a static overwrite, since a dynamic overwrite would skip it."""
        writer = self._writer(template_df.limit(0)).option(
            "partitionOverwriteMode", "static"
        )
        subpartition_columns = list(self._folder_columns)[1:]
        writer.partitionBy(subpartition_columns).save(
            self._partition_folder(value).path
        )

    def _heading(self, name: str) -> str:
        return CSV_HEADERS.get(name, name) if self.layout.is_csv else name

    def _sort_keys(self) -> list[Column]:
        names = (*self._folder_columns, *self.layout.order)
        return [desc(name[1:]) if name.startswith("-") else asc(name) for name in names]

    def _sorted(self, rows: DataFrame) -> DataFrame:
        return (
            rows.sortWithinPartitions(*self._sort_keys()) if self.layout.order else rows
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        if not self.layout.is_csv:
            return rows.write.format("parquet").mode("overwrite")
        # Unlike the CSV writer, casting preserves microseconds and avoids scientific notation.
        casts = {
            n: f"TRY_CAST({n} AS string) AS {self._heading(n)}"
            for n in self.layout.columns
        }
        rows = rows.selectExpr(*(casts.get(name, name) for name in rows.columns))
        return rows.write.format("csv").options(**_CSV_WRITE_OPTIONS).mode("overwrite")
