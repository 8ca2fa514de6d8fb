"""Ledger storage with daily partitions for active data and monthly partitions for archived data."""

from collections.abc import Collection, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fillflow.joins import semi_join, anti_join
from fillflow.operators.ledger import filter_latest_day
from fillflow.schemas import ACCOUNT_DAY_KEY, MERGED_VALUE_COLUMNS
from fillflow.sources.folders import Location
from fillflow.sources.scratch import materialize
from fillflow.sources.stored import TableLayout, StoredTable, partition_by_period
from fillflow.sources.upserts import UpsertTable

DAILY_LEDGER_LAYOUT = TableLayout(
    {"account_id": "string", **MERGED_VALUE_COLUMNS},
    partition_by_period("day"),
    order=("-filled_at", "account_id", "contract", "side", "price"),
    is_csv=True,
)
MONTHLY_LEDGER_LAYOUT = replace(
    DAILY_LEDGER_LAYOUT, partitioning=partition_by_period("month")
)
ACCOUNT_DAYS_LAYOUT = TableLayout({"account_id": "string", "trade_date": "date"})

RETIRED_MARKER = "_RETIRED"


def _month_start(date: str) -> str:
    return f"{date[:-2]}01"


def _is_filled_on(dates: Iterable[str]) -> Column:
    return col("filled_at").cast("date").cast("string").isin(list(dates))


class Ledger(UpsertTable):
    """Merged fills partitioned by date and sorted newest first.

    Each date is read from its daily partition, falling back to the monthly archive if that
    partition is retired or missing. Every row is therefore read exactly once, even during
    archiving. A late correction reactivates the daily partition.

    An index tracks each account's trade dates. It is updated before rows are written, so after an
    interrupted write it may list dates that have no data, but it never omits a date.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, DAILY_LEDGER_LAYOUT)
        self.months = UpsertTable(
            spark, (self.folder / "_archive" / "months").path, MONTHLY_LEDGER_LAYOUT
        )
        self._index = StoredTable(
            spark, (self.folder / "_index" / "days").path, ACCOUNT_DAYS_LAYOUT
        )

    def exists(self) -> bool:
        """Return whether a ledger has been written at this location, even an empty one."""
        return self._is_indexed() or bool(self.partitions() or self.months.partitions())

    def open(self) -> "Ledger":
        """Recover any interrupted write and return this ledger, which must already exist."""
        if not self.exists():
            raise FileNotFoundError(f"There is no ledger in {self.folder.path}")
        self.recover()
        self.months.recover()
        return self

    def overwrite_partitions(
        self, df: DataFrame, row_counts: dict[str, int] | None = None
    ) -> dict[str, int]:
        account_days_df = ACCOUNT_DAYS_LAYOUT.conform(
            self.layout.partitioning.add_to(df)
        )
        if not self._is_indexed():
            account_days_df = account_days_df.union(
                self.read().select(*ACCOUNT_DAY_KEY)
            )
        new_days_df = anti_join(account_days_df.distinct(), self._index.read())
        new_days_df.write.mode("append").parquet(self._index.folder.path)
        return super().overwrite_partitions(df, row_counts)

    def latest_days(self) -> DataFrame:
        """Materialize each account's latest trading day.

        Only the matching partitions are scanned, once each, unless the index is missing or stale.
        """
        if self._is_indexed():
            latest_date = F.max("trade_date").alias("trade_date")
            latest_dates_df = self._index.read().groupBy("account_id").agg(latest_date)
            accounts_per_date = self.partitions_of(latest_dates_df)
            fills_df = materialize(
                semi_join(self.read(accounts_per_date), latest_dates_df)
            )
            if fills_df.select("account_id").distinct().count() == sum(
                accounts_per_date.values()
            ):
                return fills_df
        return materialize(filter_latest_day(self.read()))

    def _is_indexed(self) -> bool:
        return (self._index.folder / "_SUCCESS").exists()

    def _holds_any(self, partitions: Collection[str]) -> bool:
        months = set(map(_month_start, partitions))
        return super()._holds_any(partitions) or self.months._holds_any(months)

    def live_dates(self) -> list[str]:
        """Return the dates that have an active (not retired) daily partition."""
        markers = (self._partition_folder("*") / RETIRED_MARKER).matches()
        retired_dates = set(map(self._partition_value, markers))
        return [date for date in self.partitions() if date not in retired_dates]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read merged fills, optionally filtered by date; ``stored_by`` is ``day`` or ``month``."""
        live_dates = set(self.live_dates())
        daily_df = super().read(
            live_dates if partitions is None else live_dates.intersection(partitions)
        )
        archived_df = self._read_archived(
            None if partitions is None else set(partitions) - live_dates, live_dates
        )
        return daily_df.withColumn("stored_by", lit("day")).unionByName(
            archived_df.withColumn("stored_by", lit("month"))
        )

    def _read_archived(self, dates: set[str] | None, live_dates: set[str]) -> DataFrame:
        if dates is None:
            months = self.months.partitions()
            date_filter = ~_is_filled_on(
                date for date in live_dates if _month_start(date) in months
            )
        else:
            months, date_filter = set(map(_month_start, dates)), _is_filled_on(dates)
        archived_df = (
            self.months.read(months).filter(date_filter).select(*self.layout.columns)
        )
        return self.layout.partitioning.add_to(archived_df)

    def archive_finished_months(self) -> list[str]:
        """Compact all but the latest month into monthly partitions and return the months written.

        Daily partitions are retired only after their month is fully written. They are marked rather
        than deleted: readers skip them, and a retention policy may remove them.
        """
        self.recover()
        live_dates = self.live_dates()
        latest_month = _month_start(
            max(live_dates, key=lambda date: (len(date), date), default="")
        )
        dates_to_archive = [
            date for date in live_dates if _month_start(date) != latest_month
        ]
        months = sorted({_month_start(date) for date in dates_to_archive})
        if not months:
            return months
        daily_df = super().read(dates_to_archive)
        self.months.revise(
            months,
            lambda stored_df: self._extend(
                stored_df.filter(~_is_filled_on(dates_to_archive)), daily_df
            ),
        )
        markers = [
            self._partition_folder(date) / RETIRED_MARKER for date in dates_to_archive
        ]
        with ThreadPoolExecutor() as pool:
            list(pool.map(Location.touch, markers))
        return months
