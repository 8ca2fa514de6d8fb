"""Streaming jobs that monitor losses, order flow and trading sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fillflow.functions.clock import minutes_interval
from fillflow.operators import activity
from fillflow.operators.ledger import is_usable
from fillflow.operators.market import aggregate_sliding_flow
from fillflow.schemas import ACCOUNT_DAY_KEY, FILLS_SCHEMA, MONEY_TYPE, MONEY_SUM_TYPE
from fillflow.sources.batch_log import (
    BatchLog,
    StreamLog,
    keep_latest_batch,
    with_tombstones,
)
from fillflow.sources.scratch import materialize
from fillflow.sources.stored import TableLayout, partition_by_period
from fillflow.streaming.base import StreamJob

LATE_AFTER_MINUTES = 10

NET_PNL_LOG_LAYOUT = TableLayout(
    {
        "account_id": "bigint",
        "trade_date": "date",
        "filled_at": "timestamp_ntz",
        "fill_count": "bigint",
        "net": MONEY_SUM_TYPE,
    },
    partition_by_period("week", "trade_date"),
    order=("trade_date", "account_id", "filled_at"),
)
LOSS_ALERTS_LAYOUT = TableLayout(
    {
        "account_id": "bigint",
        "trade_date": "date",
        "breached_at": "timestamp_ntz",
        "net_at_breach": MONEY_SUM_TYPE,
        "day_net": MONEY_SUM_TYPE,
        "later_fills": "bigint",
    },
    partition_by_period("month", "trade_date"),
    order=ACCOUNT_DAY_KEY,
)
FLOW_WINDOWS_LAYOUT = TableLayout(
    {
        "contract": "string",
        "window_start": "timestamp_ntz",
        "fill_count": "bigint",
        "buy_lots": "bigint",
        "sell_lots": "bigint",
        "low_price": MONEY_TYPE,
        "high_price": MONEY_TYPE,
    },
    partition_by_period("month", "window_start"),
    order=("contract", "window_start"),
)
SESSIONS_LAYOUT = TableLayout(
    {
        "account_id": "bigint",
        "started_at": "timestamp_ntz",
        "ended_at": "timestamp_ntz",
        "fill_count": "bigint",
        "volume": "bigint",
        "net": MONEY_SUM_TYPE,
    },
    partition_by_period("week", "ended_at"),
    order=("account_id", "started_at"),
)


class LossAlertStream(StreamJob):
    """Maintains one alert per account-day that reached its loss limit.

    Each account-day in a batch is re-evaluated, so a late fill can update or retract an alert.
    """

    def __init__(
        self, spark: SparkSession, output_folder: str, accounts: DataFrame
    ) -> None:
        super().__init__(spark, output_folder)
        self.accounts = accounts
        self.moments = StreamLog(spark, f"{output_folder}/moments", NET_PNL_LOG_LAYOUT)
        keep_latest = keep_latest_batch(ACCOUNT_DAY_KEY, never_null="breached_at")
        self.alerts = StreamLog(
            spark, f"{output_folder}/alerts", LOSS_ALERTS_LAYOUT, keep_latest
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        net_by_timestamp = materialize(activity.aggregate_net_by_timestamp(batch_df))
        self.moments.append(batch_id, net_by_timestamp)
        affected_days = net_by_timestamp.select(*ACCOUNT_DAY_KEY)
        alerts = activity.find_loss_limit_breaches(
            self.moments.matching(affected_days), self.accounts
        )
        self.alerts.append(
            batch_id, materialize(with_tombstones(affected_days, alerts))
        )

    def result(self) -> DataFrame:
        return self.alerts.current()


def _aggregate_windows(windows: DataFrame) -> DataFrame:
    return windows.groupBy("contract", "window_start").agg(
        *(F.sum(name).alias(name) for name in ("fill_count", "buy_lots", "sell_lots")),
        F.min("low_price").alias("low_price"),
        F.max("high_price").alias("high_price"),
    )


class ContractFlowStream(StreamJob):
    """Aggregates order flow per contract over 15-minute sliding windows, excluding late fills.

    Lateness is based on each fill's own ``loaded_at``. A watermark would depend on the order in
    which files are read and could produce different results on replay.
    """

    def __init__(self, spark: SparkSession, output_folder: str) -> None:
        super().__init__(spark, output_folder)
        self.windows = StreamLog(
            spark, f"{output_folder}/windows", FLOW_WINDOWS_LAYOUT, _aggregate_windows
        )
        self.late_fills = BatchLog(
            spark, f"{output_folder}/late_fills", TableLayout(FILLS_SCHEMA)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        is_late = col("loaded_at") > col("filled_at") + minutes_interval(
            LATE_AFTER_MINUTES
        )
        self.late_fills.append(batch_id, batch_df.filter(is_usable() & is_late))
        self.windows.append(
            batch_id, materialize(aggregate_sliding_flow(batch_df.filter(~is_late)))
        )

    def result(self) -> DataFrame:
        return self.windows.current()


class SessionStream(StreamJob):
    """Maintains each account's trading sessions. A late fill may extend a session or merge two.

    Each batch appends its own sessions, which the table merges with overlapping or adjacent ones.
    """

    def __init__(self, spark: SparkSession, output_folder: str) -> None:
        super().__init__(spark, output_folder)
        folder = f"{output_folder}/sessions"
        self.sessions = StreamLog(spark, folder, SESSIONS_LAYOUT, activity.fuse_spans)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        sessions = activity.fuse_spans(activity.build_activity_spans(batch_df))
        self.sessions.append(batch_id, materialize(sessions))

    def result(self) -> DataFrame:
        return self.sessions.current()
