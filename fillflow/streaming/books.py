"""Streaming jobs that maintain the ledger, round trip and position tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from fillflow.functions.fills import fill_sum_aggregates
from fillflow.functions.money import money_sum
from fillflow.operators.ledger import merge_fills, with_trade_date
from fillflow.operators.positions import current_positions
from fillflow.operators.trips import TRIP_KEY, summarize_round_trips
from fillflow.schemas import (
    ACCOUNT_CONTRACT_KEY,
    ACCOUNT_DAY_KEY,
    FILL_ORDER,
    MERGED_VALUE_COLUMNS,
    MONEY_TYPE,
    MONEY_SUM_TYPE,
    TRIP_VALUE_COLUMNS,
)
from fillflow.sources.batch_log import StreamLog, keep_latest_batch, with_tombstones
from fillflow.sources.scratch import materialize
from fillflow.sources.stored import (
    TableLayout,
    partition_by_period,
    resolve_bucketed_layout,
)
from fillflow.streaming.base import StreamJob

_LEDGER_VALUE_COLUMNS = {
    **MERGED_VALUE_COLUMNS,
    "fill_count": "bigint",
    "last_loaded_at": "timestamp_ntz",
}
LIVE_LEDGER_LAYOUT = TableLayout(
    {"account_id": "bigint", **_LEDGER_VALUE_COLUMNS},
    partition_by_period("day"),
    order=("account_id", *FILL_ORDER),
)

FILL_LOG_LAYOUT = TableLayout(
    {"account_id": "bigint", "trade_date": "date", **MERGED_VALUE_COLUMNS},
    partition_by_period("week", "trade_date"),
    order=("trade_date", "account_id", "filled_at"),
)
LIVE_TRIPS_LAYOUT = TableLayout(
    {
        "account_id": "bigint",
        "trade_date": "date",
        "trip_no": "bigint",
        **TRIP_VALUE_COLUMNS,
    },
    partition_by_period("week", "trade_date"),
    order=TRIP_KEY,
)

LIVE_POSITIONS_LAYOUT = TableLayout(
    {
        "account_id": "bigint",
        "contract": "string",
        "bought_lots": "bigint",
        "sold_lots": "bigint",
        "net_position": "bigint",
        "net": MONEY_SUM_TYPE,
        "last_at": "timestamp_ntz",
        "last_price": MONEY_TYPE,
    },
    order=ACCOUNT_CONTRACT_KEY,
)


def _aggregate_ledger_rows(ledger_rows: DataFrame) -> DataFrame:
    return ledger_rows.groupBy("account_id", *FILL_ORDER).agg(
        *fill_sum_aggregates(),
        F.sum("fill_count").alias("fill_count"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )


class LedgerStream(StreamJob):
    """Merges fills into a date-partitioned ledger, adding late partial fills to existing rows."""

    def __init__(self, spark: SparkSession, output_folder: str) -> None:
        super().__init__(spark, output_folder)
        self.ledger = StreamLog(
            spark, f"{output_folder}/ledger", LIVE_LEDGER_LAYOUT, _aggregate_ledger_rows
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        merged_fills = materialize(
            merge_fills(batch_df, F.max("loaded_at").alias("last_loaded_at"))
        )
        self.ledger.append(batch_id, merged_fills)

    def result(self) -> DataFrame:
        return with_trade_date(self.ledger.current()).select(
            *ACCOUNT_DAY_KEY, *_LEDGER_VALUE_COLUMNS
        )


class RoundTripStream(StreamJob):
    """Publishes round trips as they close.

    A late fill can change every later trip that day, so each account-day in a batch is recomputed
    from the fill log. The log also preserves open positions across restarts.
    """

    def __init__(self, spark: SparkSession, output_folder: str) -> None:
        super().__init__(spark, output_folder)
        self.fills = StreamLog(spark, f"{output_folder}/fills", FILL_LOG_LAYOUT)
        keep_latest = keep_latest_batch(ACCOUNT_DAY_KEY, never_null="trip_no")
        self.trips = StreamLog(
            spark, f"{output_folder}/trips", LIVE_TRIPS_LAYOUT, keep_latest
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        merged_fills = materialize(merge_fills(batch_df))
        self.fills.append(batch_id, merged_fills)
        affected_days = merged_fills.select(*ACCOUNT_DAY_KEY)
        trips = summarize_round_trips(self.fills.matching(affected_days))
        self.trips.append(batch_id, materialize(with_tombstones(affected_days, trips)))

    def result(self) -> DataFrame:
        return self.trips.current()


def _aggregate_positions(deltas: DataFrame) -> DataFrame:
    latest_fill = F.max(struct("last_at", "last_price"))
    return deltas.groupBy(*ACCOUNT_CONTRACT_KEY).agg(
        *(
            F.sum(name).alias(name)
            for name in ("bought_lots", "sold_lots", "net_position")
        ),
        money_sum("net").alias("net"),
        *(latest_fill[name].alias(name) for name in ("last_at", "last_price")),
    )


class PositionStream(StreamJob):
    """Maintains each account's position in every contract.

    Each batch appends deltas, so the job holds no in-memory state and does not read prior output.
    """

    def __init__(self, spark: SparkSession, output_folder: str) -> None:
        super().__init__(spark, output_folder)
        layout = resolve_bucketed_layout(
            spark, output_folder, LIVE_POSITIONS_LAYOUT, "account_id"
        )
        self.positions = StreamLog(
            spark, f"{output_folder}/positions", layout, _aggregate_positions
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.positions.append(batch_id, materialize(current_positions(batch_df)))

    def result(self) -> DataFrame:
        return self.positions.current()
