"""Market data and analytics derived from fills across all accounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
    window,
)

from fillflow.functions.clock import floor_to_seconds
from fillflow.functions.fills import is_buy, is_sell, is_trade
from fillflow.functions.money import (
    as_money,
    safe_divide,
    multiply_by_lots,
    integer_sum,
)
from fillflow.joins import skew_join
from fillflow.operators.ledger import (
    LEDGER_KEY,
    merge_fills,
    usable_fills,
    with_trade_date,
)
from fillflow.operators.percentiles import cumulative_counts, exact_percentiles
from fillflow.operators.ranges import with_price_range
from fillflow.operators.trips import TRIP_KEY, build_closed_trips
from fillflow.schemas import ACCOUNT_CONTRACT_KEY, CONTRACT_DAY_KEY
from fillflow.sources.scratch import materialize


def _turnover() -> Column:
    return multiply_by_lots(col("price"), col("volume"))


def build_price_bars(fills: DataFrame, bar_minutes: int = 5) -> DataFrame:
    """Build OHLCV bars with the volume-weighted average price (VWAP) for each contract."""
    tick = struct("filled_at", "price")
    bar_start = floor_to_seconds(col("filled_at"), bar_minutes * 60)
    return (
        usable_fills(fills)
        .filter((col("volume") > 0) & (col("price") > 0))
        .groupBy("contract", bar_start.alias("bar_start"))
        .agg(
            F.min(tick)["price"].alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            F.max(tick)["price"].alias("close_price"),
            F.sum("volume").alias("volume"),
            integer_sum(when(is_buy(), col("volume"))).alias("buy_volume"),
            count("*").alias("fill_count"),
            safe_divide(F.sum(_turnover()), F.sum("volume")).alias("vwap"),
        )
        # Clamp to [low, high]: floating-point error can push the VWAP of equal prices out of range.
        .withColumn("vwap", least(greatest("vwap", "low_price"), "high_price"))
    )


def execution_vs_vwap(fills: DataFrame) -> DataFrame:
    """Compare each account's VWAP with that of all other accounts in the same contract and hour.

    The benchmark subtracts the account's totals from the hourly market totals to avoid a self-join.
    """
    side_filters = {"Buy": is_buy(), "Sell": is_sell()}

    def side_totals(side: str) -> Column:
        return struct(
            lit(side).alias("side"),
            F.sum(when(side_filters[side], col("volume"))).alias("lots"),
            F.sum(when(side_filters[side], _turnover())).alias("turnover"),
        )

    def totals(name: str) -> Column:
        turnover = F.sum(_turnover()).cast("decimal(37,8)")
        return struct(F.sum("volume").alias("lots"), turnover.alias("turnover")).alias(
            name
        )

    trades = (
        usable_fills(fills)
        .filter(is_trade() & (col("price") > 0))
        .withColumn("hour", floor_to_seconds(col("filled_at"), 3600))
    )
    account_hourly = trades.groupBy(*ACCOUNT_CONTRACT_KEY, "hour").agg(
        totals("own"), array(*map(side_totals, side_filters)).alias("sides")
    )
    market_hourly = trades.groupBy("contract", "hour").agg(totals("market"))

    own = col("own")
    market = col("market")
    lots = col("lots")
    benchmark = safe_divide(
        market["turnover"] - own["turnover"], market["lots"] - own["lots"]
    )
    has_benchmark = col("benchmark").isNotNull()
    compared_lots = integer_sum(when(has_benchmark, lots))
    return (
        skew_join(account_hourly, market_hourly, ["contract", "hour"])
        .select(*ACCOUNT_CONTRACT_KEY, benchmark.alias("benchmark"), inline("sides"))
        .filter(lots > 0)
        .groupBy(*ACCOUNT_CONTRACT_KEY, "side")
        .agg(
            F.sum(lots).alias("lots"),
            compared_lots.alias("compared_lots"),
            safe_divide(
                F.sum(when(has_benchmark, col("turnover"))), compared_lots
            ).alias("own_price"),
            safe_divide(F.sum(col("benchmark") * lots), compared_lots).alias(
                "market_price"
            ),
        )
    )


def find_price_outliers(
    fills: DataFrame, tolerance_percent: int = 10, min_peers: int = 5
) -> DataFrame:
    """Find merged fills priced over ``tolerance_percent`` from their contract-day's lower median."""
    counts = cumulative_counts(
        merge_fills(fills), CONTRACT_DAY_KEY, "price", with_trade_date(fills)
    )
    medians = exact_percentiles(counts, CONTRACT_DAY_KEY, "price", median_price=50)
    medians = materialize(medians.filter(col("in_group") >= min_peers))
    median = col("median_price")
    is_outlier = F.abs(col("price") - median) * 100 > F.abs(median) * tolerance_percent
    # Price is part of the grouping key, so filter first and aggregate only the outliers.
    outliers = merge_fills(
        skew_join(usable_fills(fills), medians, CONTRACT_DAY_KEY).filter(is_outlier),
        F.max(median).alias("median_price"),
        F.max("in_group").alias("peer_count"),
    )
    return outliers.select(*LEDGER_KEY, "volume", "median_price", "peer_count")


def trip_excursions(fills: DataFrame) -> DataFrame:
    """Compute maximum favourable and adverse excursion (MFE/MAE) per closed single-contract trip."""
    trips = (
        build_closed_trips(fills)
        .filter(~col("mixes_contracts"))
        .withColumnRenamed("last_contract", "contract")
        .select(
            *TRIP_KEY, "contract", "trip_type", "first_price", "entered_at", "exited_at"
        )
    )
    up_move = as_money(col("high_price") - col("first_price"))
    down_move = as_money(col("first_price") - col("low_price"))
    is_long = col("trip_type") == "Long"
    return (
        with_price_range(trips, fills)
        .drop("entered_at", "exited_at")
        .withColumn("best_move", when(is_long, up_move).otherwise(down_move))
        .withColumn("worst_move", when(is_long, down_move).otherwise(up_move))
    )


def aggregate_sliding_flow(
    fills: DataFrame, duration: str = "15 minutes", slide: str = "5 minutes"
) -> DataFrame:
    """Aggregate buy and sell volume and the price range per contract over sliding windows."""
    return (
        usable_fills(fills)
        .groupBy(
            "contract",
            window("filled_at", duration, slide)["start"].alias("window_start"),
        )
        .agg(
            count("*").alias("fill_count"),
            integer_sum(when(is_buy(), col("volume"))).alias("buy_lots"),
            integer_sum(when(~is_buy(), col("volume"))).alias("sell_lots"),
            F.min("price").alias("low_price"),
            F.max("price").alias("high_price"),
        )
    )
