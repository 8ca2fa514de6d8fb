"""Sketches, sampling and resampling. All randomness is hash-based, so results are reproducible."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    rint,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from fillflow.functions.clock import PERIODS, period_start
from fillflow.functions.money import money_sum, safe_divide
from fillflow.joins import skew_join
from fillflow.operators.ledger import usable_fills
from fillflow.operators.ordered import (
    GroupSorter,
    group_count,
    transform_with_skew_handling,
)
from fillflow.operators.trips import TRIP_KEY, build_closed_trips
from fillflow.schemas import ACCOUNT_KEY, ACCOUNT_DAY_KEY, CONTRACT_DAY_KEY
from fillflow.sources.scratch import materialize

SKETCH_BITS = 14
"""A sketch has 2 ** 14 registers: at most 16 KB, with a standard error of about 0.8%."""

QUANTILE_ACCURACY = 10_000
"""Limits the rank error of an approximate quantile to 1/10,000 of the group's row count."""

_HASH_RANGE = 2**32
_SMALLEST_AMOUNTS_PER_UNIT = 10**8


def _uniform_hash(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic integer from 0 to ``_HASH_RANGE - 1``."""
    return shiftrightunsigned(xxhash64(*columns), 32)


def build_daily_account_sketches(fills: DataFrame) -> DataFrame:
    """Count usable fills and build a HyperLogLog sketch of accounts per contract and day."""
    # Pre-aggregate cheaply: Spark falls back to sort-based aggregation with many sketches per task.
    return (
        usable_fills(fills)
        .groupBy(*CONTRACT_DAY_KEY, "account_id")
        .count()
        .groupBy(*CONTRACT_DAY_KEY)
        .agg(
            F.sum("count").alias("fill_count"),
            hll_sketch_agg("account_id", SKETCH_BITS).alias("accounts"),
        )
    )


def estimate_active_accounts(sketches: DataFrame) -> DataFrame:
    """Estimate each contract's distinct accounts per day, week and month from daily sketches."""
    periods = (
        struct(
            lit(period).alias("period_kind"),
            period_start(col("trade_date"), period).alias("period_start"),
        )
        for period in PERIODS
    )
    return (
        sketches.select(inline(array(*periods)), "contract", "fill_count", "accounts")
        .groupBy("period_kind", "period_start", "contract")
        .agg(
            F.sum("fill_count").alias("fill_count"),
            hll_sketch_estimate(hll_union_agg("accounts")).alias("account_estimate"),
        )
    )


def find_dominant_accounts(fills: DataFrame, min_percent: float = 2) -> DataFrame:
    """Return the accounts with at least ``min_percent`` of a contract's volume.

    ``lots_estimate`` is exact: map-side aggregation per account is cheap enough that no
    approximation is needed.
    """
    trades = usable_fills(fills).filter(col("volume") > 0)
    account_totals = trades.groupBy("contract", "account_id").agg(
        F.sum("volume").alias("lots_estimate")
    )
    contract_totals = account_totals.groupBy("contract").agg(
        F.sum("lots_estimate").alias("contract_lots")
    )
    return skew_join(account_totals, contract_totals, ["contract"]).filter(
        col("lots_estimate") * 100 >= col("contract_lots") * min_percent
    )


def estimate_trip_quantiles(
    fills: DataFrame, percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Compute approximate percentiles of trip profit and holding time per contract."""
    quantile_columns = {"net_quantile": "net", "seconds_quantile": "seconds"}

    def approx_quantiles(column: str) -> Column:
        probabilities = [percentile / 100 for percentile in percentiles]
        return percentile_approx(
            col(column).cast("double"), probabilities, QUANTILE_ACCURACY
        )

    return (
        build_closed_trips(fills)
        .groupBy(col("last_contract").alias("contract"))
        .agg(
            F.count("*").alias("trip_count"),
            *(
                approx_quantiles(column).alias(name)
                for name, column in quantile_columns.items()
            ),
        )
        .withColumn("pct", lit(list(percentiles)))
        .select("contract", "trip_count", inline(arrays_zip("pct", *quantile_columns)))
        .select("contract", "pct", "trip_count", *quantile_columns)
    )


def sample_account_days(fills: DataFrame, fraction: float) -> DataFrame:
    """Sample a ``fraction`` of account-days by key hash and return all of their usable fills."""
    return usable_fills(fills).filter(
        _uniform_hash(*ACCOUNT_DAY_KEY) < int(fraction * _HASH_RANGE)
    )


def _poisson_draw(uniform: Column) -> Column:
    """Convert a uniform hash to a Poisson(1) count by inverse transform sampling."""
    cdf = list(accumulate(math.exp(-1) / math.factorial(count) for count in range(12)))
    draw = lit(len(cdf))
    for count, threshold in reversed(list(enumerate(cdf))):
        draw = when(uniform < int(threshold * _HASH_RANGE), count).otherwise(draw)
    return draw


def bootstrap_expectancy(
    fills: DataFrame,
    confidence: float = 0.9,
    num_resamples: int = 300,
    min_trips: int = 30,
) -> DataFrame:
    """Compute a bootstrap confidence interval for each account's mean profit per trip.

    Sampling with replacement would require all of an account's trips in one partition. The Poisson
    bootstrap weights each trip independently in each resample, so only sums need to be combined.
    Trips are partitioned by account first, so each task holds sums for its own accounts only.
    """
    trips = materialize(build_closed_trips(fills).select(*TRIP_KEY, "net"))
    account_stats = (
        trips.groupBy("account_id")
        .agg(
            F.count("*").alias("trip_count"),
            safe_divide(money_sum("net"), F.count("*")).alias("mean_net"),
            F.min("net").cast("double").alias("worst"),
            F.max("net").cast("double").alias("best"),
        )
        .filter(col("trip_count") >= min_trips)
    )
    # Scale to integers for order-independent sums; doubles sum much faster than decimals.
    scaled_net = (col("net") * _SMALLEST_AMOUNTS_PER_UNIT).cast("double")
    weight = col("copies")
    tail_prob = (1 - confidence) / 2

    def compute_intervals(trip_subset: DataFrame, sorter: GroupSorter) -> DataFrame:
        counted = sorter(trip_subset, "trade_date", "trip_no").accumulate(
            trip_count=group_count()
        )
        return (
            counted.rows.filter(col("trip_count") >= min_trips)
            .select(
                "account_id",
                scaled_net.alias("amount"),
                xxhash64(*TRIP_KEY).alias("seed"),
            )
            .withColumn("resample", explode(sequence(lit(1), lit(num_resamples))))
            .withColumn("uniform", _uniform_hash("seed", "resample"))
            .withColumn("copies", _poisson_draw(col("uniform")))
            .groupBy("account_id", "resample")
            .agg(
                safe_divide(F.sum(weight * col("amount")), F.sum(weight)).alias("mean")
            )
            .groupBy("account_id")
            .agg(F.percentile(rint("mean"), [tail_prob, 1 - tail_prob]).alias("ends"))
        )

    intervals = transform_with_skew_handling(trips, ACCOUNT_KEY, compute_intervals)

    def interval_bound(index: int) -> Column:
        bound = col("ends")[index] / _SMALLEST_AMOUNTS_PER_UNIT
        return least(greatest(bound, "worst"), "best")

    return account_stats.join(intervals, "account_id").select(
        "account_id",
        "trip_count",
        "mean_net",
        interval_bound(0).alias("low_mean"),
        interval_bound(1).alias("high_mean"),
    )
