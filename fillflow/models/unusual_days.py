"""Detect days that deviate from an account's baseline, e.g. a takeover or reckless trading."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    bit_or,
    call_function,
    col,
    collect_list,
    count,
    greatest,
    lit,
    log,
    log1p,
    pmod,
    sqrt,
    stddev_samp,
    struct,
    when,
)

from fillflow.functions.columns import concat_matching_names
from fillflow.functions.fills import net_profit, extract_product
from fillflow.functions.money import money_sum, safe_divide, integer_sum
from fillflow.operators.ledger import usable_fills
from fillflow.schemas import ACCOUNT_DAY_KEY

ANOMALY_THRESHOLD = 3.5
"""Minimum combined score to flag a day. On a flagged day, at least one signal reaches half of it."""

# Floors for the log-scale standard deviations, so low-variance accounts can still vary a little.
_MIN_SIZE_STDDEV = 0.25
_MIN_PACE_STDDEV = 0.5

_MAX_NOVELTY_SCORE = 4.0
"""The score of a day with all fills in new hours or products, given a long history."""


def _build_daily_features(fills: DataFrame) -> DataFrame:
    """Aggregate totals, hourly fill counts and new-product fill counts per account-day."""
    hourly_totals = (
        usable_fills(fills)
        .groupBy(*ACCOUNT_DAY_KEY, "contract", F.hour("filled_at").alias("hour"))
        .agg(
            count("*").alias("fills"),
            F.sum(F.abs("volume")).alias("lots"),
            money_sum(net_profit()).alias("net"),
        )
    )
    product_window = Window.partitionBy("account_id", extract_product(col("contract")))
    is_new_product = col("trade_date") == F.min("trade_date").over(product_window)
    sums = [
        integer_sum(name).alias(name) for name in ("fills", "lots", "new_product_fills")
    ]
    return (
        hourly_totals.withColumn(
            "new_product_fills", when(is_new_product, col("fills"))
        )
        .groupBy(*ACCOUNT_DAY_KEY, "hour")
        .agg(*sums, money_sum("net").alias("net"))
        .groupBy(*ACCOUNT_DAY_KEY)
        .agg(
            *sums,
            money_sum("net").alias("net"),
            collect_list(struct("hour", "fills")).alias("by_hour"),
            bit_or(_hour_bit(col("hour"))).alias("hours"),
        )
    )


def _hour_bit(hour: Column) -> Column:
    return call_function("shiftleft", lit(1), pmod(hour, 24))


def _count_fills_in_new_hours(seen_mask: Column) -> Column:
    """Count the day's fills that are more than an hour from every hour in the bitmask."""

    def add_new_fills(acc: Column, entry: Column) -> Column:
        nearby_mask = sum(_hour_bit(entry["hour"] + offset) for offset in (-1, 0, 1))
        return acc + when(
            seen_mask.bitwiseAND(nearby_mask) == 0, entry["fills"]
        ).otherwise(0)

    return aggregate("by_hour", lit(0).cast("bigint"), add_new_fills)


def score_account_days(fills: DataFrame, min_history: int = 5) -> DataFrame:
    """Score each account-day against the account's prior days and flag anomalies as ``is_unusual``.

    ``size_score`` and ``pace_score`` are log-scale z-scores of lots per fill and fills per day,
    floored at zero. ``hours_score`` and ``products_score`` increase with the fraction of fills in
    hours and products that are new to the account. ``score`` is the Euclidean norm of the four
    signals and ``reasons`` lists those that make a day unusual. Scores are null for days with fewer
    than ``min_history`` prior days.
    """
    account_window = Window.partitionBy("account_id").orderBy("trade_date")
    history_window = account_window.rowsBetween(Window.unboundedPreceding, -1)
    fill_count = col("fills")

    def clipped_z_score(value: Column, min_stddev: float) -> Column:
        stddev = greatest(stddev_samp(value).over(history_window), lit(min_stddev))
        return greatest((value - avg(value).over(history_window)) / stddev, lit(0.0))

    def novelty_score(new_fills: Column) -> Column:
        # Down-weight short histories, where new hours and products are expected.
        history_weight = col("history_days") / (col("history_days") + 2)
        return _MAX_NOVELTY_SCORE * history_weight * safe_divide(new_fills, fill_count)

    signals = {
        "size": clipped_z_score(log1p(col("lots") / fill_count), _MIN_SIZE_STDDEV),
        "pace": clipped_z_score(log(fill_count), _MIN_PACE_STDDEV),
        "hours": novelty_score(_count_fills_in_new_hours(col("usual_hours"))),
        "products": novelty_score(col("new_product_fills")),
    }
    has_history = col("history_days") >= min_history
    daily_scores = (
        _build_daily_features(fills)
        .withColumn("history_days", count("*").over(history_window))
        .withColumn("usual_hours", bit_or("hours").over(history_window))
        .select(
            *ACCOUNT_DAY_KEY,
            fill_count.alias("fill_count"),
            *("lots", "net", "history_days"),
            *(
                when(has_history, score).alias(f"{name}_score")
                for name, score in signals.items()
            ),
        )
    )
    scores = {name: col(f"{name}_score") for name in signals}
    combined_score = sqrt(sum(score * score for score in scores.values()))
    is_unusual = has_history & (combined_score >= ANOMALY_THRESHOLD)
    reasons = concat_matching_names(
        {name: score >= ANOMALY_THRESHOLD / 2 for name, score in scores.items()}
    )
    return daily_scores.withColumns(
        {
            "score": combined_score,
            "is_unusual": is_unusual,
            "reasons": when(is_unusual, reasons),
        }
    )
