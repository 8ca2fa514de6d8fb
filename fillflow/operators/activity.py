"""Intraday account activity: sessionization and daily loss limit breaches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from fillflow.functions.clock import floor_to_seconds, minutes_interval
from fillflow.functions.fills import net_profit
from fillflow.functions.money import money_sum
from fillflow.joins import skew_join
from fillflow.operators.ledger import usable_fills
from fillflow.operators.ordered import (
    GroupSorter,
    running_sum,
    transform_with_skew_handling,
)
from fillflow.schemas import ACCOUNT_KEY, ACCOUNT_DAY_KEY

SESSION_GAP_MINUTES = 30


def _span_aggregates() -> list[Column]:
    return [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("fill_count").alias("fill_count"),
        F.sum("volume").alias("volume"),
        money_sum("net").alias("net"),
    ]


def build_activity_spans(fills: DataFrame) -> DataFrame:
    """Pre-aggregate usable fills into one span per account and time bucket.

    Buckets are one session gap long, so none contains a session boundary, and each account has at
    most 48 per day.
    """
    time = col("filled_at")
    span_cols = {
        "started_at": time,
        "ended_at": time,
        "fill_count": lit(1),
        "net": net_profit(),
    }
    bucket = floor_to_seconds(time, SESSION_GAP_MINUTES * 60).alias("slot")
    spans = usable_fills(fills).withColumns(span_cols)
    return spans.groupBy("account_id", bucket).agg(*_span_aggregates()).drop("slot")


def fuse_spans(spans: DataFrame) -> DataFrame:
    """Merge spans or existing sessions that overlap or are at most the session gap apart."""
    account_window = Window.partitionBy("account_id").orderBy("started_at")
    prior_end = F.max("ended_at").over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("started_at") > prior_end + minutes_interval(
        SESSION_GAP_MINUTES
    )
    return (
        spans.withColumn("follows_pause", is_new_session)
        .withColumn("session_no", count_if("follows_pause").over(account_window))
        .groupBy("account_id", "session_no")
        .agg(*_span_aggregates())
        .drop("session_no")
    )


def aggregate_net_by_timestamp(fills: DataFrame) -> DataFrame:
    """Aggregate ``fill_count`` and ``net`` of usable fills per account and timestamp."""
    return (
        usable_fills(fills)
        .groupBy(*ACCOUNT_DAY_KEY, "filled_at")
        .agg(count("*").alias("fill_count"), money_sum(net_profit()).alias("net"))
    )


def _find_first_breach(net_by_timestamp: DataFrame, sorter: GroupSorter) -> DataFrame:
    net_by_timestamp = net_by_timestamp.groupBy(
        *ACCOUNT_DAY_KEY, "daily_loss_limit", "filled_at"
    ).agg(F.sum("fill_count").alias("fill_count"), money_sum("net").alias("net"))
    is_breach = col("net_so_far") <= -col("daily_loss_limit")
    first_breach = F.min(
        when(is_breach, struct("filled_at", "net_so_far", "fills_so_far"))
    )
    return (
        sorter(net_by_timestamp, "filled_at")
        .accumulate(
            net_so_far=running_sum("net"), fills_so_far=running_sum("fill_count")
        )
        .rows.groupBy(*ACCOUNT_DAY_KEY)
        .agg(
            first_breach["filled_at"].alias("breached_at"),
            first_breach["net_so_far"].alias("net_at_breach"),
            money_sum("net").alias("day_net"),
            (F.sum("fill_count") - first_breach["fills_so_far"]).alias("later_fills"),
        )
        .filter(col("breached_at").isNotNull())
    )


def find_loss_limit_breaches(
    net_by_timestamp: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return the account-days on which the running net reached the account's loss limit.

    ``net_by_timestamp`` holds rows from :func:`aggregate_net_by_timestamp` and may contain several
    partial aggregates for the same account and timestamp.
    """
    limits = accounts.filter(col("daily_loss_limit") > 0).select(
        "account_id", "daily_loss_limit"
    )
    with_limits = skew_join(net_by_timestamp, limits, ACCOUNT_KEY)
    return transform_with_skew_handling(
        with_limits, ACCOUNT_DAY_KEY, _find_first_breach, sized_by=net_by_timestamp
    )
