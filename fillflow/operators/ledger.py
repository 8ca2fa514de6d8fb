"""The ledger: usable fills, with the partial fills of an order merged into one row."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string, struct, when

from fillflow.functions.fills import fill_sum_aggregates, net_profit
from fillflow.functions.money import money_sum, null_to_zero
from fillflow.joins import semi_join
from fillflow.schemas import ACCOUNT_DAY_KEY, FILL_ORDER

LEDGER_KEY = (*ACCOUNT_DAY_KEY, *FILL_ORDER)

# Trader-facing file name template for a daily ledger; the date format is yyyy-MM-dd.
DAY_LABEL = "trades_merged_%s.csv"


def with_trade_date(fills: DataFrame) -> DataFrame:
    """Add ``trade_date`` if missing. The date rolls over at midnight, not at session close."""
    if "trade_date" in fills.columns:
        return fills
    return fills.withColumn("trade_date", col("filled_at").cast("date"))


def is_usable() -> Column:
    """Check that a fill has the required ledger fields: timestamp, contract, side and price."""
    return (
        col("filled_at").isNotNull()
        & col("contract").isNotNull()
        & (col("contract") != "")
        & col("side").isNotNull()
        & (col("side") != "")
        & col("price").isNotNull()
    )


def usable_fills(fills: DataFrame) -> DataFrame:
    """Filter to usable fills, adding ``trade_date`` and replacing null volumes with 0."""
    return (
        with_trade_date(fills)
        .filter(is_usable())
        .withColumn("volume", null_to_zero("volume"))
    )


def merge_fills(fills: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Aggregate usable fills by account, timestamp, contract, side and price.

    Rows are not deduplicated, because an order often has identical partial fills. ``fill_count`` is
    the number of rows merged.
    """
    return (
        usable_fills(fills)
        .groupBy(*LEDGER_KEY)
        .agg(*fill_sum_aggregates(), count("*").alias("fill_count"), *extra_aggregates)
    )


def filter_latest_day(ledger: DataFrame) -> DataFrame:
    """Return the rows from each account's latest trading day."""
    latest_dates = ledger.groupBy("account_id").agg(
        F.max("trade_date").alias("trade_date")
    )
    return semi_join(ledger, latest_dates)


def daily_totals(fills: DataFrame) -> DataFrame:
    """Aggregate row count, volume, profit, fees and ``net`` of usable fills per account-day."""
    return (
        usable_fills(fills)
        .groupBy(*ACCOUNT_DAY_KEY)
        .agg(count("*").alias("fill_count"), *fill_sum_aggregates())
        .withColumn("net", net_profit())
    )


def aggregate_net_by_account(fills: DataFrame) -> DataFrame:
    """Sum ``net`` over all usable fills per account."""
    return (
        usable_fills(fills)
        .groupBy("account_id")
        .agg(money_sum(net_profit()).alias("net"))
    )


def build_daily_manifest(fills: DataFrame) -> DataFrame:
    """List each account-day's file label, merged and original row counts, and latest-day flag."""
    daily_counts = (
        merge_fills(fills)
        .groupBy(*ACCOUNT_DAY_KEY)
        .agg(count("*").alias("row_count"), F.sum("fill_count").alias("fill_count"))
    )
    latest_date = F.max("trade_date").over(Window.partitionBy("account_id"))
    return daily_counts.select(
        *ACCOUNT_DAY_KEY,
        format_string(DAY_LABEL, col("trade_date").cast("string")).alias("file_label"),
        "row_count",
        "fill_count",
        (col("trade_date") == latest_date).alias("is_latest"),
    )


def find_restatements(old_fills: DataFrame, new_fills: DataFrame) -> DataFrame:
    """Find merged fills added, removed or changed between two exports, on account-days both cover.

    Price is part of the ledger key, so a price correction appears as one removed row and one added
    row.
    """
    old_fills = usable_fills(old_fills)
    new_fills = usable_fills(new_fills)
    amount_columns = ("volume", "pnl", "fees")

    def build_snapshot(name: str, fills: DataFrame, other: DataFrame) -> DataFrame:
        merged = merge_fills(semi_join(fills, other.select(*ACCOUNT_DAY_KEY)))
        return merged.select(*LEDGER_KEY, struct(*amount_columns).alias(name))

    old, new = col("old"), col("new")
    change_kind = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        build_snapshot("old", old_fills, new_fills)
        .join(build_snapshot("new", new_fills, old_fills), list(LEDGER_KEY), "full")
        .filter(~old.eqNullSafe(new))
        .select(
            *LEDGER_KEY,
            change_kind.alias("change_kind"),
            *(
                col(version)[name].alias(f"{version}_{name}")
                for name in amount_columns
                for version in ("old", "new")
            ),
        )
    )
