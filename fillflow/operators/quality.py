"""Data quality checks on fills, raw records, and the ledger and summary derived from them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    try_mod,
    when,
)

from fillflow.functions.clock import (
    minutes_interval,
    parse_local_timestamp,
    seconds_between,
    time_verdict,
    to_ledger_time,
)
from fillflow.functions.columns import concat_matching_names
from fillflow.functions.fills import is_buy, is_sell, net_profit
from fillflow.functions.money import as_money, money_sum, null_to_zero, integer_sum
from fillflow.operators.ledger import is_usable, with_trade_date
from fillflow.operators.ordered import (
    GroupSorter,
    running_max,
    running_sum,
    transform_with_skew_handling,
)
from fillflow.operators.percentiles import cumulative_counts, exact_percentiles
from fillflow.operators.trips import TRIP_KEY, build_all_trips
from fillflow.schemas import ACCOUNT_KEY, REQUIRED_FIELDS


def find_incomplete_fills(
    fills: DataFrame, required: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Return rows with null or empty required fields, listing them in ``missing_fields``."""
    dtypes = dict(fills.dtypes)
    missing_columns = [name for name in required if name not in dtypes]
    if missing_columns:
        raise ValueError(
            f"The input lacks required columns: {', '.join(missing_columns)}"
        )

    def is_missing(name: str) -> Column:
        value = col(name)
        return (
            value.isNull() | (value == "")
            if dtypes[name] == "string"
            else value.isNull()
        )

    missing_fields = concat_matching_names(
        {name: is_missing(name) for name in required}
    )
    return fills.withColumn("missing_fields", missing_fields).filter(
        col("missing_fields") != ""
    )


def audit_timestamps(records: DataFrame) -> DataFrame:
    """Count each account's broker timestamps by validation result.

    ``odd_shift_count`` counts valid timestamps whose broker-to-ledger offset is not exactly one
    hour, which happens when only one of the two time zones has made its DST transition.
    """
    broker_time = parse_local_timestamp(col("time_stamp"))
    classified = records.select(
        "account_id",
        "received_at",
        time_verdict(col("time_stamp")).alias("verdict"),
        (to_ledger_time(broker_time) - broker_time != minutes_interval(60)).alias(
            "is_odd_shift"
        ),
    )
    return classified.groupBy("account_id", "verdict").agg(
        count("*").alias("record_count"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        count_if("is_odd_shift").alias("odd_shift_count"),
    )


def count_rule_violations(
    fills: DataFrame, contract_specs: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Count the fills violating each rule per account. Null and empty values are not violations."""
    rules = {
        # Flag every fill for now. Known accounts are removed by an anti join after aggregation.
        "unknown_account": lit(True),
        "unknown_contract": (col("contract") != "") & col("expires_on").isNull(),
        "unknown_side": (col("side") != "") & ~is_buy() & ~is_sell(),
        "bad_volume": col("volume") <= 0,
        "bad_price": col("price") <= 0,
        "off_tick": (col("tick_size") > 0) & (try_mod("price", "tick_size") != 0),
        "expired": col("trade_date") > col("expires_on"),
    }
    violations = array(
        *(when(is_violated, name) for name, is_violated in rules.items())
    )
    known_accounts = accounts.select(
        "account_id", lit("unknown_account").alias("rule_name")
    )
    return (
        with_trade_date(fills)
        .join(contract_specs, "contract", "left")
        .select("account_id", "filled_at", explode(violations).alias("rule_name"))
        .filter(col("rule_name").isNotNull())
        .groupBy("account_id", "rule_name")
        .agg(
            count("*").alias("fill_count"),
            F.min("filled_at").alias("first_at"),
            F.max("filled_at").alias("last_at"),
        )
        .join(known_accounts, ["account_id", "rule_name"], "anti")
    )


def _filter_out_of_order(fills: DataFrame, sorter: GroupSorter) -> DataFrame:
    arrivals = fills.groupBy(
        "account_id", "loaded_at", "filled_at", "trade_date"
    ).count()
    # Break ties by fill time so fills loaded together are never out of order with each other.
    by_load_time = sorter(arrivals, "loaded_at", "filled_at")
    with_running_max = by_load_time.accumulate(
        newest_seen=running_max(col("filled_at"))
    ).rows
    return with_running_max.filter(col("newest_seen") > col("filled_at"))


def late_fill_report(fills: DataFrame) -> DataFrame:
    """Report ingestion delay and counts of late and out-of-order fills per trading day."""
    timestamped = with_trade_date(fills).filter(col("filled_at").isNotNull())
    is_late = col("loaded_at").cast("date") > col("trade_date")
    late_counts = (
        timestamped.filter(is_late)
        .groupBy("trade_date")
        .agg(
            count("*").alias("late"),
            count_distinct("account_id").alias("late_accounts"),
        )
    )
    out_of_order_counts = (
        transform_with_skew_handling(timestamped, ACCOUNT_KEY, _filter_out_of_order)
        .groupBy("trade_date")
        .agg(F.sum("count").alias("overtaken"))
    )
    delay = seconds_between(col("filled_at"), col("loaded_at")).cast("double")
    delays = cumulative_counts(
        timestamped.withColumn("delay", delay), ["trade_date"], "delay"
    )
    percentiles = {"median_delay": 50, "p99_delay": 99, "max_delay": 100}
    return (
        exact_percentiles(delays, ["trade_date"], "delay", **percentiles)
        .join(late_counts, "trade_date", "left")
        .join(out_of_order_counts, "trade_date", "left")
        .select(
            "trade_date",
            col("in_group").alias("fill_count"),
            null_to_zero("late").alias("next_day_count"),
            null_to_zero("late_accounts").alias("next_day_accounts"),
            null_to_zero("overtaken").alias("overtaken_count"),
            *percentiles,
        )
    )


def compute_control_totals(fills: DataFrame) -> DataFrame:
    """Break down each account's input rows and profit into dropped, closed-trip and open-trip.

    Input totals are computed independently of the trips so that the two can be reconciled.
    """
    is_closed = col("is_closed")
    is_dropped = ~is_usable()
    input_totals = fills.groupBy("account_id").agg(
        count("*").alias("input_rows"),
        count_if(is_dropped).alias("dropped_rows"),
        money_sum(net_profit()).alias("input_net"),
        money_sum(when(is_dropped, net_profit())).alias("dropped_net"),
    )
    trip_totals = (
        build_all_trips(fills)
        .groupBy("account_id")
        .agg(
            integer_sum(when(is_closed, col("fill_count"))).alias("closed_rows"),
            integer_sum(when(~is_closed, col("fill_count"))).alias("open_rows"),
            money_sum(when(is_closed, col("net"))).alias("closed_net"),
            money_sum(when(~is_closed, col("net"))).alias("open_net"),
            F.sum("row_count").alias("merged_rows"),
            count_if(is_closed).alias("trip_count"),
        )
    )
    prefixes = ("input", "dropped", "closed", "open")
    return input_totals.join(trip_totals, "account_id", "left").select(
        "account_id",
        *(
            null_to_zero(f"{prefix}_rows").alias(f"{prefix}_rows")
            for prefix in prefixes
        ),
        *(
            as_money(null_to_zero(f"{prefix}_net")).alias(f"{prefix}_net")
            for prefix in prefixes
        ),
        null_to_zero("merged_rows").alias("merged_rows"),
        null_to_zero("trip_count").alias("trip_count"),
    )


def _flag_carried_in(trips: DataFrame, sorter: GroupSorter) -> DataFrame:
    # Only a day's last trip can be open, so for a closed trip this is the position from prior days.
    ordered = sorter(trips, "trade_date", "trip_no").accumulate(
        carried=running_sum("net_position")
    )
    return ordered.rows.filter("is_closed").withColumn(
        "carried_in", col("carried") != 0
    )


def find_misleading_trips(fills: DataFrame) -> DataFrame:
    """Find summary trips that mix contracts, reverse direction or ignore an overnight position."""
    account_fills = fills.filter(col("account_id").isNotNull())
    trip_columns = ("is_closed", "net_position", "mixes_contracts", "reverses", "net")
    trips = build_all_trips(account_fills).select(*TRIP_KEY, *trip_columns)
    return (
        transform_with_skew_handling(
            trips, ACCOUNT_KEY, _flag_carried_in, sized_by=account_fills
        )
        .filter(col("mixes_contracts") | col("reverses") | col("carried_in"))
        .select(*TRIP_KEY, "mixes_contracts", "reverses", "carried_in", "net")
    )
