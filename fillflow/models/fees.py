"""Fee-per-lot model, trained on billed fills to estimate fees for unbilled ones.

A fee is modelled as a product rate times an account discount. Both are medians, which are robust to
double-billed and refunded fees. An account with no billing history falls back to its fee plan's
discount.
"""

import datetime
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    lit,
    log,
    percentile_approx,
    try_divide,
    when,
)

from fillflow.functions.money import money_sum, safe_divide, integer_sum
from fillflow.models.convergence import require_convergence
from fillflow.schemas import ACCOUNT_CONTRACT_KEY
from fillflow.sources.scratch import materialize

MOST_PASSES = 50

_TOLERANCE = 1e-3
_UNKNOWN = "unknown"
_MIN_OWN_FILLS = 5
"""Minimum number of billed fills to use an account-level discount instead of the plan's."""


def _median(value: Column | str, name: str) -> Column:
    return percentile_approx(value, 0.5).alias(name)


def _join_product(rows: DataFrame, contract_specs: DataFrame) -> DataFrame:
    products = contract_specs.select("contract", "product")
    return rows.join(products, "contract", "left").fillna(_UNKNOWN, ["product"])


def _join_fee_plan(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    plans = accounts.select("account_id", "fee_plan")
    return rows.join(plans, "account_id", "left").fillna(_UNKNOWN, ["fee_plan"])


def _fit_rates_and_discounts(paid_fees: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit a ``rate`` per product and a ``plan_discount`` per plan by alternating medians.

    Iteration stops when the mean absolute log error against the paid fees stops improving.
    """
    fitted = paid_fees.withColumn("plan_discount", lit(1.0))
    loss = float("inf")
    log_error = F.abs(log(try_divide("paid", col("rate") * col("plan_discount"))))
    for iteration in count(1):
        rate = _median(try_divide("paid", "plan_discount"), "rate")
        rates = materialize(fitted.groupBy("product").agg(rate))
        with_rates = paid_fees.join(rates, "product")
        discount = _median(try_divide("paid", "rate"), "plan_discount")
        discounts = materialize(with_rates.groupBy("fee_plan").agg(discount))
        fitted = with_rates.join(discounts, "fee_plan")
        previous_loss = loss
        loss = fitted.agg(avg(log_error)).first()[0] or 0.0
        if previous_loss - loss < _TOLERANCE:
            return rates, discounts
        require_convergence("fee model", iteration, MOST_PASSES)


def estimate_fees(
    fills: DataFrame,
    accounts: DataFrame,
    contract_specs: DataFrame,
    cutoff: datetime.date,
) -> DataFrame:
    """Train before ``cutoff``; predict ``fee_per_lot`` per account and contract after it."""
    valid_fills = fills.filter((col("contract") != "") & (col("volume") > 0))
    is_training = col("filled_at") < lit(cutoff).cast("timestamp_ntz")
    is_billed = col("fees").isNotNull()
    volume = col("volume")

    paid_fees = (
        _join_product(valid_fills.filter(is_training & is_billed), contract_specs)
        .groupBy("account_id", "product")
        .agg(
            _median(safe_divide(col("fees"), volume), "paid"),
            F.count("*").alias("fills"),
        )
    )
    paid_fees = materialize(_join_fee_plan(paid_fees, accounts))
    default_rate = paid_fees.agg(_median("paid", "paid")).first()[0] or 0.0
    rates, plan_discounts = _fit_rates_and_discounts(paid_fees)
    account_discounts = (
        paid_fees.filter(
            (col("fills") >= _MIN_OWN_FILLS) & (col("product") != _UNKNOWN)
        )
        .join(rates, "product")
        .groupBy("account_id")
        .agg(_median(try_divide("paid", "rate"), "own_discount"))
    )

    holdout_totals = (
        valid_fills.filter(~is_training)
        .groupBy(*ACCOUNT_CONTRACT_KEY)
        .agg(
            integer_sum(when(is_billed, volume)).alias("billed_lots"),
            money_sum("fees").alias("billed_fees"),
            integer_sum(when(~is_billed, volume)).alias("unbilled_lots"),
        )
    )
    rate = coalesce("rate", lit(default_rate))
    discount = coalesce("own_discount", "plan_discount", lit(1.0))
    return (
        _join_fee_plan(_join_product(holdout_totals, contract_specs), accounts)
        .join(account_discounts, "account_id", "left")
        .join(rates, "product", "left")
        .join(plan_discounts, "fee_plan", "left")
        .select(
            *holdout_totals.columns,
            greatest(rate * discount, lit(0.0)).alias("fee_per_lot")
        )
    )
