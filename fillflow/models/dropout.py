"""Churn model: the probability that an account does not trade in the following month."""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asinh,
    col,
    count,
    datediff,
    last_day,
    lead,
    lit,
    log,
    log1p,
)

from fillflow.functions.clock import period_start
from fillflow.models.logistic import fit_and_predict
from fillflow.operators.ledger import daily_totals
from fillflow.sources.scratch import materialize


def score_dropouts(fills: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Train on account-months before ``cutoff`` and predict ``dropout_probability`` for the rest.

    The strongest predictor is month-end inactivity relative to the account's trading frequency.
    The last month in ``fills`` is excluded because its label is not known yet.
    """
    account_months = materialize(
        daily_totals(fills)
        .groupBy(
            "account_id", period_start(col("trade_date"), "month").alias("month_start")
        )
        .agg(
            F.sum("fill_count").alias("fill_count"),
            count("*").alias("trading_days"),
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
            F.sum("net").cast("double").alias("net"),
        )
    )
    last_month = account_months.agg(F.max("month_start")).first()[0]

    account_window = Window.partitionBy("account_id").orderBy("month_start")
    inactive_days = datediff(last_day("month_start"), "last_date")
    tenure_days = datediff("last_date", F.min("first_date").over(account_window)) + 1
    # Smooth with a 7-day prior so that a single trading day does not imply daily trading.
    trading_rate = F.sum("trading_days").over(account_window) / (tenure_days + 7)
    features = {
        "silent_days": inactive_days,
        "missed_days": log1p(inactive_days * trading_rate),
        "trading_rate": trading_rate,
        "age": log(tenure_days),
        "activity": log("trading_days"),
        "pace": log(col("fill_count") / col("trading_days")),
        "result": asinh("net"),
    }
    is_retained = (
        lead("month_start")
        .over(account_window)
        .eqNullSafe(add_months("month_start", 1))
    )
    examples = account_months.withColumns({**features, "dropped_out": ~is_retained})
    scored = fit_and_predict(
        examples.filter(col("month_start") < lit(last_month)),
        is_training=col("month_start") < cutoff,
        label="dropped_out",
        numbers=list(features),
    )
    return scored.select(
        "account_id",
        "month_start",
        "fill_count",
        "dropped_out",
        col("probability").alias("dropout_probability"),
    )
