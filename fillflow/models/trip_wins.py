"""Predict a trip's win probability from features available at entry."""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, hour, log, log1p, when

from fillflow.functions.fills import extract_product
from fillflow.functions.money import null_to_zero
from fillflow.joins import skew_join
from fillflow.models.logistic import fit_and_predict
from fillflow.operators.trips import TRIP_KEY, build_trips_with_previous
from fillflow.schemas import ACCOUNT_DAY_KEY
from fillflow.sources.scratch import materialize

_PRIOR_TRIPS = 20
"""Pseudo-count that smooths account win rates toward the base rate to reduce small-sample noise."""

_WEIGHT_PRIOR_STDDEV = 0.5
"""Prior standard deviation of the weights: the typical log-odds effect of an hour or product."""


def _compute_track_records(trips: DataFrame, base_rate: float) -> DataFrame:
    """Compute ``track_record`` per account-day: the scaled log odds of a win on prior days."""
    history_window = (
        Window.partitionBy("account_id")
        .orderBy("trade_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    wins = null_to_zero(F.sum("wins").over(history_window)) + _PRIOR_TRIPS * base_rate
    non_wins = null_to_zero(F.sum("others").over(history_window)) + _PRIOR_TRIPS * (
        1 - base_rate
    )
    return (
        trips.groupBy(*ACCOUNT_DAY_KEY)
        .agg(count_if("won").alias("wins"), count_if(~col("won")).alias("others"))
        .select(
            *ACCOUNT_DAY_KEY,
            (log(wins / non_wins) / _WEIGHT_PRIOR_STDDEV).alias("track_record"),
        )
    )


def score_trips(fills: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Train on trips before ``cutoff`` and predict ``win_probability`` for the remaining trips.

    The features are the account's track record on prior days, whether the trip follows a loss, and
    the hour, product and size of the trip's first fill.
    """
    trip_columns = ("entered_at", "exited_at", "first_contract", "first_volume", "net")
    previous = col("previous")
    is_training = col("trade_date") < cutoff
    follows_loss = (previous["exited_at"] < col("entered_at")) & (previous["net"] <= 0)
    trips = materialize(
        build_trips_with_previous(fills, *trip_columns).select(
            *TRIP_KEY,
            (col("net") > 0).alias("won"),
            when(follows_loss, 1).otherwise(-1).alias("follows_loss"),
            hour("entered_at").alias("entry_hour"),
            extract_product(col("first_contract")).alias("product"),
            log1p(F.abs("first_volume")).alias("entry_size"),
        )
    )
    wins, total = trips.filter(is_training).agg(count_if("won"), count("*")).first()
    scored = fit_and_predict(
        skew_join(
            trips,
            _compute_track_records(trips, (wins + 1) / (total + 2)),
            ACCOUNT_DAY_KEY,
        ),
        is_training,
        label="won",
        numbers=["track_record", "follows_loss", "entry_size"],
        categories=["entry_hour", "product"],
        weight_spread=_WEIGHT_PRIOR_STDDEV,
    )
    return scored.select(*TRIP_KEY, "won", col("probability").alias("win_probability"))
