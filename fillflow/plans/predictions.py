"""Plans that train models on earlier fills and apply them to later ones."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from fillflow.models.dropout import score_dropouts
from fillflow.models.fees import estimate_fees
from fillflow.models.styles import cluster_styles
from fillflow.models.trip_wins import score_trips
from fillflow.models.unusual_days import score_account_days
from fillflow.sources.tables import read_fills, read_table

DEFAULT_CUTOFF = datetime.date(2024, 10, 1)
"""First date of the prediction period. Earlier dates are used for training."""


def trip_win_model(
    spark: SparkSession, tables_dir: str, cutoff: datetime.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the win probability at entry for each trip on or after ``cutoff``."""
    return score_trips(read_fills(spark, tables_dir), cutoff)


def account_dropout_model(
    spark: SparkSession, tables_dir: str, cutoff: datetime.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict churn: the probability that an account active in one month is inactive the next."""
    return score_dropouts(read_fills(spark, tables_dir), cutoff)


def missing_fee_model(
    spark: SparkSession, tables_dir: str, cutoff: datetime.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Estimate the fee per lot for each account and contract to impute fees for unbilled lots."""
    accounts = read_table(spark, tables_dir, "accounts")
    contract_specs = read_table(spark, tables_dir, "contract_specs")
    return estimate_fees(
        read_fills(spark, tables_dir), accounts, contract_specs, cutoff
    )


def trader_style_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster accounts into four styles by trading frequency, holding time and night activity."""
    return cluster_styles(read_fills(spark, tables_dir))


def unusual_account_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each account-day by its deviation from the account's baseline and flag anomalies."""
    return score_account_days(read_fills(spark, tables_dir))
