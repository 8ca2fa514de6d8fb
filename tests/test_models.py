"""Test held-out model accuracy on the sample tables and check for data leakage on synthetic rows."""

import datetime
from random import Random

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, count, desc

from fillflow.models import fees, logistic, styles
from fillflow.models.convergence import ConvergenceError
from fillflow.models.dropout import score_dropouts
from fillflow.models.fees import estimate_fees
from fillflow.models.styles import STYLE_FEATURES, cluster_styles
from fillflow.models.trip_wins import score_trips
from fillflow.models.unusual_days import score_account_days
from fillflow.plans import predictions
from fillflow.plans.predictions import DEFAULT_CUTOFF
from fillflow.schemas import INPUT_TABLE_SCHEMAS
from tests import sequential
from tests.builders import (
    make_timestamp,
    day,
    make_fill,
    create_fills_df,
    money,
    create_dataframe,
)
from tests.compare import assert_rows_equal, connect_duckdb
from tests.odd_tables import make_edge_case_fills


def assert_auc_and_calibration(scored_df, label_col, probability_col, min_auc):
    """Assert that ROC AUC is at least `min_auc` and the mean probability is near the positive rate."""
    scored_pdf = scored_df.toArrow().to_pandas()
    ranks = scored_pdf[probability_col].rank()
    positives = scored_pdf[label_col].sum()
    auc = (ranks[scored_pdf[label_col]].mean() - (positives + 1) / 2) / (
        len(scored_pdf) - positives
    )
    assert auc >= min_auc
    assert scored_pdf[probability_col].between(0, 1).all()
    assert scored_pdf[probability_col].mean() == pytest.approx(
        scored_pdf[label_col].mean(), abs=0.08
    )


@pytest.mark.parametrize("size", ["medium_tables", "large_tables"])
def test_trip_win_model_auc_and_calibration(spark, request, size):
    scored_df = predictions.trip_win_model(spark, request.getfixturevalue(size))
    assert_auc_and_calibration(scored_df, "won", "win_probability", 0.56)


@pytest.mark.parametrize(
    "moment", [make_timestamp("2024-10-01 12:31"), make_timestamp("2024-12-31 09:30")]
)
def test_trip_scores_use_only_strictly_earlier_outcomes(spark, moment):
    def override_future_pnl(row):
        return (
            row._replace(pnl=money(1000))
            if row.filled_at and row.filled_at >= moment
            else row
        )

    trips = {
        key: rows
        for key, rows in sequential.compute_daily_trips(make_edge_case_fills()).items()
        if key[1] >= DEFAULT_CUTOFF
    }

    def get_scores_as_of_moment(scored_rows):
        return [
            (*row[:3], row.win_probability)
            for row in scored_rows
            if trips[row[:3]][0].filled_at <= moment
        ]

    scored = score_trips(
        create_fills_df(spark, make_edge_case_fills()), DEFAULT_CUTOFF
    ).collect()
    rescored = score_trips(
        create_fills_df(spark, map(override_future_pnl, make_edge_case_fills())),
        DEFAULT_CUTOFF,
    ).collect()
    assert_rows_equal(
        get_scores_as_of_moment(rescored), get_scores_as_of_moment(scored)
    )
    outcomes = [
        (*key, sum(row.pnl - row.fees for row in rows) > 0)
        for key, rows in trips.items()
    ]
    assert_rows_equal([row[:4] for row in scored], outcomes)


def test_logistic_model_fits_separate_coefficient_per_hour(spark):
    df = spark.range(25 * 50 + 25).selectExpr(
        "id", "id % 25 AS hour", "id DIV 25 % 25 <= id % 25 AS won"
    )
    is_training = (col("id") >= 25) & (col("hour") < 24)
    scored_df = logistic.fit_and_predict(df, is_training, "won", [], ["hour"]).where(
        "id < 25"
    )
    *seen_probs, unseen_prob = (
        row.probability for row in scored_df.orderBy("hour").collect()
    )
    assert (np.diff(seen_probs) > 0.01).all() and unseen_prob == pytest.approx(
        0.5, abs=0.01
    )


@pytest.mark.parametrize(
    ("module", "limit", "plan"),
    [
        (logistic, "MOST_STEPS", predictions.account_dropout_model),
        (styles, "MOST_STEPS", predictions.trader_style_clusters),
        (fees, "MOST_PASSES", predictions.missing_fee_model),
    ],
    ids=["dropouts", "styles", "fees"],
)
def test_fit_raises_convergence_error_at_iteration_limit(
    spark, medium_tables, monkeypatch, module, limit, plan
):
    monkeypatch.setattr(module, limit, 1)
    with pytest.raises(ConvergenceError):
        plan(spark, medium_tables)


@pytest.mark.parametrize(
    "plan", [predictions.trip_win_model, predictions.trader_style_clusters]
)
def test_models_score_after_observation_in_same_session(spark, small_tables, plan):
    spark.range(1).observe(Observation(), count("*")).collect()
    assert plan(spark, small_tables).toArrow().num_rows > 0


def test_dropout_model_auc_and_calibration(spark, large_tables):
    scored_df = predictions.account_dropout_model(spark, large_tables)
    assert_auc_and_calibration(scored_df, "dropped_out", "dropout_probability", 0.72)


def test_dropout_scores_have_no_leakage_from_future_months(spark):
    rng = Random(6)
    account_months = [
        (account, month)
        for account in range(40)
        for month in rng.sample(range(5, 11), 3)
    ]
    history = [
        make_fill(f"2024-{m:02}-{rng.randint(10, 28)} 10:00", "Buy", 1, account=a)
        for a, m in account_months
    ]
    october_accounts = [account for account, month in account_months if month == 10]

    def score_with_november_fills(retained_accounts):
        november_fills = [
            make_fill("2024-11-05 10:00", "Buy", 1, account=account)
            for account in retained_accounts
        ]
        return score_dropouts(
            create_fills_df(spark, history + november_fills), DEFAULT_CUTOFF
        )

    few_retained_df = score_with_november_fills(october_accounts[:2])
    all_retained_df = score_with_november_fills(october_accounts)
    assert_rows_equal(
        few_retained_df.drop("dropped_out"), all_retained_df.drop("dropped_out")
    )
    expected = [
        (account, DEFAULT_CUTOFF, 1, account not in october_accounts[:2])
        for account in october_accounts
    ]
    assert_rows_equal(few_retained_df.drop("dropout_probability"), expected)


@pytest.mark.parametrize("size", ["medium_tables", "large_tables"])
def test_style_clusters_explain_at_least_75_percent_of_variance(spark, request, size):
    clusters_df = predictions.trader_style_clusters(
        spark, request.getfixturevalue(size)
    )
    accounts_pdf = clusters_df.toArrow().to_pandas()
    features = accounts_pdf[list(STYLE_FEATURES)]
    scaled = (features - features.mean()) / features.std()
    residuals = scaled - scaled.groupby(accounts_pdf.style_no).transform("mean")
    assert set(accounts_pdf.style_no) == {0, 1, 2, 3}
    assert (residuals**2).to_numpy().sum() <= 0.25 * (scaled**2).to_numpy().sum()


def test_single_account_gets_features_and_style_cluster(spark):
    entry_times = [
        "2024-01-02 05:59",
        "2024-01-02 06:00",
        "2024-01-02 17:59",
        "2024-01-02 18:00",
    ]
    rows = [
        make_fill(f"{minute}:{second}", side, 1)
        for minute in [*entry_times, "2024-01-03 12:00"]
        for second, side in [("00", "Buy"), ("01.5", "Sell")]
    ]
    assert_rows_equal(
        cluster_styles(create_fills_df(spark, rows)),
        [(1, np.log(2.5), np.log(2.5), 0.4, 0)],
    )


@pytest.mark.parametrize("size", ["medium_tables", "large_tables"])
def test_fee_model_outperforms_flat_rate_baseline(spark, request, size):
    tables_dir = request.getfixturevalue(size)
    [(flat_rate,)] = (
        connect_duckdb(tables_dir)
        .sql(
            "SELECT sum(fees)::DOUBLE / sum(volume) FROM fills"
            f" WHERE filled_at < '{DEFAULT_CUTOFF}' AND contract <> ''"
            " AND volume > 0 AND fees IS NOT NULL"
        )
        .fetchall()
    )
    holdout_pdf = predictions.missing_fee_model(spark, tables_dir).toArrow().to_pandas()

    def compute_absolute_error(rate):
        return (
            (rate * holdout_pdf.billed_lots - holdout_pdf.billed_fees.astype(float))
            .abs()
            .sum()
        )

    assert compute_absolute_error(
        holdout_pdf.fee_per_lot
    ) <= 0.3 * compute_absolute_error(flat_rate)


def test_fees_fall_back_from_account_to_plan_to_product(spark):
    plan_by_account = {1: "full", 2: "full", 3: "full", 4: "half", 5: "half"}
    accounts = [
        (account_id, None, plan, None, None, None)
        for account_id, plan in plan_by_account.items()
    ]
    specs = [
        (name, "ES", None, money(1), money(1), day("2030-01-01"))
        for name in ("ESH24", "ESH25")
    ]
    rate_by_account = {1: 2, 2: 2, 3: 2, 4: 1, 6: 3}
    rows = [
        make_fill(
            "10:00",
            "Buy",
            2,
            fees=2 * rate * error_factor,
            contract="ESH24",
            account=account,
        )
        for account, rate in rate_by_account.items()
        for error_factor in (1, 1, 1, 2, -1)
    ]
    holdout_keys = [
        (1, "ESH25"),
        (5, "ESH25"),
        (6, "ESH25"),
        (7, "ESH25"),
        (4, "unlisted"),
    ]
    rows += [
        make_fill(
            "2024-10-01 00:00",
            "Buy",
            lots,
            fees=fees,
            contract=contract,
            account=account,
        )
        for account, contract in holdout_keys
        for lots, fees in [(1, 99), (4, None), (0, 5)]
    ]
    result = estimate_fees(
        create_fills_df(spark, rows),
        create_dataframe(spark, INPUT_TABLE_SCHEMAS["accounts"], accounts),
        create_dataframe(spark, INPUT_TABLE_SCHEMAS["contract_specs"], specs),
        DEFAULT_CUTOFF,
    )
    expected_rates = zip(holdout_keys, [2.0, 1.0, 3.0, 3.0, 1.0], strict=True)
    assert_rows_equal(result, [(*key, 1, 99, 4, rate) for key, rate in expected_rates])


def test_flags_only_days_that_deviate_from_account_baseline(spark):
    rng = Random(7)

    def make_daily_fills(
        account, day_offset, hour=10, contract="ESH24", lots=2, pace=8
    ):
        start = make_timestamp(f"2024-01-01 {hour:02}:00") + datetime.timedelta(
            days=day_offset
        )
        times = [
            start + datetime.timedelta(seconds=rng.randrange(5000)) for _ in range(pace)
        ]
        return [
            make_fill(
                t,
                "Buy",
                rng.randint(lots // 2, lots),
                contract=contract,
                account=account,
            )
            for t in times
        ]

    last_day_overrides = {
        1: {"hour": 2, "contract": "CLH24"},
        2: {"lots": 30},
        3: {"pace": 200},
        4: {"contract": "ESM24", "hour": 11},
        5: {"pace": 1},
    }
    rows = make_daily_fills(6, 0, hour=2, lots=500)
    for account, overrides in last_day_overrides.items():
        rows += [
            row
            for n in range(20)
            for row in make_daily_fills(account, n, pace=rng.randint(5, 12))
        ]
        rows += make_daily_fills(account, 20, **overrides)
    flagged_df = score_account_days(create_fills_df(spark, rows)).where("is_unusual")
    expected = [(1, "hours,products"), (2, "size"), (3, "pace")]
    assert_rows_equal(flagged_df.select("account_id", "reasons"), expected)


def test_account_baseline_uses_full_history(spark):
    start_times = (
        make_timestamp(f"2024-01-01 {10 if 0 < n < 99 else 2:02}:00")
        for n in range(100)
    )
    rows = [
        make_fill(start + datetime.timedelta(days=n), "Buy", 1)
        for n, start in enumerate(start_times)
    ]
    latest_day = (
        score_account_days(create_fills_df(spark, rows))
        .orderBy(desc("trade_date"))
        .first()
    )
    assert (latest_day.history_days, latest_day.hours_score) == (99, 0)


def test_anomaly_rate_is_low_and_every_account_day_is_classified(
    spark, medium_tables, odd_tables
):
    days_pdf = (
        predictions.unusual_account_days(spark, medium_tables).toArrow().to_pandas()
    )
    assert 0 < days_pdf.is_unusual.mean() < 0.05
    classified_df = predictions.unusual_account_days(spark, odd_tables).where(
        "is_unusual IS NOT NULL"
    )
    expected = {
        (row.account_id, row.filled_at.date())
        for row in sequential.build_ledger(make_edge_case_fills())
    }
    assert_rows_equal(classified_df.select("account_id", "trade_date"), expected)
