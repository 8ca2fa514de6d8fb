import re
from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
import pytest

from fillflow.operators.estimates import bootstrap_expectancy, sample_account_days
from fillflow.plans import estimates
from fillflow.plans.sql import load_statement
from fillflow.sources.tables import read_fills
from tests.compare import assert_rows_equal, connect_duckdb


@pytest.fixture(params=["odd_tables", "large_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def query_reference_sql(
    tables_dir, select_list, statement_name, trailing_clauses="GROUP BY ALL"
):
    return (
        connect_duckdb(tables_dir)
        .sql(
            f"SELECT {select_list} FROM ({load_statement(statement_name)}) {trailing_clauses}"
        )
        .fetchall()
    )


def test_account_estimates_are_within_five_percent(spark, tables):
    exact = {
        (period, start, contract): counts
        for period in ("day", "week", "month")
        for start, contract, *counts in query_reference_sql(
            tables,
            f"date_trunc('{period}', filled_at)::DATE, contract,"
            " count(*), count(DISTINCT account_id)",
            "usable_fills",
        )
    }
    result = {
        row[:3]: row[3:]
        for row in estimates.approx_active_accounts(spark, tables).collect()
    }
    assert result.keys() == exact.keys()
    for key, (fill_count, account_count) in exact.items():
        assert result[key] == (
            fill_count,
            pytest.approx(account_count, rel=0.05, abs=2),
        )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, tables):
    select_list = "contract, list(net::DOUBLE ORDER BY net), list(held_seconds ORDER BY held_seconds)"
    exact = {
        contract: values
        for contract, *values in query_reference_sql(tables, select_list, "trip_facts")
    }
    result = estimates.approx_trip_quantiles(spark, tables).collect()
    assert len(result) == 7 * len(exact)
    for contract, percent, count, *quantiles in result:
        for values, quantile in zip(exact[contract], quantiles, strict=True):
            min_rank = bisect_left(values, quantile) + 1
            max_rank = bisect_right(values, quantile)
            tolerance = count / 1000 + 1
            assert count == len(values) and min_rank <= max_rank
            assert min_rank - tolerance <= count * percent / 100 <= max_rank + tolerance


def test_sample_is_unbiased_ten_percent_of_complete_account_days(spark, tables):
    all_days = query_reference_sql(
        tables, "account_id, trade_date, fill_count, volume, net", "daily_totals", ""
    )
    sample = list(map(tuple, estimates.account_day_sample(spark, tables).collect()))
    assert sample and set(sample) <= set(all_days)
    for stratum in (
        lambda row: None,
        lambda row: row[0],
        lambda row: row[1].replace(day=1),
    ):
        sample_counts = Counter(map(stratum, sample))
        for key, day_count in Counter(map(stratum, all_days)).items():
            assert abs(sample_counts[key] - day_count / 10) <= 2 * day_count**0.5 + 2


def test_account_day_sampling_is_independent_of_other_rows(spark, odd_tables):
    fills = read_fills(spark, odd_tables)
    account_filter = "account_id < 5"
    expected = sample_account_days(fills, 0.5).filter(account_filter)
    assert_rows_equal(
        sample_account_days(fills.filter(account_filter).repartition(3), 0.5), expected
    )


def test_confidence_intervals_match_numpy_bootstrap(spark, tables):
    min_trips_clause = "GROUP BY ALL HAVING count(*) >= 30"
    nets_by_account = dict(
        query_reference_sql(
            tables,
            "account_id, list(net::DOUBLE ORDER BY net)",
            "trip_facts",
            min_trips_clause,
        )
    )
    result = sorted(estimates.bootstrap_trip_expectancy(spark, tables).collect())
    assert [row.account_id for row in result] == sorted(nets_by_account)

    rng, within_bounds = np.random.default_rng(0), []
    for row in result:
        account_nets = np.array(nets_by_account[row.account_id])
        assert (row.trip_count, row.mean_net) == (
            len(account_nets),
            pytest.approx(account_nets.mean()),
        )
        assert account_nets.min() <= row.low_mean <= row.high_mean <= account_nets.max()
        means = rng.choice(account_nets, (2000, len(account_nets))).mean(axis=1)
        p1, p12, p88, p99 = np.percentile(means, [1, 12, 88, 99])
        within_bounds.append(p1 <= row.low_mean <= p12 and p88 <= row.high_mean <= p99)
    assert np.mean(within_bounds) >= 0.95


def test_confidence_intervals_do_not_depend_on_partitioning(spark, odd_tables):
    fills = read_fills(spark, odd_tables)
    first, second = (
        sorted(bootstrap_expectancy(fills.repartition(n)).collect()) for n in (1, 5)
    )
    assert first == second


def test_bootstrap_avoids_resample_shuffle_and_matches_sliced_result(
    spark, odd_tables, capsys, request
):
    fills = read_fills(spark, odd_tables)
    unsliced_df = bootstrap_expectancy(fills)
    unsliced_df.explain()
    assert not re.search(r"hashpartitioning\([^)]*resample", capsys.readouterr().out)
    expected = sorted(unsliced_df.collect())
    request.getfixturevalue("sliced")
    assert expected and sorted(bootstrap_expectancy(fills).collect()) == expected
