"""Tests for the physical plan properties that determine query scalability."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from fillflow.joins import skew_join
from fillflow.operators import market, ordered, quality, trips
from fillflow.plans import markets
from fillflow.sources.tables import read_fills, read_table
from tests.builders import make_fill, create_fills_df, session_settings
from tests.compare import assert_rows_equal


@pytest.fixture
def explained(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_summary_uses_one_sampling_query_one_scan_and_one_shuffle(
    spark, small_tables, explained
):
    sc = spark.sparkContext
    sc.setJobGroup("planning", "the jobs that run before the plan itself")
    plan = explained(trips.summarize_round_trips(read_fills(spark, small_tables)))
    sc.setLocalProperty("spark.jobGroup.id", None)
    # Key sampling is one query with three stages: scan, per-key aggregation and global aggregation.
    assert len(sc.statusTracker().getJobIdsForGroup("planning")) <= 3
    assert (nodes(plan, "Scan parquet"), nodes(plan, "Exchange")) == (1, 1)
    assert re.search(r"PushedFilters: .*IsNotNull\(price\)", plan)
    assert "loaded_at" not in plan and "Python" not in plan


def test_time_range_queries_use_equi_joins(spark, small_tables, explained):
    for plan in (markets.trip_excursions, markets.overnight_positions):
        assert not re.search(
            "CartesianProduct|NestedLoop", explained(plan(spark, small_tables))
        )


@pytest.mark.parametrize("contracts", [200, 600])
def test_trip_excursion_partitions_scale_with_trip_count(spark, explained, contracts):
    legs = [("10:00", "Buy", 100), ("10:01", "Sell", 103)]
    rows = [
        make_fill(time, side, 1, price, contract=f"C{account_id}", account=account_id)
        for account_id in range(contracts)
        for time, side, price in legs
    ]
    with session_settings(spark, {ordered.TASK_ROWS_SETTING: "50"}):
        result = market.trip_excursions(create_fills_df(spark, rows))
        plan = explained(result)
        result_rows = result.withColumn("task", spark_partition_id()).collect()
    excursions = sorted(
        (row.account_id, row.market_fills, row.best_move) for row in result_rows
    )
    assert excursions == [(account_id, 2, 3) for account_id in range(contracts)]
    partition_ids = [row.task for row in result_rows]
    assert max(map(partition_ids.count, set(partition_ids))) <= 50
    for join_key in ("entered_at", "exited_at", "block"):
        partition_counts = re.findall(
            rf"hashpartitioning\(contract#.* {join_key}#\w+, (\d+)\)", plan
        )
        assert (
            len(partition_counts) >= 2
            and min(map(int, partition_counts)) >= 3 * contracts / 50
        )


def test_trip_excursions_cover_skewed_and_non_skewed_days(spark, sliced):
    contracts = ["ES"] * 20 + ["NQ"] * 2
    rows = [
        make_fill(time, side, 1, price, contract=contract, account=account_id)
        for account_id, contract in enumerate(contracts)
        for time, side, price in [
            ("10:00", "Buy", 100),
            ("10:01", "Sell", 101 + account_id),
        ]
    ]
    result = market.trip_excursions(create_fills_df(spark, rows))
    expected = [(account_id, 40, 20) for account_id in range(20)] + [
        (20, 4, 22),
        (21, 4, 22),
    ]
    assert_rows_equal(
        result.select("account_id", "market_fills", "best_move"), expected
    )


@pytest.mark.parametrize("accounts", [200, 600])
def test_carried_position_partitions_scale_with_trip_count(spark, accounts):
    legs = [("2024-01-01 10:00", "Buy"), ("10:00", "Buy"), ("10:01", "Sell")]
    rows = [
        make_fill(*leg, 1, account=account_id)
        for account_id in range(accounts)
        for leg in legs
    ]
    settings = {
        ordered.HOT_ROWS_SETTING: "50",
        ordered.TASK_ROWS_SETTING: "50",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        result = quality.find_misleading_trips(create_fills_df(spark, rows))
        result_rows = result.withColumn("task", spark_partition_id()).collect()
    flags = sorted((row.account_id, row.carried_in) for row in result_rows)
    assert flags == [(account_id, True) for account_id in range(accounts)]
    partition_ids = [row.task for row in result_rows]
    assert max(map(partition_ids.count, set(partition_ids))) <= 50


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_join_splits_hot_key_in_self_join_with_aggregate(spark, capsys, how):
    df = spark.range(0, 60_000, 1, 12).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "hash(id) AS value"
    )
    key_counts = df.groupBy("key").count().filter("count > 1")
    skew_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "64",
    }
    expected = df.join(key_counts, "key", how).groupBy("key").sum().collect()
    with session_settings(spark, skew_settings):
        totals = skew_join(df, key_counts, ["key"], how).groupBy("key").sum()
        assert_rows_equal(totals, expected)
        totals.explain()
    assert "skew=true" in capsys.readouterr().out
