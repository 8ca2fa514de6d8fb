from itertools import accumulate
from random import Random

import pytest
from pyspark.sql.functions import col, spark_partition_id, udf, xxhash64

from fillflow.operators import history, ordered
from fillflow.operators.history import paginate_fills
from fillflow.operators.percentiles import cumulative_counts, exact_percentiles
from fillflow.schemas import MONEY_SUM_TYPE
from tests.builders import create_fills_df, money, session_settings, create_dataframe
from tests.compare import assert_rows_equal
from tests.odd_tables import make_edge_case_fills

COLUMNS = {"key": "string", "place": "int", "amount": MONEY_SUM_TYPE}


def generate_skewed_amounts():
    rng = Random(3)
    group_sizes = {"hot": 400, "warm": 11, "cold": 10, "single": 1, None: 30}
    return {
        key: [money(f"{rng.uniform(-9, 9):.8f}") for _ in range(size)]
        for key, size in group_sizes.items()
    }


def create_skewed_df(spark):
    groups = generate_skewed_amounts().items()
    return create_dataframe(
        spark,
        COLUMNS,
        [(key, *row) for key, values in groups for row in enumerate(values)],
    )


def running_totals(rows, order_by):
    total = col("total")
    return (
        order_by(rows, "place")
        .accumulate(total=ordered.running_sum("amount"), size=ordered.group_count())
        .accumulate(
            peak=ordered.running_max(total),
            earlier_peak=ordered.preceding_max(total),
            gains=ordered.running_count(total > 0),
        )
        .rows
    )


def test_running_totals_match_python_reference(spark, both_routes):
    expected = []
    for key, amounts in generate_skewed_amounts().items():
        totals = list(accumulate(amounts))
        for index, amount in enumerate(amounts):
            prefix_totals = totals[: index + 1]
            peaks = max(prefix_totals), max(prefix_totals[:-1], default=None)
            positive_count = sum(total > 0 for total in prefix_totals)
            expected.append(
                (
                    key,
                    index,
                    amount,
                    prefix_totals[-1],
                    len(amounts),
                    *peaks,
                    positive_count,
                )
            )
    assert_rows_equal(
        ordered.transform_with_skew_handling(
            create_skewed_df(spark), ["key"], running_totals
        ),
        expected,
    )


def test_only_large_groups_are_detected_as_hot(spark, sliced):
    assert_rows_equal(
        ordered.find_hot_groups(create_skewed_df(spark), ["key"]).keys,
        [("hot",), ("warm",)],
    )
    assert ordered.find_hot_groups(create_skewed_df(spark), ["key", "place"]) is None


def test_hot_group_is_split_across_partitions(spark, sliced):
    result = ordered.transform_with_skew_handling(
        create_skewed_df(spark), ["key"], running_totals
    )
    rows = result.withColumn("task", spark_partition_id()).collect()
    partition_ids = [row.task for row in rows if row.key == "hot"]
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 4


def test_detects_all_hot_groups_and_scales_slices_with_row_count(spark, sliced):
    df = spark.range(60_000 * 11).select((col("id") % 60_000).alias("key"))
    with session_settings(spark, {ordered.SLICE_ROWS_SETTING: "1000"}):
        hot_groups = ordered.find_hot_groups(df, ["key"])
    assert (hot_groups.keys.count(), hot_groups.slices) == (60_000, 660)


def test_skew_handling_does_not_force_broadcast_join(spark, sliced):
    expected = ordered.transform_with_skew_handling(
        create_skewed_df(spark), ["key"], running_totals
    ).collect()
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = ordered.transform_with_skew_handling(
            create_skewed_df(spark), ["key"], running_totals
        )
        assert_rows_equal(result, expected)
        assert "Broadcast" not in str(result._jdf.queryExecution().executedPlan())


def test_percentiles_count_duplicate_values(spark, both_routes):
    values = [*range(1, 51), *[50] * 50, 99]
    df = create_dataframe(spark, COLUMNS, [("a", value, None) for value in values])
    counts = cumulative_counts(df, ["key"], "place")
    result = exact_percentiles(
        counts, ["key"], "place", low=1, quarter=25, high=99, top=100
    )
    assert_rows_equal(result, [("a", 101, 2, 26, 50, 99)])


def test_deep_and_shallow_pagination_assign_same_row_numbers(spark, monkeypatch):
    fills = create_fills_df(spark, make_edge_case_fills())
    shallow_page = paginate_fills(fills, page=3, page_size=7).collect()
    monkeypatch.setattr(history, "SHALLOW_ROWS", 20)
    assert_rows_equal(paginate_fills(fills, page=3, page_size=7), shallow_page)
    assert {row.row_no for row in shallow_page} == set(range(15, 22))


def test_hot_groups_are_detected_in_one_scan(spark, sliced):
    rows_scanned = spark.sparkContext.accumulator(0)

    @udf("long")
    def count_row_and_get_key(row_id):
        rows_scanned.add(1)
        return min(row_id, 5)

    df = spark.range(100, numPartitions=2)
    keyed_df = df.select(count_row_and_get_key.asNondeterministic()("id").alias("key"))
    assert_rows_equal(ordered.find_hot_groups(keyed_df, ["key"]).keys, [(5,)])
    assert rows_scanned.value == 100


def test_non_skewed_group_partitions_scale_with_row_count(spark, both_routes):
    for row_count in (2000, 8000):
        df = spark.range(row_count).selectExpr(
            "if(id < 100, -1, id div 5) AS key", "id AS place", "1L AS amount"
        )
        hot_threshold = spark.conf.get(ordered.HOT_ROWS_SETTING, "400")
        settings = {
            ordered.HOT_ROWS_SETTING: hot_threshold,
            "spark.fillflow.taskRows": "200",
        }
        with session_settings(spark, settings):
            result = ordered.transform_with_skew_handling(df, ["key"], running_totals)
            partition_sizes = dict(
                result.groupBy(spark_partition_id()).count().collect()
            )
        assert sum(partition_sizes.values()) == row_count
        assert max(partition_sizes.values()) < 500


@pytest.fixture(scope="module")
def forty_megabytes(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("keys") / "rows")
    keys_df = spark.range(5_000_000, numPartitions=1).select(
        xxhash64("id").alias("key")
    )
    keys_df.write.option("parquet.block.size", 2**21).parquet(path)
    return path


@pytest.mark.parametrize(
    ("settings", "scan_tasks"),
    [
        ({ordered.TASK_ROWS_SETTING: "20000"}, 2),
        ({ordered.TASK_ROWS_SETTING: "25000"}, 1),
        (
            {
                ordered.TASK_ROWS_SETTING: "20000",
                "spark.sql.files.maxPartitionBytes": "128m",
            },
            1,
        ),
    ],
    ids=["wide", "narrow", "chosen_by_user"],
)
def test_high_shuffle_partition_count_reduces_scan_partition_size(
    spark, forty_megabytes, settings, scan_tasks
):
    session = spark.newSession()
    with session_settings(
        session, {"spark.sql.files.minPartitionNum": "1", **settings}
    ):
        df = session.read.parquet(forty_megabytes).withColumn(
            "scan", spark_partition_id()
        )
        repartitioned_df = ordered.deal_groups(df, ["key"], 5_000_000)
        scan_partition_sizes = dict(repartitioned_df.groupBy("scan").count().collect())
    assert (len(scan_partition_sizes), sum(scan_partition_sizes.values())) == (
        scan_tasks,
        5_000_000,
    )
