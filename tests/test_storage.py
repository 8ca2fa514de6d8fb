from contextlib import ExitStack
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from fillflow.sources.batch_log import (
    BATCHES_PER_COMPACTION,
    BatchLog,
    StreamLog,
    keep_latest_batch,
    with_tombstones,
)
from fillflow.sources.folders import Location, batched_listing
from fillflow.sources.scratch import (
    materialize,
    materialize_and_clean_up,
    scratch_folder,
    scratch_scope,
)
from fillflow.sources.stored import (
    TableLayout,
    StoredTable,
    partition_by_period,
)
from fillflow.sources.upserts import UpsertTable
from tests.builders import (
    Stopped,
    make_timestamp,
    list_data_files,
    make_fill,
    stop,
    create_dataframe,
)
from tests.compare import assert_rows_equal

COUNTS_LAYOUT = TableLayout(
    {"filled_at": "timestamp_ntz", "lots": "bigint"},
    partition_by_period("day"),
    ["filled_at"],
)
MONDAY = make_timestamp("2024-01-01 10:00")
TUESDAY = make_timestamp("2024-01-02 10:00")


def counts(spark, *rows):
    return create_dataframe(spark, COUNTS_LAYOUT.columns, rows)


def add_up(rows):
    return rows.groupBy("filled_at").agg(F.sum("lots").alias("lots"))


def read_upsert_table(upsert_table):
    return upsert_table.read().select(*COUNTS_LAYOUT.columns)


@pytest.fixture
def two_days(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), COUNTS_LAYOUT)
    table.merge("first", counts(spark, (MONDAY, 1), (TUESDAY, 2)), add_up)
    return table


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(
    spark, two_days, tmp_path
):
    monday_files = list_data_files(tmp_path / "trade_date=2024-01-01")
    for _ in range(2):
        two_days.merge("second", counts(spark, (TUESDAY, 5)), add_up)
    assert_rows_equal(read_upsert_table(two_days), [(MONDAY, 1), (TUESDAY, 7)])
    assert list_data_files(tmp_path / "trade_date=2024-01-01") == monday_files
    assert two_days.applied_changes() == ["first", "second"]
    assert list_data_files(tmp_path / "_changes") == []


def stop_after_damaging_the_partition(self, rows):
    rows.limit(0).write.mode("overwrite").parquet(
        f"{self.folder.path}/trade_date=2024-01-02"
    )
    raise Stopped


def stop_after_publishing(self, rows):
    StoredTable.overwrite_partitions(self, rows)
    raise Stopped


@pytest.mark.parametrize(
    ("owner", "method", "failure"),
    [
        (Location, "create_text", stop),
        (UpsertTable, "overwrite_partitions", stop_after_damaging_the_partition),
        (UpsertTable, "overwrite_partitions", stop_after_publishing),
    ],
)
def test_interrupted_merge_recovers_without_data_loss_or_duplicates(
    spark, two_days, monkeypatch, owner, method, failure
):
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(owner, method, failure)
        two_days.merge("second", counts(spark, (TUESDAY, 5)), add_up)
    two_days.merge("second", counts(spark, (TUESDAY, 5)), add_up)
    assert_rows_equal(read_upsert_table(two_days), [(MONDAY, 1), (TUESDAY, 7)])


def test_replace_with_no_rows_empties_partition(spark, two_days):
    two_days.replace(counts(spark, (TUESDAY, 0)).select("filled_at"), counts(spark))
    assert_rows_equal(read_upsert_table(two_days), [(MONDAY, 1)])


def test_batch_log_append_is_idempotent(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), COUNTS_LAYOUT)
    for batch_id in (0, 1, 1):
        log.append(batch_id, counts(spark, (MONDAY, batch_id)))
    assert_rows_equal(read_upsert_table(log), [(MONDAY, 0), (MONDAY, 1)])


def test_stream_log_recovers_from_interrupted_compaction(spark, tmp_path, monkeypatch):
    log = StreamLog(spark, str(tmp_path), COUNTS_LAYOUT)
    log.append(0, counts(spark, (MONDAY, 0), (TUESDAY, 0)))
    log.append(1, counts(spark, (MONDAY, 1)))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(StreamLog, "overwrite_partitions", stop)
        log.append(BATCHES_PER_COMPACTION, counts(spark, (MONDAY, 2)))
    with pytest.raises(RuntimeError, match="being compacted"):
        log.current()
    for _ in range(2):
        log.append(BATCHES_PER_COMPACTION, counts(spark, (MONDAY, 2)))
    assert_rows_equal(
        read_upsert_table(log), [(MONDAY, 0), (MONDAY, 1), (MONDAY, 2), (TUESDAY, 0)]
    )
    assert len(list_data_files(tmp_path / "trade_date=2024-01-01")) == 2


def test_compaction_matches_merge_on_read_result(spark, tmp_path):
    sum_log = StreamLog(spark, str(tmp_path / "sums"), COUNTS_LAYOUT, add_up)
    latest_log = StreamLog(
        spark,
        str(tmp_path / "latest"),
        COUNTS_LAYOUT,
        keep_latest_batch(["filled_at"], "lots"),
    )
    first_df = counts(spark, (MONDAY, 1), (TUESDAY, 2))
    second_df = counts(spark, (MONDAY, 4))
    for log, changes_df, expected in [
        (sum_log, second_df, [(MONDAY, 5), (TUESDAY, 2)]),
        (
            latest_log,
            with_tombstones(first_df.select("filled_at"), second_df),
            [(MONDAY, 4)],
        ),
    ]:
        log.append(0, first_df)
        log.append(1, changes_df)
        assert_rows_equal(log.current(), expected)
        log.append(BATCHES_PER_COMPACTION, counts(spark))
        assert_rows_equal(read_upsert_table(log), expected)
        assert_rows_equal(log.current(), expected)


def test_overlapping_batched_listings_restore_config_after_last_exit(spark):
    config_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    with ExitStack() as first_listing:
        first_listing.enter_context(batched_listing(spark))
        with batched_listing(spark):
            first_listing.close()
            assert spark.conf.get(config_key, None) is not None
    assert spark.conf.get(config_key, None) is None


def test_materialize_and_clean_up_removes_intermediate_files(spark):
    intermediate_dfs = []

    def build_results():
        intermediate_dfs.append(materialize(spark.range(3)))
        return [intermediate_dfs[0].filter("id > 0")]

    [result_df] = materialize_and_clean_up(spark, build_results)
    assert (
        result_df.count() == 2
        and not Location(spark, intermediate_dfs[0].inputFiles()[0]).exists()
    )


def test_overwrite_refuses_to_delete_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for target in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="notes.txt"):
            StoredTable(
                spark, str(target), TableLayout(COUNTS_LAYOUT.columns)
            ).overwrite(counts(spark))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_scratch_scope_removes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_file = materialize(spark.range(3)).inputFiles()[0]
        assert spark.conf.get("spark.checkpoint.dir") in scoped_file
    assert not Location(spark, scoped_file).exists()
    assert outer_df.count() == 3


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=spark_context, conf={}), "anything")
