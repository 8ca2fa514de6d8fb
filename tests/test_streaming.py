"""Tests for streaming jobs, including restarts between micro-batches and mid-batch failures."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from fillflow.schemas import INPUT_TABLE_SCHEMAS
from fillflow.streaming.books import LedgerStream, PositionStream, RoundTripStream
from fillflow.streaming.ingest import (
    FetchCompletionStream,
    NormalizeStream,
    OrganizeStream,
)
from fillflow.streaming.monitors import (
    ContractFlowStream,
    LossAlertStream,
    SessionStream,
)
from tests.builders import (
    Stopped,
    make_timestamp,
    body,
    list_data_files,
    day,
    make_broker_record,
    make_fill,
    money,
    make_page,
    make_raw_fill,
    create_dataframe,
)
from tests.compare import assert_rows_equal


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def deliver(spark, inbox, monkeypatch):
    """Return a helper that writes rows to the inbox and processes all available input.

    With ``replay``, the job first fails just before its commit, so the batch is reprocessed.
    """

    def run(job, rows=(), replay=False):
        if rows:
            create_dataframe(spark, job.input_columns, rows).coalesce(1).write.mode(
                "append"
            ).parquet(str(inbox))
        if replay:
            original_apply = job.apply

            def apply_and_stop(batch_df, batch_id):
                original_apply(batch_df, batch_id)
                raise Stopped

            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="Stopped"
            ):
                patch.setattr(job, "apply", apply_and_stop)
                job.catch_up(str(inbox))
        return job.catch_up(str(inbox))

    return run


@pytest.mark.parametrize(
    "stream",
    [LedgerStream, RoundTripStream, PositionStream, ContractFlowStream, SessionStream],
)
def test_late_fill_does_not_read_or_rewrite_unrelated_files(spark, tmp_path, stream):
    initial_rows = [
        make_fill(f"2024-0{month}-15 10:00", "Buy", 0, account=month)
        for month in range(1, 7)
    ]
    late_rows = [make_fill("2024-01-02 10:00", "Buy", 0, account=99)]
    assert_append_only(stream(spark, str(tmp_path)), tmp_path, initial_rows, late_rows)


def test_new_page_does_not_read_or_rewrite_other_fetch_buckets(spark, tmp_path):
    initial_rows, late_rows = (
        [make_page(fetch_id, 1, body([make_broker_record()]))] for fetch_id in (1, 2)
    )
    assert_append_only(
        FetchCompletionStream(spark, str(tmp_path)), tmp_path, initial_rows, late_rows
    )


def assert_append_only(job, output_dir, initial_rows, late_rows):
    job.apply(create_dataframe(job.spark, job.input_columns, initial_rows), 0)
    original_files = {path: path.read_bytes() for path in list_data_files(output_dir)}
    initial_count = job.result().count()
    for path in original_files:
        path.write_text("reading this would fail")
    job.apply(create_dataframe(job.spark, job.input_columns, late_rows), 1)
    assert set(original_files) < set(list_data_files(output_dir))
    for path, content in original_files.items():
        path.write_bytes(content)
    assert job.result().count() > initial_count


def test_late_partial_fill_merges_into_existing_ledger_row(spark, output, deliver):
    job = LedgerStream(spark, output)
    deliver(
        job, [make_fill("10:00", "Buy", 1), make_fill("2024-06-01 10:00", "Buy", 5)]
    )
    ledger_df = deliver(
        job, [make_fill("10:00", "Buy", 2, loaded="2024-07-01 00:00")], replay=True
    )
    assert_rows_equal(ledger_df.select("volume", "fill_count"), [(3, 2), (5, 1)])


def test_trips_close_across_restarts_and_are_retracted_by_late_fills(
    spark, output, deliver
):
    job = RoundTripStream(spark, output)
    first_batch = [
        make_fill("10:00", "Buy", 1),
        make_fill("10:05", "Sell", 1),
        make_fill("2024-06-03 10:00", "Sell", 4),
    ]
    assert_rows_equal(
        deliver(job, first_batch).select("trade_date", "trip_size"),
        [(day("2024-01-02"), 2)],
    )
    second_batch = [
        make_fill("09:00", "Buy", 7),
        make_fill("2024-06-03 11:00", "Buy", 4),
    ]
    trips_df = deliver(job, second_batch, replay=True)
    assert_rows_equal(
        trips_df.select("trade_date", "trip_size"), [(day("2024-06-03"), 8)]
    )


def test_late_fill_updates_position_but_not_last_price(spark, output, deliver):
    job = PositionStream(spark, output)
    deliver(
        job,
        [
            make_fill("10:00", "Buy", 3, 101),
            make_fill("10:00", "Buy", 1, contract="NQ"),
        ],
    )
    positions_df = deliver(job, [make_fill("09:00", "Sell", 1, 999)], replay=True)
    expected = [("ES", 2, 101), ("NQ", 1, 100)]
    assert_rows_equal(
        positions_df.select("contract", "net_position", "last_price"), expected
    )


def test_late_fills_update_and_retract_loss_alerts(spark, output, deliver):
    limits = [(account, None, None, None, money(100), None) for account in (1, 2)]
    job = LossAlertStream(
        spark, output, create_dataframe(spark, INPUT_TABLE_SCHEMAS["accounts"], limits)
    )
    losses = [
        make_fill("10:00", "Sell", 1, pnl=-100, account=account)
        for account in (1, 2, 3)
    ]
    assert deliver(job, losses).count() == 2
    late_rows = [
        make_fill("09:00", "Sell", 1, pnl=-150),
        make_fill("10:00", "Buy", 1, pnl=1, account=2),
    ]
    expected = [(1, day("2024-01-02"), make_timestamp("09:00"), -150, -250, 1)]
    assert_rows_equal(deliver(job, late_rows, replay=True), expected)


def test_contract_flow_quarantines_late_fills_but_keeps_old_on_time_fills(
    spark, output, deliver
):
    job = ContractFlowStream(spark, output)
    deliver(
        job,
        [
            make_fill("10:00", "Buy", 1),
            make_fill("2024-06-03 10:00", "Buy", 1, contract="NQ"),
        ],
    )
    late_fill = make_fill("10:01", "Buy", 9, loaded="10:11:00.000001")
    windows_df = deliver(
        job, [make_fill("10:01", "Sell", 2, loaded="10:11"), late_fill], replay=True
    )
    assert_rows_equal(
        windows_df.filter("contract = 'ES'").select(
            "window_start", "buy_lots", "sell_lots"
        ),
        [(make_timestamp(start), 1, 2) for start in ("09:50", "09:55", "10:00")],
    )
    assert_rows_equal(job.late_fills.read().drop("batch_id"), [late_fill])


def test_late_fill_merges_sessions_across_week_boundary(spark, output, deliver):
    job = SessionStream(spark, output)
    times = ["2024-01-07 23:40", "2024-01-08 00:40", "2024-01-08 01:10:00.000001"]
    assert deliver(job, [make_fill(time, "Buy", 1) for time in times]).count() == 3
    sessions_df = deliver(job, [make_fill("2024-01-08 00:10", "Buy", 1)], replay=True)
    expected = [
        (make_timestamp(times[0]), make_timestamp(times[1]), 3),
        (make_timestamp(times[2]), make_timestamp(times[2]), 1),
    ]
    assert_rows_equal(
        sessions_df.select("started_at", "ended_at", "fill_count"), expected
    )


def test_deduplication_drops_only_redelivered_fills(spark, output, deliver):
    job = NormalizeStream(spark, output)
    deliver(
        job,
        [
            make_raw_fill(1),
            make_raw_fill(1),
            make_raw_fill(2, contract=None),
            make_raw_fill(None),
        ],
    )
    later_rows = [
        make_raw_fill(1, received="2025-01-01 00:00"),
        make_raw_fill(1, lots=2),
        make_raw_fill(2, contract=""),
    ]
    fills_df = deliver(
        job,
        [*later_rows, make_raw_fill(None), make_raw_fill(3, "2024-11-03 01:30:00")],
        replay=True,
    )
    expected = [(1, 1), (1, 2), (2, 1), (2, 1), (None, 1), (None, 1)]
    assert_rows_equal(fills_df.select("fill_id", "volume"), expected)
    assert_rows_equal(
        job.quarantine.read().select("fill_id", "verdict"), [(3, "ambiguous")]
    )


def test_fetches_complete_and_reopen_as_pages_arrive(spark, output, deliver):
    job = FetchCompletionStream(spark, output)
    two_page_body = body([make_broker_record()], 2)
    status_df = deliver(
        job,
        [make_page(1, 2, two_page_body), make_page(2, 1, body([make_broker_record()]))],
    )
    assert_rows_equal(status_df, [(1, False, 1, 0, 0), (2, True, None, 1, 1)])
    status_df = deliver(
        job,
        [make_page(1, 1, two_page_body), make_page(2, 1, None, attempt=2, status=500)],
        replay=True,
    )
    assert_rows_equal(status_df, [(1, True, None, 2, 2), (2, False, 1, 0, 0)])


def test_downloads_are_ingested_exactly_once_regardless_of_file_age(
    spark, inbox, output, deliver
):
    job = OrganizeStream(spark, output)
    # The last line is intentionally malformed.
    csv_text = "Timestamp,Contract,Side,Volume,Price\n2025-01-01 10:00:00,ES,Buy,1,100\ncut,off\n"
    (inbox / "first.csv").write_text(csv_text)
    deliver(job)
    (inbox / "copy.csv").write_text(csv_text)
    os.utime(inbox / "copy.csv", (0, make_timestamp("2020-01-01 00:00").timestamp()))
    (inbox / "copy.csv.bak").write_text(csv_text)
    assert_rows_equal(
        deliver(job, replay=True).select("week_start"), [(day("2024-12-30"),)] * 2
    )
    assert_rows_equal(
        job.rejected.read().select("file_name", "line_no"),
        [("first.csv", 3), ("copy.csv", 3)],
    )
