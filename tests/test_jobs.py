"""Tests for the batch jobs. All input files, including the corrupt ones, are synthetic."""

import json
import os

import pytest
from pyspark.errors import PySparkException

from fillflow.cli import main
from fillflow.jobs import stages
from fillflow.jobs.export import export_fetches, export_records
from fillflow.jobs.ledger import load_in_batches, refresh_ledger, store_ledger
from fillflow.jobs.versions import FillVersionStore
from fillflow.operators.trips import build_closed_trips
from fillflow.schemas import RAW_FILLS_SCHEMA
from fillflow.sources import stored
from fillflow.sources.folders import Location
from fillflow.sources.ledger import Ledger
from tests.builders import (
    Stopped,
    make_timestamp,
    body,
    list_data_files,
    day,
    make_broker_record,
    make_fill,
    create_fills_df,
    make_page,
    make_raw_fill,
    stop,
    create_dataframe,
)
from tests.compare import assert_rows_equal
from tests.odd_tables import write_tables

HEADER = "Timestamp,Contract,Side,Volume,Price,PnL,Fees"
SUMMARY_HEADER = (
    "account,Contract,Type,EnteredAt,ExitedAt,Size,EntryPrice,ExitPrice,PnL"
)
ROUND_TRIP_ENTRIES = [
    make_broker_record("2024-01-02 08:31:00", "Sell", price=101, pl=50),
    make_broker_record(),
]


def read_csv_lines(directory):
    """Return the header and all data lines of the CSV files under a directory."""
    files = [path.read_text().splitlines() for path in list_data_files(directory)]
    return files[0][0], [line for lines in files for line in lines[1:]]


def write_records(directory, records):
    directory.mkdir()
    (directory / "records.json").write_text("\n".join(map(json.dumps, records)))
    return str(directory)


def write_responses(directory, entries):
    runs = [(1, "007", 25, make_timestamp("12:00"))]
    pages = [make_page(1, 1, body(entries))]
    return write_tables(directory, {"fetch_runs": runs, "trade_pages": pages})


def test_export_is_sorted_newest_first_and_preserved_after_empty_or_failed_runs(
    spark, tmp_path
):
    export_dir = tmp_path / "export"
    records = [
        make_broker_record(account=5, extra={"a": 1}),
        {"account": 5, "timeStamp": "2024-01-02T09:00:00.25"},
    ]
    assert (
        export_records(
            spark, write_records(tmp_path / "good", records), str(export_dir)
        )
        == 2
    )
    expected = (
        f"account,{HEADER}",
        [
            "5,2024-01-02 10:00:00.25,,,,,,",
            "5,2024-01-02 09:30:00,ES,Buy,1,100.00000000,0.00000000,1.00000000",
        ],
    )
    assert read_csv_lines(export_dir) == expected

    assert (
        export_records(spark, write_records(tmp_path / "none", []), str(export_dir))
        == 0
    )
    with pytest.raises(PySparkException, match="Unusable fill time"):
        export_records(
            spark,
            write_records(tmp_path / "bad", [make_broker_record("soon")]),
            str(export_dir),
            strict=True,
        )
    assert read_csv_lines(export_dir) == expected


@pytest.mark.parametrize(
    "text",
    ["<html>502 Bad Gateway</html>", "null", body([make_broker_record()])],
    ids=["html", "null", "page"],
)
def test_malformed_records_file_does_not_overwrite_export(spark, tmp_path, text):
    records_dir = tmp_path / "records"
    export_dir = tmp_path / "export"
    assert (
        export_records(
            spark,
            write_records(records_dir, [make_broker_record(lots="many")]),
            str(export_dir),
        )
        == 1
    )
    original_export = read_csv_lines(export_dir)
    (records_dir / "records.json").write_text(text)
    with pytest.raises(
        PySparkException, match="records.json holds a line that is not a record"
    ):
        export_records(spark, str(records_dir), str(export_dir))
    assert read_csv_lines(export_dir) == original_export


@pytest.mark.parametrize("is_large", [False, True])
def test_date_partition_is_sorted_newest_first_across_one_or_more_files(
    spark, tmp_path, monkeypatch, is_large
):
    monkeypatch.setattr(stored, "LARGE_PARTITION_ROWS", 10 if is_large else 50)
    rows = [
        make_fill(f"10:{minute:02}", "Buy", 1, account=minute % 3)
        for minute in range(50)
    ]
    assert store_ledger(create_fills_df(spark, rows * 2), str(tmp_path)) == {
        "2024-01-02": 50
    }
    header, lines = read_csv_lines(tmp_path / "trade_date=2024-01-02")
    assert header == "account,Timestamp,Contract,Side,Price,Volume,PnL,Fees"
    assert [make_timestamp(line.split(",")[1]) for line in lines] == [
        row.filled_at for row in reversed(rows)
    ]
    expected_file_count = (
        min(50, spark.sparkContext.defaultParallelism) if is_large else 1
    )
    assert (
        len(list_data_files(tmp_path / "trade_date=2024-01-02")) == expected_file_count
    )


def test_store_and_refresh_overwrite_only_matching_account_days(spark, tmp_path):
    def make_fills(volume, *account_days):
        rows = [
            make_fill(f"2024-01-0{d} 10:0{volume}", "Buy", volume, account=a)
            for a, d in account_days
        ]
        return create_fills_df(spark, rows)

    store_ledger(make_fills(1, (1, 1), (2, 1), (1, 2), (2, 2), (1, 3)), str(tmp_path))
    store_ledger(make_fills(2, (1, 1)), str(tmp_path))
    for _ in range(2):
        assert refresh_ledger(make_fills(3, (1, 2), (3, 4)), str(tmp_path)) == 2
    ledger_df = (
        Ledger(spark, str(tmp_path))
        .read()
        .selectExpr("account_id", "day(trade_date)", "volume")
    )
    unchanged_rows = [("2", 1, 1), ("2", 2, 1), ("1", 3, 1)]
    assert_rows_equal(
        ledger_df, [*unchanged_rows, ("1", 1, 2), ("1", 2, 3), ("3", 4, 3)]
    )


def test_latest_days_prunes_unneeded_partitions(spark, tmp_path):
    def store_account_days(*account_days):
        rows = [
            make_fill(f"2024-{date} 10:00", "Buy", 1, account=a)
            for a, date in account_days
        ]
        store_ledger(create_fills_df(spark, rows), str(tmp_path))

    def assert_latest_days(pruned_partitions, expected):
        paths = [
            path
            for partition in pruned_partitions
            for path in list_data_files(tmp_path / partition)
        ]
        original_contents = {path: path.read_bytes() for path in paths}
        assert len(original_contents) == len(pruned_partitions)
        for path in original_contents:
            path.write_text("reading this\nwould fail")
        latest_df = Ledger(spark, str(tmp_path)).latest_days()
        assert_rows_equal(
            latest_df.selectExpr("account_id", "right(string(trade_date), 5)"), expected
        )
        for path, content in original_contents.items():
            path.write_bytes(content)

    store_account_days((1, "01-02"), (2, "01-02"), (1, "02-01"), (2, "02-02"))
    assert_latest_days(["trade_date=2024-01-02"], [("1", "02-01"), ("2", "02-02")])
    store_account_days((1, "03-01"))
    expected_latest = [("1", "03-01"), ("2", "02-02")]
    assert_latest_days(
        ["trade_date=2024-01-02", "trade_date=2024-02-01"], expected_latest
    )
    Ledger(spark, str(tmp_path)).archive_finished_months()
    assert_latest_days(
        ["_archive/months/month_start=2024-01-01", "trade_date=2024-02-02"],
        expected_latest,
    )


def test_ledger_returns_each_row_exactly_once_throughout_archiving(
    spark, tmp_path, monkeypatch
):
    dates = ["2024-01-30", "2024-01-31", "2024-02-01"]
    store_ledger(
        create_fills_df(
            spark, [make_fill(f"{date} 10:00", "Buy", 1) for date in dates]
        ),
        str(tmp_path),
    )
    ledger = Ledger(spark, str(tmp_path))

    def assert_stored(*expected):
        assert_rows_equal(
            ledger.read().selectExpr("day(trade_date)", "account_id", "stored_by"),
            expected,
        )

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Location, "touch", stop)
        ledger.archive_finished_months()
    assert_stored((30, "1", "day"), (31, "1", "day"), (1, "1", "day"))

    assert ledger.archive_finished_months() == ["2024-01-01"]
    assert ledger.archive_finished_months() == []
    assert_stored((30, "1", "month"), (31, "1", "month"), (1, "1", "day"))

    refresh_ledger(
        create_fills_df(spark, [make_fill("2024-01-31 11:00", "Buy", 1, account=2)]),
        str(tmp_path),
    )
    assert_stored(
        (30, "1", "month"), (31, "1", "day"), (31, "2", "day"), (1, "1", "day")
    )
    ledger.archive_finished_months()
    assert_stored(
        (30, "1", "month"), (31, "1", "month"), (31, "2", "month"), (1, "1", "day")
    )


def test_incremental_load_skips_applied_batches(spark, tmp_path):
    rows = [
        make_fill("10:00", "Buy", 1),
        make_fill("10:00", "Buy", 2, loaded="2024-04-01 00:00"),
    ]
    load_in_batches(create_fills_df(spark, rows[:1]), str(tmp_path))
    ledger = load_in_batches(create_fills_df(spark, rows), str(tmp_path))
    assert ledger.applied_changes() == ["2024-01-01", "2024-04-01"]
    assert_rows_equal(
        ledger.read().select("volume", "fill_count", "last_batch"),
        [(3, 2, day("2024-04-01"))],
    )


def test_batch_reload_applies_new_rows_and_fails_on_late_rows(spark, tmp_path):
    def load_and_count_fills(*minutes):
        rows = [
            make_fill("10:00", "Buy", 1, loaded=f"11:0{minute}") for minute in minutes
        ]
        return (
            load_in_batches(create_fills_df(spark, rows), str(tmp_path))
            .read()
            .first()
            .fill_count
        )

    assert [
        load_and_count_fills(1),
        load_and_count_fills(1, 3),
        load_and_count_fills(1, 3),
        load_and_count_fills(1),
        load_and_count_fills(5),
    ] == [1, 2, 2, 2, 3]
    with pytest.raises(
        ValueError, match="4 rows up to 2024-01-02 11:05:00, but 3 were applied"
    ):
        load_and_count_fills(1, 2, 3, 5)


def test_version_upsert_is_independent_of_batch_order(spark, tmp_path):
    batches = {
        1: [make_raw_fill(7, lots=1, received="10:00"), make_raw_fill(None)],
        2: [
            make_raw_fill(7, lots=2, received="11:00"),
            make_raw_fill(7, lots=1, received="12:00"),
        ],
    }
    version_store = FillVersionStore(spark, str(tmp_path))
    for batch_id in (2, 1, 1):
        version_store.upsert(
            batch_id, create_dataframe(spark, RAW_FILLS_SCHEMA, batches[batch_id])
        )
    current_df = version_store.current().select(
        "lots", "received_at", "deliveries", "versions"
    )
    assert_rows_equal(current_df, [(1, make_timestamp("12:00"), 3, 2)])
    assert_rows_equal(
        version_store.quarantine.read().drop("batch_id"), [make_raw_fill(None)]
    )


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    responses_dir = write_responses(tmp_path / "in", ROUND_TRIP_ENTRIES)
    output_dir = tmp_path / "out"
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(stages, "build_ledger", stop)
        stages.run_stages(spark, responses_dir, str(output_dir))

    monkeypatch.setattr(stages, "export_fetches", stop)
    assert stages.run_stages(spark, responses_dir, str(output_dir)) == {
        "fetch": 2,
        "transform": 2,
        "summary": 1,
    }
    expected_line = (
        "007,ES,Long,01/02/2024 09:30:00,01/02/2024 09:31:00,2,101.0,100.0,48.0"
    )
    assert read_csv_lines(output_dir / "summary")[1] == [expected_line]


def test_interrupted_run_restarts_when_responses_change(spark, tmp_path, monkeypatch):
    responses_dir = write_responses(tmp_path / "in", ROUND_TRIP_ENTRIES)
    output_dir = str(tmp_path / "out")
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(stages, "build_ledger", stop)
        stages.run_stages(spark, responses_dir, output_dir)
    write_responses(tmp_path / "in", ROUND_TRIP_ENTRIES * 2)
    assert stages.run_stages(spark, responses_dir, output_dir)["fetch"] == 4


def test_new_run_retains_account_days_missing_from_export(spark, tmp_path):
    output_dir = tmp_path / "out"
    stages.run_stages(
        spark, write_responses(tmp_path / "first", ROUND_TRIP_ENTRIES), str(output_dir)
    )
    runs = [
        (2, "007", 25, make_timestamp("13:00")),
        (3, "8", 25, make_timestamp("13:00")),
    ]
    pages = [
        make_page(2, 1, body([make_broker_record("2024-01-03 08:30:00")])),
        make_page(3, 1, body([make_broker_record()])),
    ]
    responses_dir = write_tables(
        tmp_path / "second", {"fetch_runs": runs, "trade_pages": pages}
    )
    stages.run_stages(spark, responses_dir, str(output_dir))
    ledger_df = Ledger(spark, str(output_dir / "ledger")).read()
    expected = [("007", 2), ("007", 2), ("007", 3), ("8", 2)]
    assert_rows_equal(ledger_df.selectExpr("account_id", "day(trade_date)"), expected)


@pytest.fixture
def command(spark, capsys):
    def run_cli(*args):
        assert main(list(map(str, args))) == 0
        return json.loads(capsys.readouterr().out)

    return run_cli


def test_cli_end_to_end_from_records_to_summary(command, tmp_path):
    records_dir = write_records(
        tmp_path / "records",
        [*ROUND_TRIP_ENTRIES, make_broker_record("2024-02-01 08:00:00", lots=0)],
    )
    export_dir, ledger_dir, summary_dir = (
        tmp_path / name for name in ("export", "ledger", "summary")
    )
    assert command("normalize", records_dir, export_dir, "--account", 1001) == {
        "rows_written": 3
    }
    assert command("ledger", export_dir, ledger_dir) == {
        "rows_written": {"2024-01-02": 2, "2024-02-01": 1}
    }
    assert command("archive", ledger_dir) == {"months_archived": ["2024-01-01"]}
    assert command("summary", ledger_dir, summary_dir) == {"rows_written": 1}
    assert command("summary", ledger_dir, summary_dir, "--all-days") == {
        "rows_written": 2
    }
    assert command("summary", ledger_dir, summary_dir, "--day", "2024-01-02") == {
        "rows_written": 1
    }
    assert (
        main(["summary", str(ledger_dir), str(summary_dir), "--day", "2024-01-03"]) == 1
    )
    assert read_csv_lines(summary_dir)[1][0].startswith(
        "1001,ES,Long,01/02/2024 09:30:00,"
    )


def test_ledger_merges_accounts_into_date_partition_and_accepts_decimal_volumes(
    command, tmp_path
):
    lines = "2024-01-02 10:00:00,ES,Buy,2.0,100,,\n2024-01-02 10:00:00,ES,Buy,,100,,\n"
    (tmp_path / "trades.csv").write_text(f"{HEADER}\n{lines}")
    for account in (1001, 1002):
        command(
            "ledger", tmp_path / "trades.csv", tmp_path / "ledger", "--account", account
        )
    _, stored_lines = read_csv_lines(tmp_path / "ledger" / "trade_date=2024-01-02")
    assert [line.split(",")[::5] for line in stored_lines] == [
        ["1001", "2"],
        ["1002", "2"],
    ]


def test_existing_daily_files_are_summarized_and_imported(command, tmp_path, capsys):
    daily_dir = tmp_path / "daily"
    summary_dir = tmp_path / "summary"
    daily_dir.mkdir()
    for date, lots in [("2024-01-02", "1"), ("2024-01-03", "2.0")]:
        lines = [
            f"{date} 10:00:00,ES,{side},100,{lots},0,0,{date}"
            for side in ("Buy", "Sell")
        ]
        text = "\n".join(
            ["Timestamp,Contract,Side,Price,Volume,PnL,Fees,date", *lines, "cut,off"]
        )
        (daily_dir / f"trades_merged_{date}.csv").write_text(text)

    def run_summary(*options):
        report = command(
            "summary", daily_dir, summary_dir, "--account", "007", *options
        )
        return report["rejected_lines"], [
            line.split(",")[::5] for line in read_csv_lines(summary_dir)[1]
        ]

    assert run_summary() == (1, [["007", "4"]])
    assert run_summary("--day", "2024-01-02") == (1, [["007", "2"]])
    assert (
        main(["summary", str(daily_dir), str(summary_dir), "--day", "2024-01-09"]) == 1
    )
    assert (
        "no CSV file to summarize" in capsys.readouterr().err
        and len(read_csv_lines(summary_dir)[1]) == 1
    )

    (daily_dir / "copy.csv").write_text(text)
    expected = {"rows_written": {"2024-01-02": 2, "2024-01-03": 2}, "rejected_lines": 3}
    for _ in range(2):
        assert (
            command("import-csv", daily_dir, daily_dir / "ledger", "--account", "007")
            == expected
        )
    assert command("summary", daily_dir / "ledger", summary_dir) == {"rows_written": 1}
    assert read_csv_lines(summary_dir)[1][0].split(",")[::5] == ["007", "4"]


def test_stages_run_individually_and_report_missing_input(command, tmp_path, capsys):
    responses_dir = write_responses(tmp_path / "in", ROUND_TRIP_ENTRIES)
    output_dir = tmp_path / "out"
    assert main(["run", responses_dir, str(output_dir), "--stage", "transform"]) == 1
    assert (
        f"stage 'transform' is missing: {output_dir}/export" in capsys.readouterr().err
    )
    for stage, row_count in [("fetch", 2), ("transform", 2), ("summary", 1)]:
        assert command("run", responses_dir, output_dir, "--stage", stage) == {
            "rows_written": {stage: row_count}
        }


def test_report_and_stream_commands(spark, command, odd_tables, tmp_path):
    assert (
        command("report", "trip_scorecard", odd_tables, tmp_path / "report")[
            "rows_written"
        ]
        > 0
    )
    create_fills_df(spark, [make_fill("10:00", "Buy", 1)]).write.parquet(
        str(tmp_path / "arrivals")
    )
    assert command("stream", "sessions", tmp_path / "arrivals", tmp_path / "out") == {
        "rows_stored": 1
    }
