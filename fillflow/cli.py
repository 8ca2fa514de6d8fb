"""Command-line interface. Each command runs one job and prints its result as one line of JSON."""

import datetime
import json
import logging
import sys
from argparse import (
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.errors import SparkRuntimeException
from pyspark.sql import SparkSession

from fillflow.functions.clock import PERIODS
from fillflow.jobs.export import export_records
from fillflow.jobs.imports import import_csv_files, import_responses
from fillflow.jobs.ledger import refresh_ledger, store_ledger
from fillflow.jobs.organize import organize_folder
from fillflow.jobs.stages import STAGES, run_stages
from fillflow.jobs.summary import summarize_files, summarize_ledger
from fillflow.plans.catalog import all_plans
from fillflow.schemas import INPUT_TABLE_SCHEMAS, to_ddl
from fillflow.session import build_session
from fillflow.sources.exports import DEFAULT_ACCOUNT, read_export
from fillflow.sources.ledger import Ledger
from fillflow.sources.scratch import scratch_scope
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

STREAMS = {
    "normalize": NormalizeStream,
    "fetch-completion": FetchCompletionStream,
    "organize": OrganizeStream,
    "ledger": LedgerStream,
    "round-trips": RoundTripStream,
    "positions": PositionStream,
    "loss-alerts": LossAlertStream,
    "contract-flow": ContractFlowStream,
    "sessions": SessionStream,
}

Command = Callable[[SparkSession, Namespace], dict]


def _run(spark: SparkSession, args: Namespace) -> dict:
    """Turn saved responses into the export, the daily ledger and the latest day's summary."""
    return {
        "rows_written": run_stages(
            spark, args.input, args.output, args.stage, args.strict
        )
    }


def _normalize(spark: SparkSession, args: Namespace) -> dict:
    """Turn JSON records into a CSV export in New York time."""
    rows_written = export_records(
        spark, args.records, args.export, args.strict, args.account
    )
    return {"rows_written": rows_written}


def _ledger(spark: SparkSession, args: Namespace) -> dict:
    """Merge a CSV export into the daily ledger, replacing only the account-days it holds."""
    return {
        "rows_written": store_ledger(
            read_export(spark, args.export, args.account), args.ledger
        )
    }


def _refresh(spark: SparkSession, args: Namespace) -> dict:
    """Like the ledger command, but fail unless the ledger exists."""
    newer_fills = read_export(spark, args.export, args.account)
    return {"rows_written": refresh_ledger(newer_fills, args.ledger)}


def _import_csv(spark: SparkSession, args: Namespace) -> dict:
    """Build the ledger from CSV files that may overlap; each account-day's newest file counts."""
    return import_csv_files(spark, args.input, args.output, args.account).counts


def _import_responses(spark: SparkSession, args: Namespace) -> dict:
    """Build the export from a folder of saved JSON responses, taking each fill once."""
    return import_responses(spark, args.input, args.output, args.account).counts


def _archive(spark: SparkSession, args: Namespace) -> dict:
    """Regroup the ledger's finished months into monthly folders."""
    return {
        "months_archived": Ledger(spark, args.ledger).open().archive_finished_months()
    }


def _summary(spark: SparkSession, args: Namespace) -> dict:
    """Summarize the round trips of each account's latest day, in a ledger or in daily CSV files."""
    job_args = (
        spark,
        args.input,
        args.summary,
        args.day or "latest",
        args.directional_prices,
    )
    if Ledger(spark, args.input).exists():
        return {"rows_written": summarize_ledger(*job_args)}
    summary = summarize_files(*job_args, args.account)
    return {
        "rows_written": summary.rows_written,
        "rejected_lines": summary.rejected_lines,
    }


def _organize(spark: SparkSession, args: Namespace) -> dict:
    """Combine and check a folder of raw CSV files, and save the good lines by period."""
    return asdict(organize_folder(spark, args.input, args.output, args.period))


def _stream(spark: SparkSession, args: Namespace) -> dict:
    """Keep tables current while files arrive in a folder."""
    lookups = []
    if STREAMS[args.name] is LossAlertStream:
        if not args.accounts:
            raise ValueError("The loss-alerts stream needs --accounts")
        lookups.append(
            spark.read.schema(to_ddl(INPUT_TABLE_SCHEMAS["accounts"])).parquet(
                args.accounts
            )
        )
    job = STREAMS[args.name](spark, args.output, *lookups)
    job.start(args.input, args.files_per_batch, args.every).awaitTermination()
    return {"rows_stored": job.result().count()}


def _report(spark: SparkSession, args: Namespace) -> dict:
    """Run a ready-made query on a folder of input tables and write its result to a new folder."""
    all_plans()[args.name](spark, args.tables).write.parquet(args.output)
    return {"rows_written": spark.read.parquet(args.output).count()}


def _format_query_list() -> str:
    return "\n".join(f"  {name}: {plan.__doc__}" for name, plan in all_plans().items())


def _parse_account_number(text: str) -> str:
    if not (text.strip().isascii() and text.strip().isdigit()):
        raise ArgumentTypeError("an account number consists of digits")
    return text.strip()


def build_parser() -> ArgumentParser:
    """Build the CLI parser. The selected subcommand's handler is stored in ``args.command``."""
    parser = ArgumentParser(
        prog="fillflow", description="Trade-fill jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Command) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(command=handler)
        return command

    def add_account_option(
        command: ArgumentParser, scope: str, default: str | None = None
    ) -> None:
        command.add_argument(
            "--account",
            type=_parse_account_number,
            default=default,
            help=f"owns {scope}",
        )

    run = add_command("run", _run)
    run.add_argument(
        "input", help="folder with fetch_runs.parquet and trade_pages.parquet"
    )
    run.add_argument("output", help="folder for the export, the ledger and the summary")
    run.add_argument("--stage", choices=("all", *STAGES), default="all")
    run.add_argument("--strict", action="store_true", help="fail on an unusable time")

    normalize = add_command("normalize", _normalize)
    normalize.add_argument("records", help="JSON file or folder")
    normalize.add_argument("export", help="folder that the export replaces")
    normalize.add_argument(
        "--strict", action="store_true", help="fail on an unusable time"
    )
    add_account_option(normalize, "the records that name no account", DEFAULT_ACCOUNT)

    for command in (add_command("ledger", _ledger), add_command("refresh", _refresh)):
        command.add_argument("export", help="CSV file or folder")
        command.add_argument("ledger", help="folder of the daily ledger")
        add_account_option(command, "the rows that name no account", DEFAULT_ACCOUNT)

    for command, output in [
        (add_command("import-csv", _import_csv), "daily ledger"),
        (add_command("import-responses", _import_responses), "export"),
    ]:
        command.add_argument(
            "input", help="folder with the files in one subfolder per account"
        )
        command.add_argument("output", help=f"folder of the {output}")
        add_account_option(command, "all files, whatever their folder")

    add_command("archive", _archive).add_argument(
        "ledger", help="folder of the daily ledger"
    )

    summary = add_command("summary", _summary)
    summary.add_argument("input", help="folder of the daily ledger, or of CSV files")
    summary.add_argument("summary", help="folder that the summary replaces")
    days = summary.add_mutually_exclusive_group()
    days.add_argument(
        "--day", type=datetime.date.fromisoformat, help="summarize this date instead"
    )
    days.add_argument(
        "--all-days", action="store_const", const="all", dest="day", help="or all"
    )
    add_account_option(summary, "all CSV files, whatever their folder")
    summary.add_argument(
        "--directional-prices", action="store_true", help="longs enter by buying"
    )

    organize = add_command("organize", _organize)
    organize.add_argument("input", help="folder of downloaded CSV files")
    organize.add_argument("output", help="folder for the sorted and the rejected lines")
    organize.add_argument("--period", choices=PERIODS, nargs="+", default=["day"])

    stream = add_command("stream", _stream)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument("input", help="folder to watch")
    stream.add_argument("output", help="folder for the tables and the checkpoint")
    stream.add_argument(
        "--every", help="keep polling at this interval, such as '1 minute'"
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument("--accounts", help="Parquet table of accounts, for loss-alerts")

    report = add_command("report", _report)
    report.add_argument(
        "name", choices=all_plans(), metavar="name", help="see the list below"
    )
    report.add_argument("tables", help="folder of input tables")
    report.add_argument("output", help="new folder for the result, as Parquet")
    report.epilog = f"queries:\n{_format_query_list()}"
    report.formatter_class = RawDescriptionHelpFormatter
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("fillflow").setLevel(logging.INFO)
    try:
        with scratch_scope(spark := build_session()):
            print(json.dumps(args.command(spark, args)))
    except (
        FileNotFoundError,
        FileExistsError,
        ValueError,
        SparkRuntimeException,
    ) as error:
        print(f"fillflow: {error}", file=sys.stderr)
        return 1
    return 0
