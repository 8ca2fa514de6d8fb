"""Three-stage pipeline from saved responses to the summary. Stages exchange data through files."""

import json
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from fillflow.jobs.export import export_fetches
from fillflow.jobs.ledger import build_ledger
from fillflow.jobs.summary import summarize_ledger
from fillflow.sources.folders import Location
from fillflow.sources.tables import read_table, table_path

logger = logging.getLogger(__name__)

STAGES = ("fetch", "transform", "summary")

EXPORT_FOLDER = "export"
FAILURES_FOLDER = "failed_fetches"
LEDGER_FOLDER = "ledger"
SUMMARY_FOLDER = "summary"

_RESPONSE_TABLES = ("fetch_runs", "trade_pages")


class _StageRunner:
    """Runs pipeline stages and manages their input paths, output paths and progress log."""

    def __init__(
        self, spark: SparkSession, input_folder: str, output_folder: str
    ) -> None:
        self.spark = spark
        self.input_folder = input_folder
        self.output = Location(spark, output_folder)
        self.inputs = {
            "fetch": [
                Location(spark, table_path(input_folder, name))
                for name in _RESPONSE_TABLES
            ],
            "transform": [self.output / EXPORT_FOLDER],
            "summary": [self.output / LEDGER_FOLDER],
        }

    def require_input(self, stage: str) -> None:
        for location in self.inputs[stage]:
            location.require(f"input of stage '{stage}'")

    def run(self, stage: str, strict: bool) -> int:
        export_path = (self.output / EXPORT_FOLDER).path
        ledger_path = (self.output / LEDGER_FOLDER).path
        if stage == "fetch":
            tables = (
                read_table(self.spark, self.input_folder, name)
                for name in _RESPONSE_TABLES
            )
            failures_path = (self.output / FAILURES_FOLDER).path
            return export_fetches(
                *tables, export_path, failures_path, strict
            ).rows_written
        if stage == "transform":
            return sum(build_ledger(self.spark, export_path, ledger_path).values())
        return summarize_ledger(
            self.spark, ledger_path, (self.output / SUMMARY_FOLDER).path
        )

    def responses_version(self) -> int:
        """Fingerprint the saved response files by path, size and modification time."""
        paths = [location.path for location in self.inputs["fetch"]]
        files = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        return files.agg(
            bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first()[0]

    def _entries(self) -> Sequence[str]:
        return (self.output / "_progress" / "*.json").matches()

    def last_progress(self) -> dict:
        entries = self._entries()
        return (
            json.loads(Location(self.spark, entries[-1]).read_text()) if entries else {}
        )

    def record_progress(self, progress: dict) -> None:
        entry = self.output / "_progress" / f"{len(self._entries()):09d}.json"
        entry.create_text(json.dumps(progress))


def run_stages(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    stage: str = "all",
    strict: bool = False,
) -> dict[str, int]:
    """Run ``fetch``, ``transform``, ``summary`` or ``all``; return the rows written per stage.

    ``input_folder`` contains the ``fetch_runs`` and ``trade_pages`` tables. An interrupted run of
    ``all`` resumes after its last completed stage, unless those tables have since changed.
    """
    if stage != "all" and stage not in STAGES:
        raise ValueError(
            f"stage must be 'all' or one of {', '.join(STAGES)}, not {stage!r}"
        )
    runner = _StageRunner(spark, input_folder, output_folder)
    stages = STAGES if stage == "all" else (stage,)
    runner.require_input(stages[0])

    run_key = [stage, strict, runner.responses_version() if stage == "all" else None]
    progress = runner.last_progress()
    should_resume = progress.get("run") == run_key and len(
        progress["rows_written"]
    ) < len(stages)
    rows_written = progress["rows_written"] if should_resume else {}
    for name in stages:
        if name in rows_written:
            logger.info("Stage %s had already finished", name)
            continue
        runner.require_input(name)
        rows_written[name] = runner.run(name, strict)
        runner.record_progress({"run": run_key, "rows_written": rows_written})
        logger.info("Stage %s wrote %d rows", name, rows_written[name])
    return rows_written
