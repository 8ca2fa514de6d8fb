"""Shared scratch space for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from fillflow.sources.folders import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_active_scope: ContextVar[Location | None] = ContextVar("scratch_scope", default=None)
_local_folder_lock = Lock()


@cache
def _local_folder() -> tempfile.TemporaryDirectory:
    """Return the fallback checkpoint folder for local mode, which is deleted on process exit."""
    return tempfile.TemporaryDirectory(prefix="fillflow-", ignore_cleanup_errors=True)


def _checkpoint_folder(spark: SparkSession) -> Location:
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return Location(spark, folder)
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    with _local_folder_lock:
        return Location(spark, _local_folder().name)


def _new_location(spark: SparkSession, prefix: str) -> Location:
    return (
        _active_scope.get() or _checkpoint_folder(spark)
    ) / f"{prefix}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path inside the session's checkpoint folder."""
    return _new_location(spark, prefix).path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store this block's scratch data in a temporary folder that is deleted on successful exit.

    Results that depend on this data must be written or collected within the block.
    """
    with _checkpoint_folder(spark).working_folder() as folder:
        token = _active_scope.set(folder)
        try:
            yield
        finally:
            _active_scope.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, write it to the checkpoint folder and read it back.

    This truncates lineage, and the result survives executor loss. Using Parquet also enables column
    pruning downstream and gives Spark accurate size statistics for join planning.
    """
    return _materialize_to(_new_location(df.sparkSession, "rows"), df)


def materialize_and_clean_up(
    spark: SparkSession, build_results: Callable[[], Sequence[DataFrame]]
) -> list[DataFrame]:
    """Materialize the DataFrames from ``build_results`` and delete its intermediate scratch data."""
    results_folder = _new_location(spark, "results")
    with scratch_scope(spark):
        return [
            _materialize_to(results_folder / str(index), df)
            for index, df in enumerate(build_results())
        ]


def _materialize_to(target: Location, df: DataFrame) -> DataFrame:
    df.write.parquet(target.path)
    return target.spark.read.schema(df.schema).parquet(target.path)
