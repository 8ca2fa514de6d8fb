import os
from pathlib import Path

import pytest

from fillflow.operators.ordered import HOT_ROWS_SETTING
from fillflow.session import build_session
from tests.builders import session_settings
from tests.odd_tables import make_boundary_fills, make_edge_case_tables, write_tables

JVM_C1_ONLY_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # The tests run many tiny jobs. These four settings reduce per-job overhead.
            "spark.driver.extraJavaOptions": JVM_C1_ONLY_OPTIONS,
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # Use a zone with its own DST rules to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Europe/Berlin",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def sliced(spark):
    """Treat groups of more than ten rows as skewed and stop AQE from coalescing their slices."""
    settings = {
        HOT_ROWS_SETTING: "10",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(params=["whole", "sliced"])
def both_routes(request):
    """Run a test on both the default and the skew-handling code paths."""
    if request.param == "sliced":
        request.getfixturevalue("sliced")


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_tables(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_tables(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def boundary_tables(tmp_path_factory):
    rows_by_table = make_edge_case_tables()
    rows_by_table["fills"] += make_boundary_fills()
    return write_tables(tmp_path_factory.mktemp("boundary"), rows_by_table)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})
