"""Shared fixtures for the Spark session, config overrides and test captures."""

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.captures import write_capture
from tests.odd_rows import make_edge_case_tables
from tickloom import settings
from tickloom.storage import Folder

# The suite runs thousands of tiny jobs, so compilation and memory allocation dominate the runtime.
SMALL_JOBS_SPARK_CONF = {
    "spark.driver.memory": "3g",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseParallelGC -Xmn256m"
    ),
    "spark.buffer.pageSize": "1m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.execution.arrow.localRelationThreshold": "0",
    "spark.sql.ui.retainedExecutions": "10",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SMALL_JOBS_SPARK_CONF)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture
def configure(
    spark: SparkSession,
) -> Iterator[Callable[[settings.Setting | str, object], None]]:
    """Yield a function that overrides a session setting for the duration of the test."""
    with ExitStack() as stack:

        def override_setting(setting: settings.Setting | str, value: object) -> None:
            key = getattr(setting, "key", setting)
            stack.enter_context(settings.overridden(spark, {key: value}))

        yield override_setting


@pytest.fixture
def as_if_large(configure) -> None:
    """Force large-input code paths on small inputs, in a time zone with daylight saving time."""
    configure(settings.SLICE_ROWS, 16)
    configure(settings.BROADCAST_BYTES, 0)
    configure(settings.REPLAY_BATCHES, 3)
    configure(settings.COMPACT_EVERY, 2)
    configure("spark.sql.session.timeZone", "America/New_York")


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Folder:
    return Folder(spark, str(tmp_path))


@pytest.fixture(scope="session")
def recorded_capture() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder of recorded captures")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_capture(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_capture(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(params=["recorded", "odd"])
def capture(request: pytest.FixtureRequest) -> str:
    """Return the recorded capture as is, or the edge-case capture with large-input settings."""
    if request.param == "odd":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_capture")
