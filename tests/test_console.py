"""Executor tasks print complete rows from their own partitions. All input data is synthetic."""

import json
from contextlib import redirect_stdout
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock
from uuid import uuid4

import pytest

from tickloom.queries.catalog import get_all_queries
from tickloom.sinks.console import PIPE_BYTES, print_lines


@pytest.fixture
def printed_by_tasks(spark, tmp_path: Path, monkeypatch):
    """Disallow toLocalIterator and return a function listing each stdout write made by tasks."""
    df_class = type(spark.range(0))
    original_foreach_partition = df_class.foreachPartition

    def capturing_foreach_partition(df, func):
        def capture_writes(partition):
            writes = []
            with redirect_stdout(
                SimpleNamespace(write=writes.append, flush=lambda: None)
            ):
                func(partition)
            (tmp_path / f"{uuid4()}.json").write_text(json.dumps(writes))

        original_foreach_partition(df, capture_writes)

    monkeypatch.setattr(df_class, "foreachPartition", capturing_foreach_partition)
    monkeypatch.setattr(
        df_class, "toLocalIterator", Mock(side_effect=AssertionError("fetched rows"))
    )
    return lambda: [
        text for f in tmp_path.glob("*.json") for text in json.loads(f.read_text())
    ]


def test_tasks_write_complete_lines_within_atomic_pipe_limit(spark, printed_by_tasks):
    lines_df = spark.range(3000, numPartitions=3).selectExpr(
        "concat(id, repeat('é', int(id % 50)))"
    )
    print_lines(lines_df, echo=True)
    writes = list(filter(None, printed_by_tasks()))
    assert all(
        text.endswith("\n") and len(text.encode()) <= PIPE_BYTES for text in writes
    )
    assert sorted("".join(writes).split()) == sorted(
        f"{n}{'é' * (n % 50)}" for n in range(3000)
    )


@pytest.mark.parametrize(
    "name",
    [
        "live_feed_series",
        "bar_running_mean_stream",
        "tick_file_snapshot",
        "tick_file_series_stream",
        "topic_series_stream",
    ],
)
def test_prints_all_rows_without_fetching_to_driver(
    spark, odd_capture, printed_by_tasks, name
):
    n_rows = get_all_queries()[name](spark, odd_capture).count()
    lines = "".join(printed_by_tasks()).split("\n")[:-1]
    assert len(lines) == len(set(lines)) == n_rows > 0
    assert all(line.startswith("(") and line.endswith(")") for line in lines)
