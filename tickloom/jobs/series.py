"""The series job in its three run modes, and batch jobs that store, log and update a series."""

import time

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators.result_log import (
    RUN_MODES,
    format_log_lines,
    filter_loggable_rows,
    with_processing_time,
)
from tickloom.operators.screening import screened
from tickloom.operators.series import (
    DEFAULT_WIDTH,
    validate_width,
    compute_running_series,
    compute_series_snapshot,
    with_moving_average,
)
from tickloom.operators.tick_lines import SERIES_INPUT_COLUMNS, decode_lines
from tickloom.operators.ticks import (
    filter_valid_ticks,
    filter_timestamped_ticks,
    get_rejected_ticks,
)
from tickloom.plans.reuse import run_concurrently, stored
from tickloom.sinks.batch_tables import INITIAL_BATCH_ID, BatchFolders, UpsertTable
from tickloom.sinks.console import EchoMode, print_lines
from tickloom.sinks.files import new_run_folder, write_lines, write_table
from tickloom.sources.text_files import (
    RAW_LINE_COLUMNS,
    with_read_order,
    read_lines,
    stream_lines,
)
from tickloom.sources.topics import Topic
from tickloom.storage import Folder
from tickloom.streaming.job import StreamJob
from tickloom.streaming.series import start_file_series, start_topic_series


def run_series(
    kind: str,
    source: str | Topic | None,
    job: StreamJob,
    results: Folder,
    width: int = DEFAULT_WIDTH,
    files_per_batch: int | None = None,
) -> StreamingQuery | None:
    """Compute the series from a topic or tick files, and log it under ``results/<kind>``.

    ``kafka`` and ``file`` start and return a streaming query that emits one line per tick.
    ``batch`` runs synchronously and logs only the last line for each category.
    """
    validate_width(width)
    if kind not in RUN_MODES:
        raise ValueError(
            f"the kind must be one of {', '.join(RUN_MODES)}, not {kind!r}"
        )
    if files_per_batch and kind != "file":
        raise ValueError(f"a {kind} run cannot take its input a few files at a time")
    if kind == "kafka":
        if not isinstance(source, Topic):
            raise ValueError("a kafka run needs a topic")
        return start_topic_series(source.stream(job.folder), job, results, width)
    if not source or not isinstance(source, str):
        raise ValueError(f"a {kind} run needs a file name")
    if kind == "file":
        line_stream = stream_lines(job.spark, source, files_per_batch)
        return start_file_series(line_stream, job, results, width)
    log_snapshot(
        read_lines(job.spark, source),
        results,
        job.folder / "quarantine",
        width,
        job.echo,
    )
    return None


def log_snapshot(
    lines: DataFrame,
    results: Folder,
    quarantine: Folder,
    width: int = DEFAULT_WIDTH,
    echo: EchoMode = True,
) -> DataFrame:
    """Log and return the final state of each category after processing all tick ``lines``.

    If ``echo`` is set, also print the rows and the elapsed time.
    """
    start_time = time.perf_counter()
    lines, order_cols = with_read_order(lines)
    with screened(
        decode_lines(lines), [*order_cols, *SERIES_INPUT_COLUMNS], RAW_LINE_COLUMNS
    ) as (ticks, rejected):
        snapshot, _ = run_concurrently(
            results.spark,
            lambda: stored(
                with_processing_time(
                    compute_series_snapshot(ticks, order_cols, "tick_time", width)
                )
            ),
            lambda: write_table(rejected, new_run_folder(quarantine)),
        )
    write_lines(format_log_lines(snapshot), new_run_folder(results / "batch"))
    if echo:
        print_lines(format_log_lines(snapshot), echo)
        print(f"elapsed: {time.perf_counter() - start_time:.3f} s")
    return snapshot


def compute_series_with_quarantine(
    ticks: DataFrame, quarantine: Folder, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Quarantine invalid ticks and return the running series of the valid ones."""
    series, _ = run_concurrently(
        quarantine.spark,
        lambda: compute_running_series(filter_valid_ticks(ticks), width=width),
        lambda: write_table(get_rejected_ticks(ticks), new_run_folder(quarantine)),
    )
    return series


def log_series(
    ticks: DataFrame, log_folder: Folder, width: int = DEFAULT_WIDTH
) -> None:
    """Write the full series of stored ticks to a new result log bucket under ``log_folder``.

    Skips ticks without a timestamp and categories that the log format cannot represent.
    """
    series = compute_running_series(
        filter_loggable_rows(filter_timestamped_ticks(ticks)), width=width
    )
    write_lines(
        format_log_lines(with_processing_time(series), time="ts"),
        new_run_folder(log_folder),
    )


class SeriesStateTable:
    """Persistent per-category series state, updated incrementally by numbered loads of ticks.

    Each load is atomic and idempotent.
    """

    def __init__(self, folder: Folder, width: int = DEFAULT_WIDTH):
        self.table = UpsertTable(folder, ["category"])
        self.width = width
        # The table eventually compacts its batches, so track applied load IDs separately.
        self._applied = BatchFolders(folder / "applied")

    def start_from(self, state: DataFrame) -> None:
        """Seed the table with the state of an earlier run, unless it is already seeded."""
        if not self.table.has(INITIAL_BATCH_ID):
            self.table.upsert(INITIAL_BATCH_ID, with_moving_average(state))

    def merge(self, load_id: int, ticks: DataFrame) -> None:
        """Upsert the state of each category in ``ticks``, unless the load was already applied.

        Load IDs increase from 0. An out-of-order load raises ``ValueError``, because the trailing
        prices depend on load order.
        """
        if self._applied.of(load_id).exists():
            return
        for last_applied_id in self.table.changes.batch_ids()[-1:]:
            self._applied.of(last_applied_id).create()
            if last_applied_id == load_id:
                return
            if last_applied_id > load_id:
                raise ValueError(
                    f"load {load_id} was never applied, but the later load {last_applied_id} was"
                )
        valid_ticks = filter_valid_ticks(ticks).withColumnRenamed("ts", "last_ts")
        updates = compute_series_snapshot(
            valid_ticks, ["seq"], "last_ts", self.width, self.read()
        )
        self.table.upsert(load_id, updates)

    def read(self) -> DataFrame | None:
        return self.table.read()
