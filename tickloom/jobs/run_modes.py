"""Run one capture in batch, file and Kafka modes, and compare the modes using their result logs."""

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.jobs.series import log_snapshot
from tickloom.operators.result_log import summarize_final_values
from tickloom.plans.grouping import join_lookup
from tickloom.plans.reuse import stored
from tickloom.sinks.files import new_run_folder
from tickloom.sources.tables import read_for_parsing
from tickloom.sources.text_files import read_result_logs
from tickloom.sources.topics import FolderTopic
from tickloom.storage import Folder
from tickloom.streaming.ingest import start_line_relay
from tickloom.streaming.job import StreamJob
from tickloom.streaming.replay import TableReplay
from tickloom.streaming.series import start_file_series, start_topic_series


def compare_run_modes(data_dir: str, output: Folder) -> DataFrame:
    """Return final values per category and mode, with each mode's elapsed and per-record time.

    Each call uses a new folder under ``output``, so all modes start from empty state and logs from
    earlier runs are never read. Prints one summary line per mode.
    """
    run_folder, durations = new_run_folder(output), {}
    for mode, runner in _MODE_RUNNERS.items():
        start_time = time.perf_counter()
        runner(data_dir, run_folder / mode, run_folder / "results")
        durations[mode] = time.perf_counter() - start_time

    final_values = stored(
        summarize_final_values(
            read_result_logs(run_folder / "results", list(_MODE_RUNNERS))
        )
    )
    elapsed = F.max("last_clock") - F.min("first_clock")
    mode_stats = final_values.groupBy("run_mode").agg(
        F.sum("n_logged").alias("n_lines"),
        elapsed.alias("elapsed_seconds"),
        (1000 * elapsed / F.sum("n_logged")).alias("ms_per_record"),
    )
    line_counts = dict(mode_stats.select("run_mode", "n_lines").collect())
    for mode, duration in durations.items():
        print(
            f"{mode}: {line_counts.get(mode, 0)} lines logged in a run of {duration:.3f} s"
        )
    return join_lookup(final_values, mode_stats, ["run_mode"]).drop(
        "first_clock", "last_clock", "n_lines"
    )


def _run_batch_mode(data_dir: str, work: Folder, results: Folder) -> None:
    lines = read_for_parsing(work.spark, data_dir, "tick_lines")
    log_snapshot(lines, results, work / "quarantine", echo=False)


def _run_file_mode(data_dir: str, work: Folder, results: Folder) -> None:
    TableReplay(work.spark, data_dir, "tick_lines").runs(
        lambda lines, job: start_file_series(lines, job, results),
        StreamJob(work, echo=False),
    )


def _run_kafka_mode(data_dir: str, work: Folder, results: Folder) -> None:
    topic = FolderTopic(work / "topic", batches_per_read=1)
    TableReplay(work.spark, data_dir, "tick_lines").runs(
        lambda lines, job: start_line_relay(lines, job, topic),
        StreamJob(work / "producer"),
    )
    consumer = StreamJob(work / "consumer", echo=False)
    consumer.drain(start_topic_series(topic.stream(consumer.folder), consumer, results))


_MODE_RUNNERS: dict[str, Callable[[str, Folder, Folder], None]] = {
    "batch": _run_batch_mode,
    "file": _run_file_mode,
    "kafka": _run_kafka_mode,
}
