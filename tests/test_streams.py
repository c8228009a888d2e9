"""Streaming tests for crash recovery, late ticks and redelivered records."""

import re
from datetime import timedelta
from itertools import accumulate
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.captures import (
    NOON,
    to_arrow_table,
    category_of,
    group_by,
    read_priced_ticks,
    read_rows,
    make_tick,
)
from tests.comparison import assert_matches_sql
from tickloom import settings
from tickloom.queries import tick_files
from tickloom.queries.catalog import get_all_queries, get_reference_sql
from tickloom.sources.tables import SCHEMAS
from tickloom.sources.text_files import read_lines, stream_lines
from tickloom.sources.topics import FolderTopic
from tickloom.storage import Folder
from tickloom.streaming import ingest, series, tick_state
from tickloom.streaming.job import StreamJob
from tickloom.streaming.live import LiveSeries
from tickloom.streaming.replay import TableReplay


class FileStreamHarness:
    """Writes rows to a watched folder and runs a job on them, simulating a restart on each call."""

    def __init__(self, folder: Folder, table: str, start):
        self.folder = folder
        self.table = table
        self.start = start
        self.landed = folder / "landed"
        self.landed.create()

    def __call__(self, *rows) -> StreamJob:
        file = self.landed / f"{len(self.landed.names())}.parquet"
        pq.write_table(to_arrow_table(self.table, rows), file.path)
        job = StreamJob(self.folder / "job")
        stream = job.spark.readStream.schema(SCHEMAS[self.table]).parquet(
            self.landed.path
        )
        job.drain(self.start(stream, job))
        return job


def record(offset, price):
    line = f"l2update,AAA-USD,buy,{price},1,2024-03-09 12:00:00"
    return 0, offset, NOON + timedelta(milliseconds=offset), line.encode()


@pytest.mark.parametrize(
    "name, output",
    [
        ("feed_to_tick_file", "ticks"),
        ("tick_file_series_stream", "series"),
        ("topic_series_stream", "marks"),
        ("backfill_then_live_snapshot", "state/changes"),
        ("topic_raw_dump", "marks"),
        ("bar_running_mean_stream", "totals"),
        ("stream_snapshot", "latest/changes"),
        ("stream_drop_replays", "kept"),
        ("stream_spike_alerts", "recent_prices/changes"),
        ("stream_series_expiry", "runs"),
        ("stream_book_upsert", "levels/changes"),
        ("stream_activity_sessions", "sessions/changes"),
    ],
)
def test_output_is_exactly_once_after_mid_batch_crash(
    spark, odd_capture, configure, monkeypatch, name, output
):
    configure(settings.REPLAY_BATCHES, 3)
    original_move_to, crashes = Folder.move_to, []

    def move_then_crash(staging_folder, target):
        original_move_to(staging_folder, target)
        if re.search(f"/{output}/[^/]+0000000001$", target.path):
            raise OSError("crashed on purpose")

    def run_with_restart(replay, start, job):
        for _ in replay.deliveries():
            try:
                job.drain(start(replay.stream, job))
            except StreamingQueryException as exc:
                crashes.append(exc)
                job.drain(start(replay.stream, StreamJob(job.folder, job.poll_seconds)))

    monkeypatch.setattr(Folder, "move_to", move_then_crash)
    monkeypatch.setattr(TableReplay, "runs", run_with_restart)
    query = get_all_queries()[name]
    assert_matches_sql(query(spark, odd_capture), get_reference_sql(query), odd_capture)
    assert len(crashes) == 1


def test_table_larger_than_batch_size_is_replayed_in_order(
    spark, odd_capture, configure
):
    size_bytes = Path(odd_capture, "ticks.parquet").stat().st_size
    configure(
        settings.REPLAY_BYTES, size_bytes // (3 * spark.sparkContext.defaultParallelism)
    )
    batches = []

    def collect_batch(batch_df, _):
        batches.append(sorted(row.seq for row in batch_df.collect()))

    TableReplay(spark, odd_capture, "ticks").through(
        lambda ticks, job: job.start(ticks, collect_batch)
    )
    expected_seqs = sorted(row["seq"] for row in read_rows(odd_capture, "ticks"))
    assert len(batches) >= 3
    assert [seq for batch in batches for seq in batch] == expected_seqs


@pytest.mark.parametrize("n_batches", [1, 3, 8])
def test_closed_minutes_are_independent_of_batch_count(
    spark, odd_capture, configure, n_batches
):
    def get_minute(t):
        return t.ts.replace(second=0, microsecond=0)

    ticks = [t for t in read_priced_ticks(odd_capture) if t.side is not None and t.ts]
    cutoffs = [
        max_ts - timedelta(minutes=11)
        for max_ts in accumulate((t.ts for t in ticks), max)
    ]
    late_seqs = {t.seq for t, cutoff in zip(ticks, cutoffs) if get_minute(t) <= cutoff}
    finalized_ticks = (
        t for t in ticks if t.seq not in late_seqs and get_minute(t) <= cutoffs[-1]
    )
    expected = [
        (*key, len(group), min(t.price for t in group), max(t.price for t in group))
        for key, group in group_by(
            finalized_ticks, lambda t: (category_of(t), get_minute(t))
        ).items()
    ]
    configure(settings.REPLAY_BATCHES, n_batches)
    configure("spark.sql.session.timeZone", "America/New_York")
    job = TableReplay(spark, odd_capture, "ticks").through(
        tick_state.start_closed_minutes
    )
    assert sorted(tick_state.get_minute_table(job).read().collect()) == sorted(expected)
    assert {row.seq for row in job.table("quarantine").read().collect()} == late_seqs


def test_late_tick_does_not_update_closed_minute(folder):
    deliver = FileStreamHarness(folder, "ticks", tick_state.start_closed_minutes)
    assert (
        tick_state.get_minute_table(
            deliver(make_tick(1, 5), make_tick(2, 6, second=659))
        )
        .read()
        .isEmpty()
    )
    deliver(make_tick(3, 7, second=30), make_tick(4, 6, second=660))
    job = deliver(make_tick(5, 99, second=40), make_tick(6, 6, second=661))
    assert tick_state.get_minute_table(job).read().collect() == [
        ("AAA-USD-buy", NOON, 2, 5, 7)
    ]


def test_late_tick_merges_two_stored_sessions(folder):
    deliver = FileStreamHarness(folder, "ticks", tick_state.start_sessions)
    job = deliver(make_tick(1, 1), make_tick(2, 2, second=120))
    assert tick_state.get_session_table(job).read().count() == 2
    job = deliver(make_tick(3, 6, second=60))
    merged_session = ("AAA-USD-buy", NOON, NOON + timedelta(seconds=120), 3, 3)
    assert tick_state.get_session_table(job).read().collect() == [merged_session]


def test_late_tick_does_not_overwrite_or_restore_book_level(folder):
    deliver = FileStreamHarness(folder, "ticks", tick_state.start_book)
    deliver(make_tick(1, 10, second=9, size=3), make_tick(2, 11, second=9, size=0))
    job = deliver(
        make_tick(3, 10, second=1, size=8), make_tick(4, 11, second=1, size=8)
    )
    assert tick_state.standing_levels(job).select("price", "level_size").collect() == [
        (10, 3)
    ]


def test_redelivered_records_are_deduplicated_after_restart(spark, folder):
    def start(records, job):
        return series.start_topic_series(records, job, folder / "results")

    deliver = FileStreamHarness(folder, "topic_records", start)
    deliver(record(1, 10), record(2, "n/a"), record(3, 20))
    job = deliver(record(2, "n/a"), record(3, 20), record(4, 60), record(4, 60))
    means = series.get_series_table(job).read().select("record_offset", "mean_price")
    assert sorted(means.collect()) == [(1, 10), (3, 15), (4, 30)]
    assert job.table("quarantine").read().select("reason").collect() == [("bad_price",)]
    assert read_lines(spark, (folder / "results" / "kafka").path).count() == 3


def test_poll_without_new_records_leaves_dump_unchanged(folder):
    dump = folder / "dump"
    deliver = FileStreamHarness(
        folder, "topic_records", lambda *args: ingest.start_dump(*args, dump)
    )
    deliver(record(1, 10))
    deliver(record(1, 10))
    deliver()
    assert len(dump.names()) == ingest.read_dump(dump).count() == 1


def test_new_stream_rejects_existing_output_from_another_stream(spark, folder):
    job = StreamJob(folder)
    tick_state.get_minute_table(job).append(0, spark.range(1))
    ticks = spark.readStream.schema(SCHEMAS["ticks"]).parquet(
        f"{folder.path}/*.parquet"
    )
    with pytest.raises(FileExistsError, match="another stream"):
        tick_state.start_closed_minutes(ticks, job)


def test_result_log_has_no_duplicates_after_crash(spark, folder, monkeypatch):
    def start(records, job):
        return series.start_topic_series(records, job, folder / "results")

    deliver = FileStreamHarness(folder, "topic_records", start)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            series, "print_lines", Mock(side_effect=OSError("crashed on purpose"))
        )
        deliver(record(1, 10))
    assert read_lines(spark, (folder / "results").path).count() == 1
    deliver(record(2, 20))
    assert read_lines(spark, (folder / "results").path).count() == 2


def test_live_pipeline_stops_both_queries_when_one_fails(
    spark, folder, tmp_path, monkeypatch
):
    (tmp_path / "feed").write_text("{}\n")
    messages = stream_lines(spark, (folder / "feed").path)
    topic = FolderTopic(folder / "topic")
    monkeypatch.setattr(
        FolderTopic, "publish", Mock(side_effect=OSError("crashed on purpose"))
    )
    with pytest.raises(StreamingQueryException, match="on purpose"):
        with LiveSeries(
            messages, topic, folder / "work", folder / "results"
        ) as pipeline:
            pipeline.await_termination()
    assert spark.streams.active == []


def test_run_metrics_count_each_line_once(spark, odd_capture):
    batches = (
        tick_files.stream_run_metrics(spark, odd_capture).orderBy("batch_id").collect()
    )
    assert [batch.batch_id for batch in batches] == [0, 1, 2]
    for batch in batches:
        assert batch.total_rows == len(read_rows(odd_capture, "tick_lines"))
        assert batch.total_seconds > batch.busy_seconds
        assert batch.busy_seconds == pytest.approx(sum(b.seconds for b in batches))
        assert batch.rows_per_second == pytest.approx(batch.n_rows / batch.seconds)


def test_run_modes_log_same_results_and_report_timings(spark, capture, capsys):
    benchmark_df = tick_files.run_mode_benchmark(spark, capture)
    assert re.findall(r"(\w+): \d+ lines", capsys.readouterr().out) == [
        "batch",
        "file",
        "kafka",
    ]
    results = benchmark_df.drop("elapsed_seconds", "ms_per_record")
    assert_matches_sql(results, tick_files.RUN_MODE_RESULTS_SQL, capture)
    timings = benchmark_df.groupBy("run_mode", "elapsed_seconds", "ms_per_record").sum(
        "n_logged"
    )
    assert timings.count() == 3
    for _, seconds, ms_per_record, n_lines in timings.collect():
        assert seconds >= 0 and ms_per_record == pytest.approx(1000 * seconds / n_lines)


def test_chunked_stream_resumes_after_crash_with_different_chunk_size(
    spark, folder, tmp_path
):
    (tmp_path / "text").mkdir()
    for name in ("e", "d", "c [1]", "b", "a"):
        (tmp_path / "text" / name).write_text(name[0])
    batches = []

    def collect_batch(batch_df, batch_id):
        batches.append(
            (batch_id, "".join(sorted(row.line for row in batch_df.collect())))
        )
        if len(batches) == 2:
            raise OSError("crashed on purpose")

    def run_stream(files_per_batch):
        job = StreamJob(folder / "job")
        job.drain(
            job.start(
                stream_lines(spark, str(tmp_path / "text"), files_per_batch),
                collect_batch,
            )
        )

    with pytest.raises(StreamingQueryException):
        run_stream(2)
    run_stream(3)
    assert batches == [(0, "ab"), (1, "cd"), (1, "cd"), (2, "e")]
    with pytest.raises(ValueError, match="not added or taken away"):
        run_stream(None)
