"""Streaming jobs for the per-category series and the running mean of minute bars.

Each micro-batch runs the batch operator, starting from the state saved by the previous batch.
Spark's built-in keyed state would send all of a category's ticks through a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators.bar_files import decode_bars, compute_global_running_mean
from tickloom.operators.result_log import format_log_lines, with_processing_time
from tickloom.operators.screening import screened
from tickloom.operators.series import (
    DEFAULT_WIDTH,
    validate_width,
    get_final_state,
    compute_running_series,
    compute_series_snapshot,
)
from tickloom.operators.tick_lines import (
    SERIES_INPUT_COLUMNS,
    decode_lines,
    decode_records,
)
from tickloom.plans.reuse import run_concurrently
from tickloom.sinks.batch_tables import INITIAL_BATCH_ID, AppendTable, UpsertTable
from tickloom.sinks.console import print_lines
from tickloom.sinks.files import format_tuple_lines
from tickloom.sources.arriving import Stream
from tickloom.sources.text_files import RAW_LINE_COLUMNS, with_read_order
from tickloom.sources.topics import RECORD_ORDER, with_stamps
from tickloom.storage import Folder
from tickloom.streaming.arrivals import LineCounter, RecordDeduplicator
from tickloom.streaming.job import BatchHandler, StreamJob


def get_series_table(job: StreamJob) -> AppendTable:
    """Return the series output table, where each row includes its source tick's position."""
    return job.table("series")


def get_state_table(job: StreamJob) -> UpsertTable:
    """Return the table holding the latest state for each category."""
    return job.upsert_table("state", ["category"])


def start_file_series(
    lines: Stream, job: StreamJob, results: Folder, width: int = DEFAULT_WIDTH
) -> StreamingQuery:
    """Emit the series for a stream of lines: stored, logged under ``results/file``, printed."""
    counter = LineCounter(job)
    quarantine = job.table("quarantine")
    update_series = _make_series_handler(job, results / "file", ["line_id"], width)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        decoded = decode_lines(counter.numbered(batch_df, batch_id))
        with screened(
            decoded, ["line_id", *SERIES_INPUT_COLUMNS], RAW_LINE_COLUMNS
        ) as (ticks, malformed):
            run_concurrently(
                job.spark,
                lambda: update_series(ticks, batch_id),
                lambda: quarantine.append_if_any(batch_id, malformed),
            )

    return job.start(lines, process_batch)


def start_topic_series(
    records: Stream, job: StreamJob, results: Folder, width: int = DEFAULT_WIDTH
) -> StreamingQuery:
    """Emit the series for a stream of records: stored, logged under ``results/kafka``, printed."""
    return _consume_ticks(
        records, job, _make_series_handler(job, results / "kafka", RECORD_ORDER, width)
    )


def start_backfilled_snapshot(
    records: Stream, job: StreamJob, history: DataFrame, width: int = DEFAULT_WIDTH
) -> StreamingQuery:
    """Backfill the ``state`` table from the tick lines in ``history``, then update it from a topic.

    The backfill runs once, in batch mode. A resumed job reuses it without reading ``history``.
    """
    state = get_state_table(job)
    if not state.has(INITIAL_BATCH_ID):
        lines, order_by = with_read_order(history)
        with screened(
            decode_lines(lines), [*order_by, *SERIES_INPUT_COLUMNS], RAW_LINE_COLUMNS
        ) as (ticks, malformed):
            job.table("history_quarantine").append_if_any(INITIAL_BATCH_ID, malformed)
            initial_state = compute_series_snapshot(ticks, order_by, "tick_time", width)
            state.upsert(
                INITIAL_BATCH_ID, initial_state.withColumn("n_backfilled", F.col("idx"))
            )

    def update_snapshot(ticks: DataFrame, batch_id: int) -> None:
        previous_state = state.read(before=batch_id)
        updates = compute_series_snapshot(
            ticks, RECORD_ORDER, "tick_time", width, previous_state
        )
        state.upsert(batch_id, updates.fillna({"n_backfilled": 0}))

    return _consume_ticks(records, job, update_snapshot)


def start_bar_mean(lines: Stream, job: StreamJob) -> StreamingQuery:
    """Store and print the running mean of close prices for each bar in a stream of CSV lines."""
    counter = LineCounter(job)
    quarantine = job.table("quarantine")
    totals = job.tally("totals")
    series = get_series_table(job)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous = totals.before(batch_id, n=0, total=0.0)
        decoded = decode_bars(counter.numbered(batch_df, batch_id))
        with screened(decoded, ["line_id", "close"], RAW_LINE_COLUMNS) as (
            bars,
            malformed,
        ):
            quarantine.append_if_any(batch_id, malformed)
            bar_count, close_sum = bars.selectExpr(
                "count(*)", "nvl(sum(close), 0)"
            ).first()
            totals.record(
                batch_id,
                n=previous["n"] + bar_count,
                total=previous["total"] + close_sum,
            )
            means = compute_global_running_mean(bars, previous["n"], previous["total"])
            appended = series.append(batch_id, means)
        print_lines(format_tuple_lines(appended.orderBy("line_id")), job.echo)

    return job.start(lines, process_batch)


def _make_series_handler(
    job: StreamJob, log_folder: Folder, order_by: Sequence[str], width: int
) -> BatchHandler:
    """Return a handler that appends a batch of ticks to the series.

    The state, log and console output are all derived from the persisted rows.
    """
    validate_width(width)
    series = get_series_table(job)
    state = get_state_table(job)
    text_log = job.text_log(log_folder)

    def update_series(ticks: DataFrame, batch_id: int) -> None:
        series_df = compute_running_series(
            ticks, order_by, width, state.read(before=batch_id)
        )
        appended = series.append(
            batch_id, with_processing_time(series_df.drop("price"))
        )
        run_concurrently(
            job.spark,
            lambda: state.upsert(batch_id, get_final_state(appended)),
            lambda: text_log.append(batch_id, format_log_lines(appended)),
            lambda: print_lines(format_log_lines(appended), job.echo),
        )

    return update_series


def _consume_ticks(
    records: Stream, job: StreamJob, handler: BatchHandler
) -> StreamingQuery:
    """Deduplicate each batch, pass valid ticks to ``handler`` and quarantine malformed records."""
    deduplicator = RecordDeduplicator(job)
    quarantine = job.table("quarantine")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Deduplication requires a shuffle, so keep the raw bytes only for malformed records.
        valid_columns = [*RECORD_ORDER, *SERIES_INPUT_COLUMNS]
        quarantine_columns = [*RECORD_ORDER, "record_value"]
        raw_value_expr = "IF(reason IS NULL, NULL, record_value) AS record_value"
        decoded = decode_records(batch_df).selectExpr(
            *valid_columns, "reason", raw_value_expr
        )
        new_records = deduplicator.dropped_from(decoded, batch_id)
        with screened(new_records, valid_columns, quarantine_columns) as (
            ticks,
            malformed,
        ):
            consumed = ticks.select(*RECORD_ORDER).unionByName(
                malformed.select(*RECORD_ORDER)
            )
            run_concurrently(
                job.spark,
                lambda: handler(ticks, batch_id),
                lambda: quarantine.append_if_any(batch_id, malformed),
                lambda: deduplicator.remember(consumed, batch_id),
            )

    return job.start(records.transform(with_stamps), process_batch)
