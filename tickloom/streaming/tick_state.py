"""Tick streams with table-backed state: minute windows, spikes, TTL means, order book, sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators import increments
from tickloom.operators.book import LEVEL_KEYS
from tickloom.operators.screening import screened
from tickloom.operators.series import DEFAULT_WIDTH
from tickloom.operators.ticks import filter_book_ticks
from tickloom.plans.grouping import get_top_n_per_key
from tickloom.plans.reuse import run_concurrently, stored
from tickloom.sinks.batch_tables import BATCH_COLUMN, AppendTable, UpsertTable
from tickloom.sources.arriving import Stream
from tickloom.streaming.job import StreamJob

# Projections in foreachBatch are not pushed down to the source, so prune columns on the stream.
PRICED_TICK_COLUMNS = ["seq", "product_id", "side", "price", "ts"]
SIZED_TICK_COLUMNS = ["seq", *increments.TICK_VALUE_COLUMNS]


def get_minute_table(job: StreamJob) -> AppendTable:
    return job.table("minutes")


def start_closed_minutes(
    ticks: Stream, job: StreamJob, wait: int = 10
) -> StreamingQuery:
    """Append closed one-minute windows to the ``minutes`` table and evict them from state.

    A window closes once a tick is ``wait`` minutes past it. Late ticks go to the job's
    ``quarantine`` table. Lateness is evaluated per tick, because a Spark watermark advances only
    between micro-batches and would make the result depend on batch size.
    """
    closed_table = get_minute_table(job)
    open_table = job.table("open_minutes")
    quarantine = job.table("quarantine")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_state = (
            open_table.read_numbered([batch_id - 1]).drop(BATCH_COLUMN)
            if batch_id
            else None
        )
        flagged = increments.flag_late_ticks(batch_df, previous_state, wait)
        with screened(flagged, ["category", "price", "ts"], PRICED_TICK_COLUMNS) as (
            on_time,
            late,
        ):
            quarantine.append_if_any(batch_id, late)
            windows = stored(
                increments.update_minute_aggregates(on_time, previous_state)
            )
        closed_windows, open_windows = increments.split_closed_minutes(windows, wait)
        run_concurrently(
            job.spark,
            lambda: closed_table.append(batch_id, closed_windows),
            lambda: open_table.append(batch_id, open_windows),
        )
        open_table.discard_before(batch_id - 1)

    return job.start(ticks.select(*PRICED_TICK_COLUMNS), process_batch)


def get_alert_table(job: StreamJob) -> AppendTable:
    return job.table("alerts")


def start_spike_alerts(
    ticks: Stream, job: StreamJob, width: int = DEFAULT_WIDTH, limit: float = 0.05
) -> StreamingQuery:
    """Append ticks that deviate from the prior moving average by over ``limit`` to ``alerts``."""
    alerts = get_alert_table(job)
    state = job.upsert_table("recent_prices", ["category"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spikes, recent_prices = increments.detect_price_spikes(
            batch_df, state.read(before=batch_id), width, limit
        )
        run_concurrently(
            job.spark,
            lambda: alerts.append(batch_id, spikes),
            lambda: state.upsert(batch_id, recent_prices),
        )

    return job.start(ticks.select(*PRICED_TICK_COLUMNS), process_batch)


def get_run_table(job: StreamJob) -> AppendTable:
    return job.table("runs")


def start_expiring_means(
    ticks: Stream, job: StreamJob, minutes: int = 30
) -> StreamingQuery:
    """Append running means to the ``runs`` table, resetting after ``minutes`` of inactivity."""
    runs = get_run_table(job)
    state = job.upsert_table("open_runs", ["category"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        means = increments.compute_means_with_ttl(
            batch_df, state.read(before=batch_id), minutes
        )
        appended = runs.append(batch_id, means)
        state.upsert(
            batch_id,
            get_top_n_per_key(appended, ["category"], [F.desc("seq")], 1, "age").drop(
                "age"
            ),
        )

    return job.start(ticks.select(*PRICED_TICK_COLUMNS), process_batch)


def start_book(ticks: Stream, job: StreamJob) -> StreamingQuery:
    """Upsert each batch's latest tick per level into the order book; see ``standing_levels``."""
    table = _get_level_table(job)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest = get_top_n_per_key(
            filter_book_ticks(batch_df),
            LEVEL_KEYS,
            [F.desc("ts"), F.desc("seq")],
            1,
            "age",
        )
        levels = latest.selectExpr(
            *LEVEL_KEYS, "level_size", "ts AS last_ts", "seq AS last_seq"
        )
        table.upsert(batch_id, levels)

    return job.start(ticks.select(*SIZED_TICK_COLUMNS), process_batch)


def standing_levels(job: StreamJob) -> DataFrame | None:
    """Return the active levels maintained by ``start_book``, or None before its first batch."""
    levels = _get_level_table(job).read()
    return None if levels is None else levels.filter("level_size > 0")


def _get_level_table(job: StreamJob) -> UpsertTable:
    """Return the order book table, which keeps the latest tick for each price level.

    Removed levels remain as zero-size tombstones so that late ticks cannot restore them.
    """
    return job.upsert_table("levels", LEVEL_KEYS, newest=["last_ts", "last_seq"])


def get_session_table(job: StreamJob) -> UpsertTable:
    return job.upsert_table("sessions", ["category", "first_ts"])


def start_sessions(ticks: Stream, job: StreamJob, minutes: int = 1) -> StreamingQuery:
    """Sessionize ticks by category into the ``sessions`` table, splitting on gaps over ``minutes``.

    Spark's session windows require a watermark and drop late data. Here, arbitrarily late ticks can
    extend or merge stored sessions. Sessions that ended over ``minutes`` before the batch's
    earliest tick are not read.
    """
    table = get_session_table(job)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        cutoff_ts = batch_df.selectExpr(
            f"min(ts) - INTERVAL {minutes} MINUTES"
        ).scalar()
        existing_sessions = table.read(
            before=batch_id, where=F.col("last_ts") >= cutoff_ts
        )
        partial_sessions = increments.build_partial_sessions(batch_df, minutes)
        table.upsert(
            batch_id,
            *increments.merge_sessions(partial_sessions, existing_sessions, minutes),
        )

    return job.start(ticks.select(*PRICED_TICK_COLUMNS), process_batch)
