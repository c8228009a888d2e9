"""Tables maintained by Spark's streaming aggregations.

Partial aggregation runs first, so a hot key reaches the state store as one row per task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators.increments import TICK_VALUE_COLUMNS
from tickloom.operators.ticks import filter_valid_ticks, filter_timestamped_ticks
from tickloom.operators.words import word_counts
from tickloom.sinks.batch_tables import AppendTable, BatchFolders, UpsertTable
from tickloom.streaming.job import StreamJob


def get_latest_table(job: StreamJob) -> UpsertTable:
    return job.upsert_table("latest", ["category"])


def start_latest(ticks: DataFrame, job: StreamJob) -> StreamingQuery:
    """Upsert each category's count, mean price and last-arrived tick into the ``latest`` table."""
    latest = (
        filter_valid_ticks(ticks)
        .groupBy("category")
        .agg(
            F.expr("count(*) AS n_ticks"),
            F.expr("avg(price) AS mean_price"),
            F.expr("max(seq) AS last_seq"),
            F.expr("max_by(price, seq) AS last_price"),
            F.expr("max_by(ts, seq) AS last_ts"),
        )
    )
    return _start_upsert_stream(latest, job, get_latest_table(job))


def get_word_table(job: StreamJob) -> UpsertTable:
    return job.upsert_table("words", ["word"])


def start_word_totals(lines: DataFrame, job: StreamJob) -> StreamingQuery:
    """Upsert running word counts into the ``words`` table."""
    return _start_upsert_stream(word_counts(lines), job, get_word_table(job))


def get_window_table(job: StreamJob) -> UpsertTable:
    return job.upsert_table("windows", ["category", "window_start"])


def start_sliding_means(
    ticks: DataFrame, job: StreamJob, minutes: int = 5
) -> StreamingQuery:
    """Upsert aggregates over ``minutes``-long windows, sliding by one minute, into ``windows``.

    There is no watermark, so a tick updates its windows no matter how late it arrives.
    """
    window_start = F.window("ts", f"{minutes} minutes", "1 minute")["start"]
    windows = (
        filter_timestamped_ticks(ticks)
        .groupBy("category", window_start.alias("window_start"))
        .agg(
            F.expr("count(*) AS n_ticks"),
            F.expr("avg(price) AS mean_price"),
            F.expr("min(price) AS low_price"),
            F.expr("max(price) AS high_price"),
        )
    )
    return _start_upsert_stream(windows, job, get_window_table(job))


def get_deduplicated_table(job: StreamJob) -> AppendTable:
    return job.table("kept")


def start_replay_filter(ticks: DataFrame, job: StreamJob) -> StreamingQuery:
    """Deduplicate ticks, appending the first occurrence of each to the ``kept`` table.

    State is unbounded: it holds every distinct tick with the timestamp of the micro-batch that
    first contained it. A batch looks up only its own keys, so its cost does not grow with the
    history.
    """
    deduplicated = (
        ticks.withColumn("batch_time", F.current_timestamp())
        .groupBy(*TICK_VALUE_COLUMNS)
        .agg(
            F.expr("min(seq) AS seq"),
            F.expr("min(batch_time) = max(batch_time) AS is_new"),
        )
        .filter("is_new")
        .select("seq", *TICK_VALUE_COLUMNS)
    )
    table = get_deduplicated_table(job)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _commit_state_if_written(batch_df, batch_id, table)
        table.append(batch_id, batch_df)

    return job.start(deduplicated, process_batch, "update")


def _start_upsert_stream(
    aggregated: DataFrame, job: StreamJob, table: UpsertTable
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _commit_state_if_written(batch_df, batch_id, table.changes)
        table.upsert(batch_id, batch_df)

    return job.start(aggregated, process_batch, "update")


def _commit_state_if_written(
    batch_df: DataFrame, batch_id: int, output: BatchFolders
) -> None:
    """Run an already written batch into the noop sink, since Spark commits state only if it runs."""
    if output.of(batch_id).exists():
        batch_df.write.format("noop").mode("append").save()
