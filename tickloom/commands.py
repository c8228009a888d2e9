"""CLI command handlers. Each handler's docstring is used as its help text."""

import inspect
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tickloom.jobs import loading, reports, words
from tickloom.jobs.series import SeriesStateTable, run_series
from tickloom.queries.catalog import get_all_queries
from tickloom.sinks.console import EchoMode, print_table
from tickloom.sinks.files import write_table
from tickloom.sources.arriving import (
    ChunkedFileStream,
    Stream,
    create_file_stream_reader,
    stream_file_paths,
)
from tickloom.sources.tables import SCHEMAS
from tickloom.sources.text_files import (
    number_lines,
    read_lines,
    read_result_logs,
    stream_lines,
)
from tickloom.sources.topics import FolderTopic, KafkaTopic, Topic
from tickloom.storage import Folder
from tickloom.streaming import aggregates, tick_state
from tickloom.streaming.ingest import start_dump, start_ingest
from tickloom.streaming.job import StreamJob
from tickloom.streaming.live import LiveSeries
from tickloom.streaming.metrics import print_progress
from tickloom.streaming.series import (
    start_backfilled_snapshot,
    start_bar_mean,
    get_state_table,
)

# These jobs use Spark's state store, so they require a native streaming DataFrame.
TICK_AGGREGATES = {
    "latest": aggregates.start_latest,
    "sliding-means": aggregates.start_sliding_means,
    "first-arrivals": aggregates.start_replay_filter,
}

TICK_STREAMS = {
    **TICK_AGGREGATES,
    "closed-minutes": tick_state.start_closed_minutes,
    "spikes": tick_state.start_spike_alerts,
    "expiring-means": tick_state.start_expiring_means,
    "book": tick_state.start_book,
    "sessions": tick_state.start_sessions,
}

LIVE_TABLES = {
    "latest": lambda job: aggregates.get_latest_table(job).read(),
    "sliding-means": lambda job: aggregates.get_window_table(job).read(),
    "closed-minutes": lambda job: tick_state.get_minute_table(job).read(),
    "first-arrivals": lambda job: aggregates.get_deduplicated_table(job).read(),
    "spikes": lambda job: tick_state.get_alert_table(job).read(),
    "expiring-means": lambda job: tick_state.get_run_table(job).read(),
    "book": tick_state.standing_levels,
    "sessions": lambda job: tick_state.get_session_table(job).read(),
    "word-totals": lambda job: aggregates.get_word_table(job).read(),
    "series": lambda job: get_state_table(job).read(),
    "backfill": lambda job: get_state_table(job).read(),
}


def ingest(spark: SparkSession, options: Namespace) -> None:
    """Flatten the raw feed into tick lines for a topic or files, or print it unchanged."""
    if options.target == "topic":
        destination = _resolve_topic(spark, options)
    else:
        destination = _resolve_output_folder(spark, options)
    messages = _read_line_stream(spark, options)
    job = _build_stream_job(spark, options)
    stream = start_ingest(
        messages, job, options.target, destination, options.products, options.cap
    )
    _monitor_stream(stream, options)


def series(spark: SparkSession, options: Namespace) -> None:
    """Compute each category's running mean and moving average from the topic or from files."""
    source = (
        _resolve_topic(spark, options) if options.kind == "kafka" else options.input
    )
    job = _build_stream_job(spark, options)
    results = Folder(spark, options.results)
    stream = run_series(
        options.kind, source, job, results, options.width, options.files_per_batch
    )
    if stream:
        _monitor_stream(stream, options)


def live(spark: SparkSession, options: Namespace) -> None:
    """Run the ingest and series jobs concurrently, connected through the topic."""
    with LiveSeries(
        _read_line_stream(spark, options),
        _resolve_topic(spark, options),
        Folder(spark, options.work),
        Folder(spark, options.results),
        width=options.width,
        products=options.products,
        cap=options.cap,
        poll_seconds=options.poll,
        echo=_resolve_echo(spark, options),
    ) as pipeline:
        if options.once:
            pipeline.catch_up()
        else:
            pipeline.await_termination()


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill each category's state from tick files, then keep it updated from the topic."""
    job = _build_stream_job(spark, options)
    history = read_lines(spark, options.input)
    records = _resolve_topic(spark, options).stream(job.folder)
    _monitor_stream(
        start_backfilled_snapshot(records, job, history, options.width), options
    )


def dump(spark: SparkSession, options: Namespace) -> None:
    """Tail the topic and dump or print its raw records."""
    job = _build_stream_job(spark, options)
    records = _resolve_topic(spark, options).stream(job.folder)
    _monitor_stream(
        start_dump(records, job, _resolve_output_folder(spark, options)), options
    )


def load(spark: SparkSession, options: Namespace) -> None:
    """Decode tick files into a typed table, partitioned by day."""
    lines = number_lines(read_lines(spark, options.input), per_file=True)
    quarantine = Folder(spark, options.quarantine)
    loading.load_ticks(
        lines, _resolve_output_folder(spark, options), quarantine, options.strict
    )


def merge(spark: SparkSession, options: Namespace) -> None:
    """Merge a numbered batch of ticks into each category's persisted state."""
    state = SeriesStateTable(Folder(spark, options.state), options.width)
    if options.saved:
        state.start_from(
            spark.read.schema(SCHEMAS["saved_state"]).parquet(options.saved)
        )
    state.merge(
        options.load, spark.read.schema(SCHEMAS["ticks"]).parquet(options.input)
    )
    print_table(state.read())


def report(spark: SparkSession, options: Namespace) -> None:
    """Read the result logs, print timings for each run mode, and chart each category."""
    lines = read_result_logs(Folder(spark, options.results), options.modes)
    reports.report_and_chart(
        lines, _resolve_output_folder(spark, options), options.records
    )


def watch(spark: SparkSession, options: Namespace) -> None:
    """Maintain a live table from a stream of decoded ticks."""
    start_query = TICK_STREAMS[options.job]
    job = _build_stream_job(spark, options)
    if options.files_per_batch and options.job == "first-arrivals":
        raise ValueError(
            "first-arrivals takes all pending files at once, to keep the least seq"
        )
    if options.files_per_batch and options.job not in TICK_AGGREGATES:
        reader = spark.read.schema(SCHEMAS["ticks"])
        paths = stream_file_paths(spark, options.input)
        ticks = ChunkedFileStream(
            paths, lambda chunk: reader.parquet(*chunk), options.files_per_batch
        )
        _monitor_stream(start_query(ticks, job), options)
    else:
        ticks = (
            _unordered_file_reader(spark, options)
            .schema(SCHEMAS["ticks"])
            .parquet(options.input)
        )
        print_progress(start_query(ticks, job))


def bar_mean(spark: SparkSession, options: Namespace) -> None:
    """Print the running mean of the close price from minute-bar files."""
    _monitor_stream(
        start_bar_mean(
            _read_line_stream(spark, options), _build_stream_job(spark, options)
        ),
        options,
    )


def word_count(spark: SparkSession, options: Namespace) -> None:
    """Count the words in text files."""
    words.count_words(
        words.read_input_lines(spark, options.input),
        _resolve_output_folder(spark, options),
    )


def word_totals(spark: SparkSession, options: Namespace) -> None:
    """Maintain running word counts as text files arrive."""
    lines = _unordered_file_reader(spark, options).text(options.input).toDF("line")
    print_progress(
        aggregates.start_word_totals(lines, _build_stream_job(spark, options))
    )


def show(spark: SparkSession, options: Namespace) -> None:
    """Print or export the current snapshot of a streaming job's table."""
    df = LIVE_TABLES[options.job](StreamJob(Folder(spark, options.work)))
    if df is None:
        raise FileNotFoundError(
            f"no {options.job} job has stored anything in {options.work}"
        )
    _write_or_print(df, _resolve_output_folder(spark, options))


def record(spark: SparkSession, options: Namespace) -> None:
    """Convert text files into a capture table for use by the named queries."""
    loading.record_table(options.table, Folder(spark, options.input), options.data)


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query over a recorded capture."""
    df = get_all_queries()[options.name](spark, options.data, **options.params)
    _write_or_print(df, _resolve_output_folder(spark, options))


def queries() -> None:
    """List the named queries."""
    for name, query_fn in get_all_queries().items():
        print(f"{name:28} {inspect.getdoc(query_fn).splitlines()[0]}")


def _write_or_print(df: DataFrame, output: Folder | None) -> None:
    if output:
        write_table(df, output)
    else:
        print_table(df)


def _read_line_stream(spark: SparkSession, options: Namespace) -> Stream:
    return stream_lines(spark, options.input, options.files_per_batch)


def _unordered_file_reader(spark: SparkSession, options: Namespace) -> DataStreamReader:
    reader_options = (
        {"maxFilesPerTrigger": options.files_per_batch}
        if options.files_per_batch
        else {}
    )
    return create_file_stream_reader(spark).options(**reader_options)


def _monitor_stream(stream: StreamingQuery, options: Namespace) -> None:
    """Print query progress. For chunked streams, Spark's metrics count files instead of rows."""
    is_chunked = options.files_per_batch or options.batches_per_read
    print_progress(stream, "files" if is_chunked else "rows")


def _build_stream_job(spark: SparkSession, options: Namespace) -> StreamJob:
    poll_seconds = None if options.once else options.poll
    return StreamJob(
        Folder(spark, options.work), poll_seconds, _resolve_echo(spark, options)
    )


def _resolve_echo(spark: SparkSession, options: Namespace) -> EchoMode:
    """Choose where rows print if echo is on: the terminal in local mode, executors on a cluster."""
    is_local = spark.sparkContext.master.partition("[")[0] == "local"
    return "terminal" if options.echo and is_local else options.echo


def _resolve_output_folder(spark: SparkSession, options: Namespace) -> Folder | None:
    return Folder(spark, options.output) if options.output else None


def _resolve_topic(spark: SparkSession, options: Namespace) -> Topic:
    if options.kafka and options.batches_per_read:
        raise ValueError(
            "on Kafka, bound a batch with maxOffsetsPerTrigger in --kafka-options"
        )
    if options.kafka:
        return KafkaTopic(
            options.kafka,
            options.topic,
            options.partitions,
            options.start,
            options.kafka_options,
        )
    if options.topic_folder:
        folder = Folder(spark, options.topic_folder)
        return FolderTopic(
            folder, options.start, options.kafka_options, options.batches_per_read
        )
    raise ValueError("say where the topic is, with --kafka or --topic-folder")
