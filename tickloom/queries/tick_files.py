"""Queries over raw tick files: batch and streaming series, validation and typed table loading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.jobs.loading import load_ticks
from tickloom.jobs.run_modes import compare_run_modes
from tickloom.jobs.series import log_snapshot
from tickloom.operators.series import SERIES_COLUMNS
from tickloom.operators.tick_lines import count_lines_by_status
from tickloom.queries.shared_sql import (
    LINE_TICKS,
    logged_series_sql,
    parse_number_sql,
    parse_timestamp_sql,
)
from tickloom.sources.tables import read_for_parsing
from tickloom.storage import create_scratch_folder
from tickloom.streaming.job import StreamJob
from tickloom.streaming.metrics import collect_run_metrics
from tickloom.streaming.replay import TableReplay
from tickloom.streaming.series import get_series_table, start_file_series


def tick_file_snapshot(
    spark: SparkSession, data_dir: str, echo: bool = True
) -> DataFrame:
    """Log each category's final count, mean, trailing prices and moving average.

    A valid line has at least six fields, including a product, a side and a price. Invalid lines are
    quarantined. ``tick_time`` is the raw timestamp string from the last line to arrive, not the
    maximum timestamp.
    """
    lines = _read_tick_lines(spark, data_dir)
    output_dir = create_scratch_folder(spark, "snapshot")
    snapshot = log_snapshot(
        lines, output_dir / "results", output_dir / "quarantine", echo=echo
    )
    return snapshot.select("category", "tick_time", *SERIES_COLUMNS)


TICK_FILE_SNAPSHOT_SQL = f"""
SELECT category, tick_time, idx, mean_price, components, moving_average
FROM {logged_series_sql(LINE_TICKS, "line_id")}
QUALIFY idx = max(idx) OVER (PARTITION BY category)"""


def tick_file_series_stream(
    spark: SparkSession, data_dir: str, echo: bool = True
) -> DataFrame:
    """Stream the tick files and emit the series, one row per valid line.

    Rows are also logged with a processing timestamp, and printed if ``echo`` is set. Each
    category's last row matches its row in ``tick_file_snapshot``.
    """
    job = TableReplay(spark, data_dir, "tick_lines").through(_start_series, echo=echo)
    return (
        get_series_table(job)
        .read()
        .select("line_id", "category", "tick_time", *SERIES_COLUMNS)
    )


TICK_FILE_SERIES_STREAM_SQL = f"""
SELECT line_id, category, tick_time, idx, mean_price, components, moving_average
FROM {logged_series_sql(LINE_TICKS, "line_id")}"""


def stream_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the tick files and report row count, duration and throughput per micro-batch.

    Runs the ``tick_file_series_stream`` job over several micro-batches. Each row also includes the
    run totals, for sizing a cluster against the feed's input rate.
    """
    replay = TableReplay(spark, data_dir, "tick_lines", least_batches=3)
    job = StreamJob(create_scratch_folder(spark, "stream"), echo=False)
    return collect_run_metrics(spark, lambda: replay.runs(_start_series, job))


def run_mode_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the tick files in batch, file streaming and Kafka modes and compare the logs.

    Returns one row per run mode and category, with the final series values, the logged line count
    and the mode's processing time per record. The Kafka consumer applies stricter validation, so
    its counts can be lower.
    """
    return compare_run_modes(data_dir, create_scratch_folder(spark, "modes"))


# Reference SQL for run_mode_benchmark, excluding the timing columns.
RUN_MODE_RESULTS_SQL = f"""
WITH lenient AS {logged_series_sql(LINE_TICKS, "line_id")},
six_sound_fields AS (
    SELECT * FROM {LINE_TICKS} JOIN tick_lines USING (line_id)
    WHERE len(string_split(line, ',')) = 6 AND {parse_number_sql("split_part(line, ',', 5)")} IS NOT NULL)
SELECT run_mode, category, idx, mean_price, moving_average,
       if(run_mode = 'batch', 1, idx) AS n_logged
FROM (SELECT *, unnest(['batch', 'file']) AS run_mode FROM lenient
      UNION ALL BY NAME
      SELECT *, 'kafka' AS run_mode FROM {logged_series_sql("six_sound_fields", "line_id")})
QUALIFY idx = max(idx) OVER (PARTITION BY run_mode, category)"""


def tick_file_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's lines by validation status.

    Returns one row per file and ``status``, so corrupt files can be detected before any series is
    computed from them.
    """
    return count_lines_by_status(_read_tick_lines(spark, data_dir))


TICK_FILE_LINE_COUNTS_SQL = f"""
SELECT file_name,
       CASE WHEN line = '' THEN 'blank'
            WHEN len(f) < 6 THEN 'too_few_fields'
            WHEN f[2] = '' OR f[3] = '' THEN 'no_category'
            WHEN {parse_number_sql("f[4]")} IS NULL THEN 'bad_price'
            ELSE 'ok' END AS status,
       count(*) AS n_lines
FROM (SELECT *, string_split(line, ',') AS f FROM tick_lines)
GROUP BY 1, 2"""


def tick_file_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the tick files into a typed table partitioned by date.

    Only lines with exactly six valid fields are loaded. Returns the table as written.
    """
    output_dir = create_scratch_folder(spark, "load")
    ticks = load_ticks(
        _read_tick_lines(spark, data_dir),
        output_dir / "ticks",
        output_dir / "quarantine",
    )
    return ticks.drop("file_name")


TICK_FILE_TO_TABLE_SQL = f"""
SELECT line_id, f[1] AS msg_type, f[2] AS product_id, f[3] AS side, {parse_number_sql("f[4]")} AS price,
       {parse_number_sql("f[5]")} AS level_size, {parse_timestamp_sql("f[6]")} AS ts, ts::DATE AS tick_date
FROM (SELECT *, string_split(line, ',') AS f FROM tick_lines)
WHERE len(f) = 6 AND product_id != '' AND side != ''
  AND price IS NOT NULL AND level_size IS NOT NULL AND ts IS NOT NULL"""


def _read_tick_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "tick_lines")


def _start_series(lines: DataFrame, job: StreamJob) -> StreamingQuery:
    return start_file_series(lines, job, job.folder / "results")
