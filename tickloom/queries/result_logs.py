"""Performance, chart and data quality queries over the result logs of previous series runs."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs import reports
from tickloom.operators import result_log
from tickloom.operators.result_log import STREAMING_MODES, decode_log
from tickloom.operators.screening import filter_valid_rows
from tickloom.queries.shared_sql import parse_number_sql, parse_timestamp_sql
from tickloom.sources.tables import read_for_parsing
from tickloom.storage import create_scratch_folder

LOG_LINES = rf"""(
    SELECT *, coalesce(mean_price IS NOT NULL AND time_stamp IS NOT NULL AND average IS NOT NULL
                       AND clock IS NOT NULL AND list_count(components) = len(components), false)
              AS good
    FROM (SELECT line_id, run_mode, bucket_dir, file_name, f.category AS category,
                 {parse_number_sql("f.mean")} AS mean_price, {parse_timestamp_sql("f.time")} AS time_stamp,
                 TRY_CAST(f.idx AS BIGINT) AS idx, {parse_number_sql("f.average")} AS average,
                 {parse_number_sql("f.clock")} AS clock,
                 list_transform(string_split(f.prices, ','), lambda c: {parse_number_sql("c")}) AS components
          FROM (SELECT *, regexp_extract(
                    line, '^\(([^,()]+),([^,]*),([^,]*),(\d{{1,18}}),\((.*)\),([^,]*),([^,]*)\)$',
                    ['category', 'mean', 'time', 'idx', 'prices', 'average', 'clock']) AS f
                FROM result_lines
                WHERE file_name[1] NOT IN ('.', '_'))))"""

STREAMED_LINES = (
    f"(SELECT * FROM {LOG_LINES} WHERE good AND run_mode IN ('file', 'kafka'))"
)


def result_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report elapsed time and processing time per record for the file and Kafka runs.

    Returns one row per run mode. Elapsed time is the range of the processing timestamps in that
    mode's finished log files.
    """
    with _open_streamed_log(spark, data_dir, reports.SUMMARY_FIELDS) as log_df:
        return reports.report_runs(log_df)


RESULT_LOG_REPORT_SQL = f"""
SELECT run_mode, count(*) AS n_records, count(DISTINCT category) AS n_categories,
       max(clock) - min(clock) AS elapsed_seconds,
       elapsed_seconds * 1000 / n_records AS ms_per_record
FROM {STREAMED_LINES}
GROUP BY 1"""


def result_log_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the logs as chart series partitioned by category and run mode.

    Returns the valid rows as written. A moving average of -1 becomes null, leaving a gap in the
    chart.
    """
    with _open_streamed_log(spark, data_dir) as log_df:
        return reports.split_chart_series(
            log_df, create_scratch_folder(spark, "series")
        )


RESULT_LOG_CHART_SERIES_SQL = f"""
SELECT line_id, run_mode, category, time_stamp, idx, mean_price,
       nullif(average, -1) AS moving_average
FROM {STREAMED_LINES}"""


def result_log_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render an SVG chart of the running mean and moving average per category and run mode.

    Returns one row per chart, with its data points and the contents of the SVG file.
    """
    with _open_streamed_log(spark, data_dir) as log_df:
        return reports.draw_charts(log_df, create_scratch_folder(spark, "charts"))


def result_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect malformed, missing, duplicate and inconsistent lines in the logs of all runs.

    Returns one row per line that fails a check. ``idx`` is checked against the category's previous
    valid line in the same file, and the moving average against the line's own trailing prices.
    """
    return result_log.find_log_errors(decode_log(_read_finished_logs(spark, data_dir)))


RESULT_LOG_AUDIT_SQL = f"""
SELECT line_id, run_mode,
       CASE WHEN NOT good THEN 'malformed'
            WHEN idx <= lag(idx) OVER w THEN 'idx_repeat'
            WHEN idx > lag(idx) OVER w + 1 THEN 'idx_gap'
            WHEN abs(average - expected) > 0.0001 * abs(expected) THEN 'bad_average' END AS fault
FROM (SELECT *, if(list_contains(components, -1), -1, list_avg(components)) AS expected
      FROM {LOG_LINES})
WINDOW w AS (PARTITION BY good, run_mode, bucket_dir, file_name, category ORDER BY line_id)
QUALIFY fault IS NOT NULL"""


def result_mode_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the series logged by the file and Kafka runs and find where they diverge.

    Returns one row per category. Use ``first_differing_idx`` to start tracing a missing tick.
    """
    return result_log.compare_modes(
        filter_valid_rows(
            decode_log(_read_finished_logs(spark, data_dir, STREAMING_MODES))
        )
    )


RESULT_MODE_COMPARE_SQL = f"""
SELECT category, count(*) FILTER (len(modes) = 2) AS n_both,
       count(*) FILTER (modes = ['file']) AS n_file_only,
       count(*) FILTER (modes = ['kafka']) AS n_topic_only,
       min(idx) FILTER (len(modes) = 1) AS first_differing_idx
FROM (SELECT category, idx, list(DISTINCT run_mode) AS modes
      FROM {STREAMED_LINES}
      GROUP BY category, idx, time_stamp, mean_price)
GROUP BY 1"""


def result_log_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute throughput for each run mode.

    Records are grouped by processing time to expose stalls and slow startups.
    """
    return result_log.compute_throughput(
        filter_valid_rows(decode_log(_read_finished_logs(spark, data_dir)))
    )


RESULT_LOG_THROUGHPUT_SQL = f"""
SELECT *, (sum(n_records) OVER (PARTITION BY run_mode ORDER BY clock_minute))::BIGINT
          AS records_so_far
FROM (SELECT run_mode, floor(clock / 60)::BIGINT AS clock_minute, count(*) AS n_records
      FROM {LOG_LINES}
      WHERE good
      GROUP BY 1, 2)"""


def _open_streamed_log(
    spark: SparkSession, data_dir: str, fields: Sequence[str] = reports.ALL_FIELDS
) -> AbstractContextManager[DataFrame]:
    lines = _read_finished_logs(spark, data_dir, STREAMING_MODES)
    return reports.good_lines(lines, create_scratch_folder(spark, "quarantine"), fields)


def _read_finished_logs(
    spark: SparkSession, data_dir: str, modes: Sequence[str] | None = None
) -> DataFrame:
    return result_log.filter_finished_logs(
        read_for_parsing(spark, data_dir, "result_lines"), modes
    )
