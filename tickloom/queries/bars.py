"""Minute-bar queries: mean close prices, gap detection and next-close forecasting."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.bar_files import find_bar_gaps, compute_series_per_file
from tickloom.operators.models import forecast_next_close
from tickloom.queries.shared_sql import (
    chart_series_sql,
    parse_number_sql,
    parse_timestamp_sql,
)
from tickloom.sources.tables import read_for_parsing
from tickloom.streaming.replay import TableReplay
from tickloom.streaming.series import get_series_table, start_bar_mean

CLOSES = f"""(
    SELECT *, {parse_number_sql("split_part(line, ',', 2)")} AS price
    FROM bar_lines
    WHERE price IS NOT NULL)"""


def bar_running_mean_stream(
    spark: SparkSession, data_dir: str, echo: bool = True
) -> DataFrame:
    """Stream the bar files and emit a single running mean of the close across all files.

    Returns one row per line whose second field is numeric. Headers and other lines are quarantined.
    If ``echo`` is set, every row is also printed.
    """
    job = TableReplay(spark, data_dir, "bar_lines").through(start_bar_mean, echo=echo)
    return get_series_table(job).read()


BAR_RUNNING_MEAN_STREAM_SQL = f"""
SELECT line_id, count(*) OVER w AS n, avg(price) OVER w AS mean_value
FROM {CLOSES}
WINDOW w AS (ORDER BY line_id)"""


def bar_series_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running mean and moving average of the close, one series per instrument.

    Each file holds one instrument. The moving average covers ten bars and starts at the eleventh.
    """
    return compute_series_per_file(read_for_parsing(spark, data_dir, "bar_lines"))


BAR_SERIES_BY_FILE_SQL = f"""
SELECT line_id, file_name, idx, mean_price AS mean_close, moving_average
FROM {chart_series_sql(CLOSES, "line_id", "file_name")}"""


def bar_file_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minutes within a trading day for which a file has no valid bar.

    Returns one row per gap. A row-based moving average silently spans these gaps.
    """
    return find_bar_gaps(read_for_parsing(spark, data_dir, "bar_lines"))


BAR_FILE_GAPS_SQL = f"""
SELECT file_name, bar_minute + INTERVAL 1 MINUTE AS first_missing,
       date_diff('minute', bar_minute, lead(bar_minute) OVER w) - 1 AS n_missing
FROM (SELECT file_name, date_trunc('minute', {parse_timestamp_sql("split_part(line, ',', 1)")}) AS bar_minute
      FROM {CLOSES})
WINDOW w AS (PARTITION BY file_name, bar_minute::DATE ORDER BY bar_minute)
QUALIFY n_missing > 0"""


def bar_indicator_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on bar indicators and forecast the next close for the held-out bars.

    A single linear model of the relative change is fitted on the first 80% of every file. Returns
    the remaining bars, each with its ``next_close`` and ``predicted_close``.
    """
    return forecast_next_close(read_for_parsing(spark, data_dir, "bar_lines"))
