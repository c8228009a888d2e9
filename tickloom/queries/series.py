"""Batch queries for per-category series: full history, snapshots, logs, upserts and chart data."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.reports import write_histories
from tickloom.jobs.series import (
    SeriesStateTable,
    log_series,
    compute_series_with_quarantine,
)
from tickloom.operators import charts
from tickloom.operators.result_log import extract_chart_points, decode_log
from tickloom.operators.screening import filter_valid_rows
from tickloom.operators.series import (
    DEFAULT_WIDTH,
    SERIES_COLUMNS,
    compute_series_snapshot,
)
from tickloom.operators.ticks import filter_valid_ticks
from tickloom.queries.shared_sql import (
    VALID_TICKS,
    TIMESTAMPED_TICKS,
    chart_series_sql,
    logged_series_sql,
)
from tickloom.sources.tables import read_table, read_ticks
from tickloom.sources.text_files import read_lines
from tickloom.storage import create_scratch_folder


def category_series(
    spark: SparkSession, data_dir: str, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Compute the category's count, running mean, trailing prices and moving average at each tick.

    Ticks are processed in arrival order. Those missing a product, a side or a finite price are
    quarantined. See ``tickloom.operators.series`` for the moving average's warm-up period.
    """
    quarantine_dir = create_scratch_folder(spark, "quarantine")
    series = compute_series_with_quarantine(
        read_ticks(spark, data_dir), quarantine_dir, width
    )
    return series.select("seq", "category", "ts", *SERIES_COLUMNS)


CATEGORY_SERIES_SQL = f"""
SELECT seq, category, ts, idx, mean_price, components, moving_average
FROM {logged_series_sql(VALID_TICKS, "seq")}"""


def category_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row of each category's series without computing the full series."""
    return compute_series_snapshot(
        filter_valid_ticks(read_ticks(spark, data_dir)), ["seq"], "ts"
    )


CATEGORY_SNAPSHOT_SQL = f"""
SELECT category, ts, idx, mean_price, components, moving_average
FROM {logged_series_sql(VALID_TICKS, "seq")}
QUALIFY idx = max(idx) OVER (PARTITION BY category)"""


def series_log_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the series to a result log and parse it back, mirroring the analysis and report steps.

    Returns the parsed rows to show that serialization is lossless. Ticks with a null timestamp or
    a category containing log delimiters are filtered out before writing.
    """
    log_dir = create_scratch_folder(spark, "log") / "results" / "file"
    log_series(read_ticks(spark, data_dir), log_dir)
    points = extract_chart_points(
        filter_valid_rows(decode_log(read_lines(spark, log_dir.path)))
    )
    return points.select(
        "category", "idx", "time_stamp", "mean_price", "moving_average"
    )


SERIES_LOG_ROUNDTRIP_SQL = rf"""
WITH loggable AS (FROM {TIMESTAMPED_TICKS} WHERE NOT regexp_matches(category, '[,()\r\n]'))
SELECT category, idx, ts AS time_stamp, mean_price, nullif(moving_average, -1) AS moving_average
FROM {logged_series_sql("loggable", "seq")}"""


def snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the ticks into a stored copy of the saved state without reprocessing history.

    Returns the full state table, including updated, inserted and unchanged categories.
    """
    state = SeriesStateTable(create_scratch_folder(spark, "state"))
    state.start_from(read_table(spark, data_dir, "saved_state"))
    state.merge(0, read_ticks(spark, data_dir))
    return state.read().select("category", "last_ts", *SERIES_COLUMNS)


SNAPSHOT_UPSERT_SQL = f"""
SELECT *, CASE WHEN NOT list_contains(components, -1) THEN list_avg(components) END
          AS moving_average
FROM (SELECT category, if(n IS NULL, last_ts, times[-1]) AS last_ts,
             coalesce(saved.idx, 0) + coalesce(n, 0) AS idx,
             (coalesce(saved.idx * mean_price, 0) + coalesce(list_sum(prices), 0))
             / (coalesce(saved.idx, 0) + coalesce(n, 0)) AS mean_price,
             if(saved.idx IS NULL, list_concat(repeat([-1::DOUBLE], 10), prices[2:]),
                list_concat(components, prices))[-10:] AS components
      FROM saved_state AS saved
      FULL JOIN (SELECT category, count(*) AS n, list(price ORDER BY seq) AS prices,
                        list(ts ORDER BY seq) AS times
                 FROM {VALID_TICKS} GROUP BY 1) USING (category))"""


def category_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each category's timestamps, prices, means and moving averages in pages of 1,000 ticks.

    Each page holds parallel arrays, and running means continue across pages. The output is
    partitioned by category, so a chart reads only the partitions it needs.
    """
    return write_histories(
        read_ticks(spark, data_dir), create_scratch_folder(spark, "histories")
    )


CATEGORY_HISTORY_SQL = f"""
SELECT category, (idx - 1) // 1000 AS page, list(ts ORDER BY idx) AS tick_times,
       list(price ORDER BY idx) AS prices, list(mean_price ORDER BY idx) AS mean_prices,
       list(moving_average ORDER BY idx) AS moving_averages
FROM {chart_series_sql(VALID_TICKS)}
GROUP BY 1, 2"""


def category_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each category an ordinal in order of first appearance.

    Appending ticks never changes an existing ordinal, so it can serve as a stable surrogate key.
    """
    return charts.assign_category_ordinals(read_ticks(spark, data_dir))


CATEGORY_ORDINAL_SQL = f"""
SELECT category, row_number() OVER (ORDER BY min(seq)) AS ordinal, min(seq) AS first_seq,
       count(*) AS n_ticks
FROM {VALID_TICKS}
GROUP BY 1"""


def scaled_running_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tick's running mean and a running count scaled by its category's ordinal.

    ``scaled_count`` is the ordinal times the running tick count. The mean is not scaled.
    """
    return charts.compute_ordinal_scaled_means(read_ticks(spark, data_dir))


SCALED_RUNNING_MEAN_SQL = f"""
SELECT seq, category, ordinal, ordinal * idx AS scaled_count, mean_price
FROM {chart_series_sql(VALID_TICKS)} JOIN ({CATEGORY_ORDINAL_SQL}) USING (category)"""


def sampled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample every 50th tick of each series, matching the chart refresh interval."""
    return charts.sample_series(read_ticks(spark, data_dir))


SAMPLED_SERIES_SQL = f"""
SELECT category, idx, seq, ts, mean_price, moving_average
FROM {chart_series_sql(VALID_TICKS)}
WHERE idx % 50 = 0"""


def chosen_category_series(
    spark: SparkSession, data_dir: str, category: str = charts.DEFAULT_CATEGORY
) -> DataFrame:
    """Compute the chart series for a single category.

    Reads only that category's ticks and returns one row per tick. A price of -1 is treated as a
    regular value, not a sentinel.
    """
    return charts.build_category_series(read_ticks(spark, data_dir), category)


CHOSEN_CATEGORY_SERIES_SQL = f"""
SELECT idx, ts, mean_price, moving_average
FROM {chart_series_sql(VALID_TICKS)}
WHERE category = 'ETH-USD-sell'"""


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each series to at most 500 time buckets for charting, preserving extremes.

    Each ``slot`` covers 1/500 of the category's time range and holds the minimum and maximum of
    both the running mean and the moving average.
    """
    return charts.downsample_series(read_ticks(spark, data_dir))


CHART_DOWNSAMPLE_SQL = f"""
SELECT category, (500::HUGEINT * (epoch_us(ts) - low) // (high - low + 1))::INT AS slot,
       count(*) AS n_ticks, min(ts) AS first_ts,
       min(mean_price) AS low_mean, max(mean_price) AS high_mean,
       min(moving_average) AS low_average, max(moving_average) AS high_average
FROM {chart_series_sql(TIMESTAMPED_TICKS)}
JOIN (SELECT category, epoch_us(min(ts)) AS low, epoch_us(max(ts)) AS high
      FROM {TIMESTAMPED_TICKS} GROUP BY 1) USING (category)
GROUP BY 1, 2"""
