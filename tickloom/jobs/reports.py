"""Jobs that build summaries and chart data from result logs and ticks."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tickloom.operators.charts import paginate_history
from tickloom.operators.drawing import render_line_charts
from tickloom.operators.result_log import (
    extract_chart_points,
    decode_log,
    summarize_runs,
)
from tickloom.operators.screening import screened
from tickloom.operators.series import DEFAULT_WIDTH
from tickloom.operators.sketches import build_daily_level_sketches
from tickloom.plans.reuse import stored
from tickloom.sinks.console import print_lines
from tickloom.sinks.files import (
    overwrite_partitions,
    overwrite_svg_partitions,
    new_run_folder,
    write_table,
)
from tickloom.storage import Folder

RAW_LOG_COLUMNS = ["run_mode", "bucket_dir", "file_name", "line_id", "line"]
SUMMARY_FIELDS = ("run_mode", "category", "clock_seconds")
ALL_FIELDS = (
    *SUMMARY_FIELDS,
    "line_id",
    "time_stamp",
    "idx",
    "mean_price",
    "moving_average",
)


def report_and_chart(
    lines: DataFrame, output: Folder, record_count: int | None = None
) -> None:
    """Print the run summary and write series, charts and quarantined lines to ``output``."""
    with good_lines(lines, output / "quarantine") as log_df:
        report_runs(log_df, record_count)
        split_chart_series(log_df, output / "series")
        draw_charts(log_df, output / "charts")


@contextmanager
def good_lines(
    lines: DataFrame, quarantine: Folder, fields: Sequence[str] = ALL_FIELDS
) -> Iterator[DataFrame]:
    """Parse log lines once, quarantine malformed ones, and yield ``fields`` of the valid rows."""
    with screened(decode_log(lines), fields, RAW_LOG_COLUMNS) as (
        log_df,
        invalid_lines,
    ):
        write_table(invalid_lines, new_run_folder(quarantine))
        yield log_df


def report_runs(log_df: DataFrame, record_count: int | None = None) -> DataFrame:
    """Print and return the elapsed time and time per record for each run mode in a log."""
    summary = stored(summarize_runs(log_df, record_count))
    template = "'%s: %d records in %d categories, %.3f s, %.6f ms per record'"
    fields = ", ".join(summary.columns)
    print_lines(
        summary.orderBy("run_mode").selectExpr(f"format_string({template}, {fields})")
    )
    return summary


def split_chart_series(log_df: DataFrame, folder: Folder) -> DataFrame:
    """Write chart points partitioned by category and run mode, overwriting matching partitions."""
    points = extract_chart_points(log_df, "line_id", "run_mode")
    sort_columns = ["time_stamp", "idx", "line_id"]
    return overwrite_partitions(points, folder, ["category", "run_mode"], sort_columns)


def draw_charts(log_df: DataFrame, folder: Folder) -> DataFrame:
    """Render one SVG chart per category and run mode, overwriting matching partitions."""
    partition_keys = ["category", "run_mode"]
    charts = stored(
        render_line_charts(
            extract_chart_points(log_df, "line_id", "run_mode"), partition_keys
        )
    )
    overwrite_svg_partitions(charts, folder, partition_keys)
    return charts


def write_histories(
    ticks: DataFrame, folder: Folder, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Write paginated history partitioned by category, overwriting matching partitions."""
    pages = stored(paginate_history(ticks, width=width))
    return overwrite_partitions(pages, folder, ["category"], ["page"])


def write_level_sketches(ticks: DataFrame, folder: Folder) -> DataFrame:
    """Write level sketches for each day in ``ticks`` and return the sketches for all stored days.

    Matching date partitions are overwritten, so ``ticks`` must contain complete days.
    """
    sketches = stored(build_daily_level_sketches(ticks))
    return overwrite_partitions(sketches, folder, ["tick_date"], ["product_id"])
