"""Format, parse and analyze result logs.

A log line is ``(category,mean,time,idx,(c1,...,cn),moving_average,clock)``. A missing average is
written as -1, and ``clock`` is the processing time in seconds.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numbers import DECIMAL_PATTERN
from tickloom.functions.times import TIMESTAMP_PATTERN
from tickloom.operators.screening import filter_valid_rows, reject_reason_sql
from tickloom.operators.series import MISSING_SENTINEL, moving_average_sql
from tickloom.plans import ordered
from tickloom.plans.reuse import stored, with_columns_once

STREAMING_MODES = ("file", "kafka")
RUN_MODES = (*STREAMING_MODES, "batch")

# The possessive quantifier keeps the regex engine from recursing once per component.
LOG_LINE_PATTERN = (
    rf"\A\([^,()]+,{DECIMAL_PATTERN},{TIMESTAMP_PATTERN},[0-9]{{1,18}},"
    rf"\({DECIMAL_PATTERN}(?:,{DECIMAL_PATTERN})*+\),{DECIMAL_PATTERN},{DECIMAL_PATTERN}\)\z"
)
LOG_DELIMITER_PATTERN = r"[,()\r\n]"


def with_processing_time(series: DataFrame) -> DataFrame:
    """Add each row's processing time in epoch seconds as ``clock_seconds``.

    ``current_timestamp`` is constant within a batch, so it would give every run a zero duration.
    """
    millis_sql = "java_method('java.lang.System', 'currentTimeMillis')"
    return series.withColumn("clock_seconds", F.expr(f"bigint({millis_sql}) / 1000"))


def filter_loggable_rows(df: DataFrame) -> DataFrame:
    """Keep rows whose category contains no log delimiter characters."""
    return df.filter(~F.col("category").rlike(LOG_DELIMITER_PATTERN))


def format_log_lines(series: DataFrame, time: str = "tick_time") -> DataFrame:
    """Format a series with ``clock_seconds`` as a ``line`` column. Doubles keep full precision."""
    fields = (
        "category",
        "string(mean_price)",
        f"nvl(string({time}), '')",
        "string(idx)",
        "concat('(', array_join(CAST(components AS array<string>), ','), ')')",
        f"string(nvl(moving_average, {MISSING_SENTINEL}))",
        "string(CAST(clock_seconds AS decimal(18, 3)))",
    )
    return series.selectExpr(
        f"concat('(', concat_ws(',', {', '.join(fields)}), ')') AS line"
    )


def filter_finished_logs(
    lines: DataFrame, modes: Sequence[str] | None = None
) -> DataFrame:
    """Keep lines from fully written files, optionally restricted to the given run modes."""
    finished = lines.filter(
        "NOT startswith(file_name, '.') AND NOT startswith(file_name, '_')"
    )
    return finished.filter(F.col("run_mode").isin(*modes)) if modes else finished


def decode_log(lines: DataFrame) -> DataFrame:
    """Parse ``line`` into typed columns, values as logged, and set ``reason`` if malformed."""
    # Once the line matches the pattern, its parentheses are redundant and can be stripped.
    fields_sql = "split(replace(replace(line, '('), ')'), ',')"
    split_df = lines.withColumn(
        "_fields", F.expr(f"IF(line RLIKE r'{LOG_LINE_PATTERN}', {fields_sql}, NULL)")
    )
    typed_df = with_columns_once(
        split_df,
        category=F.expr("_fields[0]"),
        mean_price=F.expr("double(_fields[1])"),
        time_stamp=F.expr("try_cast(_fields[2] AS timestamp_ntz)"),
        idx=F.expr("bigint(_fields[3])"),
        components=F.expr(
            "CAST(slice(_fields, 5, size(_fields) - 6) AS array<double>)"
        ),
        moving_average=F.expr("double(element_at(_fields, -2))"),
        clock_seconds=F.expr("double(element_at(_fields, -1))"),
    )
    max_abs_sql = (
        "greatest(abs(mean_price), abs(moving_average), abs(clock_seconds), "
        "array_max(components), -array_min(components))"
    )
    reason = reject_reason_sql(
        {"malformed": f"time_stamp IS NULL OR {max_abs_sql} = double('Infinity')"}
    )
    return typed_df.withColumn("reason", F.expr(reason)).drop("_fields")


def extract_chart_points(log: DataFrame, *id_cols: str) -> DataFrame:
    """Select ``id_cols`` and the chart columns from valid lines; an average of -1 becomes null."""
    return log.selectExpr(
        *id_cols,
        "category",
        "time_stamp",
        "idx",
        "mean_price",
        f"nullif(moving_average, {MISSING_SENTINEL}) AS moving_average",
    )


def summarize_runs(log: DataFrame, records: int | None = None) -> DataFrame:
    """Compute record and category counts, elapsed time and time per record for each run mode.

    Time per record is based on the input size, ``records``, if given, otherwise on the line count.
    """
    return (
        log.groupBy("run_mode")
        .agg(
            F.expr("count(*) AS n_records"),
            F.expr("count(DISTINCT category) AS n_categories"),
            F.expr("max(clock_seconds) - min(clock_seconds) AS elapsed_seconds"),
        )
        .withColumn(
            "ms_per_record",
            F.expr(f"elapsed_seconds * 1000 / {records or 'n_records'}"),
        )
    )


def summarize_final_values(lines: DataFrame) -> DataFrame:
    """Return one run's final values, line count and processing time range by mode and category.

    The lines must have been written by this library: fields are read by position, and the time
    field is not validated.
    """
    prices_sql = (
        "transform(slice(f, 5, size(f) - 6), price -> double(btrim(price, '()')))"
    )
    return (
        lines.selectExpr(
            "run_mode", "split(substr(line, 2, length(line) - 2), ',') AS f"
        )
        .groupBy("run_mode", F.expr("f[0] AS category"))
        .agg(
            F.expr("max(bigint(f[3])) AS idx"),
            F.expr("max_by(double(f[1]), bigint(f[3])) AS mean_price"),
            F.expr(
                f"max_by({moving_average_sql(prices_sql)}, bigint(f[3])) AS moving_average"
            ),
            F.expr("count(*) AS n_logged"),
            F.expr("min(double(element_at(f, -1))) AS first_clock"),
            F.expr("max(double(element_at(f, -1))) AS last_clock"),
        )
    )


def compute_throughput(log: DataFrame) -> DataFrame:
    """Count records per run mode and minute of processing time, with a running total."""
    minute_counts = stored(
        log.groupBy(
            "run_mode", F.expr("floor(clock_seconds / 60) AS clock_minute")
        ).agg(F.expr("count(*) AS n_records"))
    )
    return ordered.scan(
        minute_counts,
        ["run_mode"],
        ["clock_minute"],
        records_so_far=ordered.cumulative("sum", "n_records"),
    )


def compare_modes(log: DataFrame) -> DataFrame:
    """Count each category's (idx, time, mean) points in both file and Kafka runs, or only one."""
    return (
        log.groupBy("category", "idx", "time_stamp", "mean_price")
        .agg(
            F.expr("any(run_mode = 'file') AS in_file"),
            F.expr("any(run_mode = 'kafka') AS in_topic"),
        )
        .groupBy("category")
        .agg(
            F.expr("count_if(in_file AND in_topic) AS n_both"),
            F.expr("count_if(in_file AND NOT in_topic) AS n_file_only"),
            F.expr("count_if(in_topic AND NOT in_file) AS n_topic_only"),
            F.expr(
                "min(idx) FILTER (WHERE in_file != in_topic) AS first_differing_idx"
            ),
        )
    )


def find_log_errors(decoded: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """Find malformed lines, idx repeats or gaps within a file, and incorrect moving averages."""
    keys = ["run_mode", "bucket_dir", "file_name", "category"]
    mismatch_sql = f"abs(moving_average - expected) > {tolerance} * abs(expected)"
    lines = stored(
        decoded.withColumn(
            "expected",
            F.expr(f"nvl({moving_average_sql('components')}, {MISSING_SENTINEL})"),
        )
        .withColumn("misstated", F.expr(mismatch_sql))
        .select("line_id", *keys, "idx", "reason", "misstated")
    )
    error_sql = reject_reason_sql(
        {
            "idx_repeat": "idx <= previous",
            "idx_gap": "idx > previous + 1",
            "bad_average": "misstated",
        }
    )
    valid_df = ordered.scan(
        filter_valid_rows(lines), keys, ["line_id"], previous=ordered.lag("idx")
    )
    inconsistent = valid_df.selectExpr("line_id", "run_mode", f"{error_sql} AS fault")
    malformed = lines.selectExpr("line_id", "run_mode", "reason AS fault")
    return inconsistent.unionByName(malformed).filter("fault IS NOT NULL")
