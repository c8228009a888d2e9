"""Series over minute-bar files: ``date,close,high,low,open,volume,ind_a,ind_b,ind_c``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.numbers import finite_number
from tickloom.functions.times import truncate_to_period, valid_time
from tickloom.operators.charts import with_price_averages
from tickloom.operators.screening import filter_valid_rows, reject_reason_sql
from tickloom.operators.series import DEFAULT_WIDTH
from tickloom.plans import ordered
from tickloom.plans.reuse import stored, with_columns_once

NUMERIC_FIELDS = {"close": 1, "ind_a": 6, "ind_b": 7, "ind_c": 8}


def decode_bars(lines: DataFrame, *fields: str) -> DataFrame:
    """Parse ``close`` and ``fields``, setting a reject ``reason`` if any is not a finite number."""
    field_names = ("close", *fields)
    split_lines = lines.withColumn("_fields", F.split("line", ","))
    parsed_cols = {
        name: finite_number(F.get("_fields", NUMERIC_FIELDS[name]))
        for name in field_names
    }
    reason_sql = reject_reason_sql(
        {f"bad_{name}": f"{name} IS NULL" for name in field_names}
    )
    return (
        with_columns_once(split_lines, **parsed_cols)
        .withColumn("reason", F.expr(reason_sql))
        .drop("_fields")
    )


def materialize_valid_bars(lines: DataFrame, *fields: str) -> DataFrame:
    """Materialize valid bars without their raw text, so multi-pass series parse them only once."""
    bars = filter_valid_rows(decode_bars(lines, *fields))
    return stored(bars.select("line_id", "file_name", "close", *fields))


def compute_global_running_mean(
    bars: DataFrame, initial_count: int = 0, initial_sum: float = 0.0
) -> DataFrame:
    """Compute the running count and mean of ``close``, treating all files as one sequence."""
    running_totals = ordered.scan(
        bars,
        [],
        ["line_id"],
        n=ordered.row_number(),
        total=ordered.cumulative("sum", "close"),
    )
    n = F.col("n") + initial_count
    total = F.col("total") + initial_sum
    return running_totals.select(
        "line_id", n.alias("n"), (total / n).alias("mean_value")
    )


def compute_series_per_file(lines: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Compute the running mean and moving average of ``close`` within each file."""
    bars = materialize_valid_bars(lines).withColumnRenamed("close", "price")
    return with_price_averages(bars, ["file_name"], ["line_id"], width).selectExpr(
        "line_id", "file_name", "idx", "mean_price AS mean_close", "moving_average"
    )


def find_bar_gaps(lines: DataFrame) -> DataFrame:
    """Find intraday gaps in each file where no bar has a valid close.

    Each window partition holds at most one row per minute of a day.
    """
    bar_time = valid_time(F.substring_index("line", ",", 1))
    day_window = Window.partitionBy("file_name", F.expr("date(minute)")).orderBy(
        "minute"
    )
    return (
        with_columns_once(filter_valid_rows(decode_bars(lines)), time=bar_time)
        .select("file_name", truncate_to_period("time", 1).alias("minute"))
        .distinct()
        .withColumn("next", F.lead("minute").over(day_window))
        .selectExpr(
            "file_name",
            "minute + INTERVAL 1 MINUTE AS first_missing",
            "(next - minute) DIV INTERVAL 1 MINUTE - 1 AS n_missing",
        )
        .filter("n_missing > 0")
    )
