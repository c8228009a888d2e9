"""Running mean and moving average series for charts: full, sampled, paginated and downsampled.

Unlike the logged series, these treat -1 as an ordinary price.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import micros_between
from tickloom.operators.series import DEFAULT_WIDTH, validate_width
from tickloom.operators.ticks import (
    filter_valid_ticks,
    filter_by_category,
    filter_timestamped_ticks,
)
from tickloom.plans import ordered
from tickloom.plans.grouping import join_lookup
from tickloom.plans.reuse import stored
from tickloom.plans.slicing import Slicing

# Default chart category and refresh interval (in ticks).
DEFAULT_CATEGORY = "ETH-USD-sell"
REFRESH_EVERY = 50


def with_price_averages(
    df: DataFrame,
    keys: Sequence[str] = ("category",),
    order_by: Sequence[str] = ("seq",),
    width: int = DEFAULT_WIDTH,
    slicing: Slicing | None = None,
    **extra_measures: ordered.Measure,
) -> DataFrame:
    """Add ``idx``, ``mean_price`` and ``moving_average`` of ``price``, plus any ``extra_measures``.

    The moving average is null while ``idx <= width``.
    """
    validate_width(width)
    running_totals = ordered.scan(
        df,
        keys,
        order_by,
        slicing,
        idx=ordered.row_number(),
        _total=ordered.cumulative("sum", "price"),
        _recent_total=ordered.rolling_sum("price", width),
        **extra_measures,
    )
    return running_totals.selectExpr(
        "* EXCEPT (_total, _recent_total)",
        "_total / idx AS mean_price",
        f"IF(idx > {width}, _recent_total / {width}, NULL) AS moving_average",
    )


def build_category_series(
    ticks: DataFrame, category: str = DEFAULT_CATEGORY, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Build the full chart series for one category, scanning the input table only once."""
    category_ticks = filter_valid_ticks(filter_by_category(ticks, category)).select(
        "seq", "ts", "price"
    )
    series = with_price_averages(stored(category_ticks), keys=[], width=width)
    return series.select("idx", "ts", "mean_price", "moving_average")


def sample_series(
    ticks: DataFrame, stride: int = REFRESH_EVERY, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Sample each category's series every ``stride`` ticks. Averages still include all ticks."""
    return (
        with_price_averages(filter_valid_ticks(ticks), width=width)
        .filter(f"idx % {stride} = 0")
        .select("category", "idx", "seq", "ts", "mean_price", "moving_average")
    )


def paginate_history(
    ticks: DataFrame, page_size: int = 1000, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Collect each category's full history into parallel arrays, paginated to bound row size."""
    point_sql = "struct(idx, ts, price, mean_price, moving_average)"
    return (
        with_price_averages(filter_valid_ticks(ticks), width=width)
        .groupBy("category", F.expr(f"(idx - 1) DIV {page_size} AS page"))
        .agg(F.expr(f"sort_array(collect_list({point_sql})) AS points"))
        .selectExpr(
            "category",
            "page",
            "points.ts AS tick_times",
            "points.price AS prices",
            "points.mean_price AS mean_prices",
            "points.moving_average AS moving_averages",
        )
    )


def downsample_series(
    ticks: DataFrame, n_buckets: int = 500, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Downsample each category to ``n_buckets`` time buckets, keeping the min and max of each."""
    series = with_price_averages(
        filter_timestamped_ticks(ticks),
        width=width,
        least_ts=ordered.overall("min", "ts"),
        greatest_ts=ordered.overall("max", "ts"),
    )
    start_ts = F.col("least_ts")
    bucket = F.expr(f"int({n_buckets} * CAST(elapsed AS decimal(19)) DIV span) AS slot")
    return (
        series.withColumn("elapsed", micros_between(start_ts, F.col("ts")))
        .withColumn("span", micros_between(start_ts, F.col("greatest_ts")) + 1)
        .groupBy("category", bucket)
        .agg(
            F.expr("count(*) AS n_ticks"),
            F.expr("min(ts) AS first_ts"),
            F.expr("min(mean_price) AS low_mean"),
            F.expr("max(mean_price) AS high_mean"),
            F.expr("min(moving_average) AS low_average"),
            F.expr("max(moving_average) AS high_average"),
        )
    )


def assign_category_ordinals(ticks: DataFrame) -> DataFrame:
    """Assign each category a 1-based ordinal, ordered by its first tick."""
    categories = stored(
        filter_valid_ticks(ticks)
        .groupBy("category")
        .agg(F.expr("min(seq) AS first_seq"), F.expr("count(*) AS n_ticks"))
    )
    ranked_categories = ordered.scan(
        categories, [], ["first_seq"], ordinal=ordered.row_number()
    )
    return ranked_categories.select("category", "ordinal", "first_seq", "n_ticks")


def compute_ordinal_scaled_means(ticks: DataFrame) -> DataFrame:
    """Return the running mean alongside a running count multiplied by the category's ordinal."""
    ordinals = assign_category_ordinals(ticks).select("category", "ordinal")
    return join_lookup(
        with_price_averages(filter_valid_ticks(ticks), width=1), ordinals, ["category"]
    ).selectExpr(
        "seq", "category", "ordinal", "ordinal * idx AS scaled_count", "mean_price"
    )
