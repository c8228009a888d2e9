"""Per-category series logged by the tick jobs: count, running mean, trailing prices, moving average.

The trailing prices (``components``) are initialized to ``width`` copies of -1 and never include a
category's first price. The moving average is their mean, or null while any of them is -1, so it
first appears at tick ``width + 1``. An actual price of -1 is indistinguishable from the sentinel and
also makes the average null.

A *state* has one row per category with ``idx``, ``mean_price`` and ``components``. Both operators
can resume from a state, and a category's last row in either result is its new state.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.plans import ordered
from tickloom.plans.grouping import get_top_n_per_key

# Default moving average window size, and the SQL literal that marks a missing value.
DEFAULT_WIDTH = 10
MISSING_SENTINEL = "-1D"

SERIES_COLUMNS = ["idx", "mean_price", "components", "moving_average"]


def validate_width(width: int) -> None:
    if width < 1:
        raise ValueError(
            f"the width of a moving average must be at least 1, not {width}"
        )


def compute_running_series(
    ticks: DataFrame,
    order_by: Sequence[str] = ("seq",),
    width: int = DEFAULT_WIDTH,
    state: DataFrame | None = None,
) -> DataFrame:
    """Add ``idx``, ``mean_price``, ``components`` and ``moving_average`` to each tick.

    ``ticks`` must have a ``category``, a finite ``price`` and the ``order_by`` columns.
    """
    validate_width(width)
    df, weight, amount = ticks, "1L", "price"
    if state is not None:
        df = ticks.unionByName(
            _state_to_seed_rows(state, width), allowMissingColumns=True
        )
        order_by = [*order_by, "_place"]
        weight = "nvl(_weight, 1L)"
        amount = "nvl(_amount, price)"
    scanned = ordered.scan(
        df,
        ["category"],
        order_by,
        idx=ordered.cumulative("sum", weight),
        _total=ordered.cumulative("sum", amount),
        _recent=ordered.rolling("collect_list", "price", width),
        _recent_mean=ordered.rolling("avg", "price", width),
    )
    if state is not None:
        scanned = scanned.filter("_place IS NULL")
    all_but_first = "slice(_recent, size(_recent) - int(idx) + 2, int(idx) - 1)"
    is_window_full = (
        f"idx > {width} AND NOT array_contains(_recent, {MISSING_SENTINEL})"
    )
    return scanned.selectExpr(
        *ticks.columns,
        "idx",
        "_total / idx AS mean_price",
        f"IF(idx > {width}, _recent, {_last_prices_sql(all_but_first, width)}) AS components",
        f"IF({is_window_full}, _recent_mean, NULL) AS moving_average",
    )


def get_final_state(series: DataFrame) -> DataFrame:
    """Return each category's latest state from the output of ``compute_running_series``."""
    state = series.select("category", "idx", "mean_price", "components")
    return get_top_n_per_key(state, ["category"], [F.desc("idx")], 1, "_age").drop(
        "_age"
    )


def compute_series_snapshot(
    ticks: DataFrame,
    order_by: Sequence[str],
    time_col: str,
    width: int = DEFAULT_WIDTH,
    state: DataFrame | None = None,
) -> DataFrame:
    """Compute only the last series row for each category in ``ticks``.

    Only totals and the last ``width`` ticks per category and task are shuffled. ``time_col`` is
    taken from the last tick. Any extra columns in ``state`` are passed through.
    """
    validate_width(width)
    totals = ticks.groupBy("category").agg(
        F.expr("count(*) AS _n"), F.expr("sum(price) AS _total")
    )
    latest_ticks = (
        get_top_n_per_key(
            ticks, ["category"], [F.desc(column) for column in order_by], width, "_age"
        )
        .groupBy("category")
        .agg(
            F.expr(
                f"sort_array(collect_list(struct(_age, price, {time_col})), false) AS _tail"
            )
        )
    )
    joined = totals.join(latest_ticks, "category")
    if state is None:
        null_state = (
            "bigint(NULL) idx",
            "double(NULL) mean_price",
            "NULL::array<double> components",
        )
        joined = joined.selectExpr("*", *null_state)
    else:
        joined = joined.join(state.drop(time_col, "moving_average"), "category", "left")
    initial_prices_sql = (
        f"IF(_n > {width}, _tail.price, slice(_tail.price, 2, {width}))"
    )
    prices_sql = f"nvl(concat(components, _tail.price), {initial_prices_sql})"
    return with_moving_average(
        joined.selectExpr(
            "* EXCEPT (_n, _total, _tail, idx, mean_price, components)",
            f"element_at(_tail, -1).{time_col} AS {time_col}",
            "nvl(idx, 0) + _n AS idx",
            "(nvl(idx * mean_price, 0) + _total) / (nvl(idx, 0) + _n) AS mean_price",
            f"{_last_prices_sql(prices_sql, width)} AS components",
        )
    )


def with_moving_average(state: DataFrame) -> DataFrame:
    return state.withColumn("moving_average", F.expr(moving_average_sql("components")))


def moving_average_sql(prices_sql: str) -> str:
    """Build SQL for the mean of an array of trailing prices, or null if any is missing."""
    mean_sql = (
        f"aggregate({prices_sql}, 0D, (sum, price) -> sum + price) / size({prices_sql})"
    )
    return f"IF(array_contains({prices_sql}, {MISSING_SENTINEL}), NULL, {mean_sql})"


def _last_prices_sql(prices_sql: str, width: int) -> str:
    """Build SQL for the last ``width`` prices in an array, left-padded with the sentinel."""
    return f"slice(concat(array_repeat({MISSING_SENTINEL}, {width}), {prices_sql}), -{width}, {width})"


def _state_to_seed_rows(state: DataFrame, width: int) -> DataFrame:
    """Explode a state into seed rows that sort before all ticks.

    Each category's first seed row carries its historical tick count and price total.
    """
    explode_sql = (
        f"posexplode({_last_prices_sql('components', width)}) AS (_place, price)"
    )
    return state.selectExpr("category", "idx", "mean_price", explode_sql).selectExpr(
        "category",
        "price",
        "_place",
        "IF(_place = 0, idx, 0) AS _weight",
        "IF(_place = 0, idx * mean_price, 0) AS _amount",
    )
