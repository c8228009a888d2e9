"""Technical indicators: moving average variants, volatility bands, crossovers and window tuning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import MICROS_PER_MINUTE, epoch_micros, micros_between
from tickloom.operators.charts import with_price_averages
from tickloom.operators.series import DEFAULT_WIDTH, validate_width
from tickloom.operators.ticks import filter_valid_ticks, filter_timestamped_ticks
from tickloom.plans import ordered
from tickloom.plans.decay import scan_with_decay
from tickloom.plans.slicing import Slicing

CATEGORY_KEYS = ["category"]
ARRIVAL_ORDER = ["seq"]
EXCHANGE_TIME_ORDER = ["ts", "seq"]

# Error differences below this fraction of the price are floating-point noise and count as ties.
TIE_TOLERANCE = 1e-14


def compute_moving_averages(
    ticks: DataFrame, widths: Sequence[int] = (10, 100, 1000)
) -> DataFrame:
    """Compute a moving average ``average_<width>`` for each width, null while ``idx <= width``."""
    validate_width(min(widths))
    rolling_sums = {f"total_{n}": ordered.rolling_sum("price", n) for n in widths}
    averages = (f"IF(idx > {n}, total_{n} / {n}, NULL) AS average_{n}" for n in widths)
    return ordered.scan(
        filter_valid_ticks(ticks),
        CATEGORY_KEYS,
        ARRIVAL_ORDER,
        idx=ordered.row_number(),
        **rolling_sums,
    ).selectExpr("seq", "category", "idx", *averages)


def compute_ema(ticks: DataFrame, span: int = DEFAULT_WIDTH) -> DataFrame:
    """Compute each category's EMA with ``alpha = 2 / (span + 1)``, seeded with its first price."""
    validate_width(span)
    alpha = 2 / (span + 1)
    decay = (span - 1) / (span + 1)
    with_stats = scan_with_decay(
        filter_valid_ticks(ticks),
        CATEGORY_KEYS,
        ARRIVAL_ORDER,
        "price",
        decay,
        idx=ordered.row_number(),
        opening=ordered.cumulative("min", "struct(seq, price)"),
        low=ordered.cumulative("min", "price"),
        high=ordered.cumulative("max", "price"),
    )
    ema_sql = f"{alpha!r}D * decayed + pow({decay!r}D, idx) * opening.price"
    return with_stats.selectExpr(
        "seq",
        "category",
        "idx",
        f"least(high, greatest(low, {ema_sql})) AS smoothed_price",
    )


def compute_volatility_bands(
    ticks: DataFrame, width: int = DEFAULT_WIDTH, deviations: float = 2.0
) -> DataFrame:
    """Compute the range and Bollinger bands of the last ``width`` prices, excluding warm-up rows."""
    validate_width(width)
    with_stats = ordered.scan(
        filter_valid_ticks(ticks),
        CATEGORY_KEYS,
        ARRIVAL_ORDER,
        idx=ordered.row_number(),
        mean=ordered.rolling("avg", "price", width),
        low_price=ordered.rolling("min", "price", width),
        high_price=ordered.rolling("max", "price", width),
        deviation=ordered.rolling("stddev_pop", "price", width),
    )
    return with_stats.filter(f"idx > {width}").selectExpr(
        "seq",
        "category",
        "least(high_price, greatest(low_price, mean)) AS moving_average",
        "low_price",
        "high_price",
        f"moving_average - {deviations} * deviation AS lower_band",
        f"moving_average + {deviations} * deviation AS upper_band",
    )


def detect_crossovers(
    ticks: DataFrame, width: int = DEFAULT_WIDTH, margin: float = 1e-4
) -> DataFrame:
    """Find the ticks at which the moving average crosses the running mean.

    Differences within ``margin`` times the mean are ignored so that jitter is not a crossover.
    """
    valid_ticks = filter_valid_ticks(ticks)
    slicing = Slicing.measure(
        valid_ticks, CATEGORY_KEYS, ARRIVAL_ORDER, lookback=width - 1
    )
    with_direction = (
        with_price_averages(valid_ticks, width=width, slicing=slicing)
        .filter(f"abs(moving_average - mean_price) > {margin} * abs(mean_price)")
        .selectExpr(
            "seq",
            "category",
            "idx",
            "IF(moving_average > mean_price, 'above', 'below') AS direction",
            "mean_price",
            "moving_average",
        )
    )
    previous = ordered.before("max", "struct(seq, direction)")
    return (
        ordered.scan(
            slicing.ready(with_direction),
            CATEGORY_KEYS,
            ARRIVAL_ORDER,
            slicing,
            previous=previous,
        )
        .filter("previous.direction != direction")
        .drop("previous")
    )


def compute_series_by_exchange_time(
    ticks: DataFrame, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Compute the price series in event-time order, including each tick's arrival index."""
    timestamped = filter_timestamped_ticks(ticks).select(
        "seq", "category", "ts", "price"
    )
    slicing = Slicing.measure(
        timestamped, CATEGORY_KEYS, EXCHANGE_TIME_ORDER, lookback=width - 1
    )
    with_arrival_idx = ordered.scan(
        timestamped, CATEGORY_KEYS, ARRIVAL_ORDER, arrival_idx=ordered.row_number()
    )
    return with_price_averages(
        slicing.ready(with_arrival_idx),
        CATEGORY_KEYS,
        EXCHANGE_TIME_ORDER,
        width,
        slicing,
    ).select(
        "seq", "category", "ts", "idx", "arrival_idx", "mean_price", "moving_average"
    )


def find_late_arrivals(ticks: DataFrame) -> DataFrame:
    """Find out-of-order ticks and how far each lags its category's max event time so far."""
    return (
        ordered.scan(
            filter_timestamped_ticks(ticks),
            CATEGORY_KEYS,
            ARRIVAL_ORDER,
            newest=ordered.cumulative("max", "ts"),
        )
        .filter("ts < newest")
        .withColumn("late_micros", micros_between(F.col("ts"), F.col("newest")))
        .select("seq", "category", "ts", "late_micros")
    )


def compute_time_window_mean(ticks: DataFrame, minutes: int = 5) -> DataFrame:
    """Compute the category's tick count and mean price over the trailing ``minutes`` at each tick.

    Spark recomputes a range frame for every row, which is quadratic in tick volume. Instead, time
    is bucketed into blocks of ``minutes``. A window is the current block up to the tick's offset
    plus the previous block after that offset: one forward and one backward running sum.
    """
    window_micros = minutes * MICROS_PER_MINUTE
    bucketed_ticks = (
        filter_timestamped_ticks(ticks)
        .withColumn("micros", epoch_micros(F.col("ts")))
        .withColumn("offset", F.expr(f"pmod(micros, {window_micros})"))
        .withColumn("own", F.expr("explode(array(true, false))"))
        .withColumn("block", F.expr(f"micros - offset + IF(own, 0, {window_micros})"))
    )
    # At equal offsets the previous block sorts first, which makes the window start exclusive.
    keys = ["category", "block"]
    order = ["offset", "own", "seq"]
    slicing = Slicing.measure(bucketed_ticks, keys, order)
    with_totals = ordered.scan(
        bucketed_ticks,
        keys,
        order,
        slicing,
        own_n=ordered.cumulative("sum", "IF(own, 1L, 0)"),
        own_total=ordered.cumulative("sum", "IF(own, price, 0)"),
        prior_n=ordered.after("sum", "IF(own, 0, 1L)"),
        prior_total=ordered.after("sum", "IF(own, 0, price)"),
    )
    window_stats = with_totals.filter("own").selectExpr(
        *keys,
        *order,
        "ts",
        "own_n + nvl(prior_n, 0) AS n_ticks",
        "(own_total + nvl(prior_total, 0)) / n_ticks AS mean_price",
    )
    # Among ticks with equal timestamps, only the last one's window includes all the others.
    complete_window = ordered.overall("max", "struct(n_ticks, mean_price)")
    ties_resolved = ordered.scan(
        slicing.ready(window_stats), [*keys, "ts"], order, slicing, span=complete_window
    )
    return ties_resolved.select("seq", "category", "ts", "span.*")


def match_buys_to_sell_averages(
    ticks: DataFrame, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Pair each buy tick's moving average with that of the product's latest preceding sell tick.

    The as-of match uses a running maximum over both sides, which avoids a join.
    """
    buy_sell_ticks = filter_valid_ticks(ticks).filter("side IN ('buy', 'sell')")
    with_averages = with_price_averages(
        buy_sell_ticks, ["product_id", "side"], width=width
    ).select("seq", "product_id", "side", "moving_average")
    slicing = Slicing.measure(buy_sell_ticks, ["product_id"], ARRIVAL_ORDER)
    last_sell = ordered.cumulative(
        "max", "IF(side = 'sell', struct(seq, moving_average), NULL)"
    )
    return (
        ordered.scan(
            slicing.ready(with_averages),
            ["product_id"],
            ARRIVAL_ORDER,
            slicing,
            sell=last_sell,
        )
        .filter("side = 'buy'")
        .selectExpr(
            "seq",
            "product_id",
            "moving_average AS buy_average",
            "sell.seq AS sell_seq",
            "sell.moving_average AS sell_average",
        )
    )


def score_window_sizes(
    ticks: DataFrame, widths: Sequence[int] = (2, 5, 10, 20, 50)
) -> DataFrame:
    """Compute the mean absolute error of a moving-average next-price forecast per category and width.

    All widths are scored on the ticks after the largest width's warm-up. Ties go to the smallest.
    """
    validate_width(min(widths))
    rolling_sums = {
        f"total_{n}": ordered.rolling_sum("price", n, skip=1) for n in widths
    }
    errors = ", ".join(f"{n}, avg(abs(price - total_{n} / {n}))" for n in widths)
    return (
        ordered.scan(
            filter_valid_ticks(ticks),
            CATEGORY_KEYS,
            ARRIVAL_ORDER,
            idx=ordered.row_number(),
            **rolling_sums,
        )
        .filter(f"idx > {max(widths)}")
        .groupBy("category")
        .agg(
            F.expr("count(*) AS n_scored"),
            F.expr(f"map({errors}) AS errors"),
            F.expr(f"{TIE_TOLERANCE} * avg(abs(price)) AS noise"),
        )
        .withColumn("limit", F.expr("array_min(map_values(errors)) + noise"))
        .withColumn(
            "best",
            F.expr("array_min(map_keys(map_filter(errors, (n, e) -> e <= limit)))"),
        )
        .selectExpr("*", "explode(errors) AS (ma_width, mean_abs_error)")
        .withColumn("is_best", F.expr("ma_width = best"))
        .select("category", "ma_width", "n_scored", "mean_abs_error", "is_best")
    )
