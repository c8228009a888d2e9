"""Queries for moving averages and related indicators, per tick or per category."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import indicators
from tickloom.queries.shared_sql import VALID_TICKS, TIMESTAMPED_TICKS, chart_series_sql
from tickloom.sources.tables import read_ticks


def moving_average_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages over windows of 10, 100 and 1,000 ticks.

    Returns one row per tick. An average is null until the category's tick count exceeds the window
    size.
    """
    return indicators.compute_moving_averages(read_ticks(spark, data_dir))


MOVING_AVERAGE_WIDTHS_SQL = f"""
SELECT seq, category, row_number() OVER w AS idx,
       CASE WHEN idx > 10 THEN avg(price) OVER (w ROWS 9 PRECEDING) END AS average_10,
       CASE WHEN idx > 100 THEN avg(price) OVER (w ROWS 99 PRECEDING) END AS average_100,
       CASE WHEN idx > 1000 THEN avg(price) OVER (w ROWS 999 PRECEDING) END AS average_1000
FROM {VALID_TICKS}
WINDOW w AS (PARTITION BY category ORDER BY seq)"""


def exponential_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 10-tick exponential moving average (EMA) of each category's price.

    Returns one row per tick. ``smoothed_price`` uses a smoothing factor of 2/11 and is seeded with
    the category's first price, so there is no warm-up period.
    """
    return indicators.compute_ema(read_ticks(spark, data_dir))


def rolling_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the moving average, rolling price range and volatility (Bollinger) bands.

    Returns one row per tick after a category's tenth. The bands are the moving average plus and
    minus two population standard deviations of the last ten prices.
    """
    return indicators.compute_volatility_bands(read_ticks(spark, data_dir))


ROLLING_BANDS_SQL = f"""
SELECT seq, category, avg(price) OVER w AS moving_average,
       min(price) OVER w AS low_price, max(price) OVER w AS high_price,
       moving_average - 2 * stddev_pop(price) OVER w AS lower_band,
       moving_average + 2 * stddev_pop(price) OVER w AS upper_band
FROM {VALID_TICKS}
WINDOW w AS (PARTITION BY category ORDER BY seq ROWS 9 PRECEDING)
QUALIFY row_number() OVER w > 10"""


def mean_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ticks at which the moving average crosses the running mean.

    A crossover signals a trend reversal. ``direction`` indicates whether the moving average is now
    above or below the mean. Differences of at most 0.01% of the mean are ignored.
    """
    return indicators.detect_crossovers(read_ticks(spark, data_dir))


MEAN_CROSSOVERS_SQL = f"""
SELECT seq, category, idx, if(moving_average > mean_price, 'above', 'below') AS direction,
       mean_price, moving_average
FROM {chart_series_sql(VALID_TICKS)}
WHERE abs(moving_average - mean_price) > 0.0001 * abs(mean_price)
QUALIFY direction != lag(direction) OVER (PARTITION BY category ORDER BY seq)"""


def event_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the series in event-time (exchange-time) order to account for late-arriving ticks.

    ``idx`` is the row number ordered by ``ts``, then ``seq``; ``arrival_idx`` is the row number
    ordered by ``seq`` alone.
    """
    return indicators.compute_series_by_exchange_time(read_ticks(spark, data_dir))


EVENT_TIME_SERIES_SQL = f"""
SELECT seq, category, ts, idx,
       row_number() OVER (PARTITION BY category ORDER BY seq) AS arrival_idx,
       mean_price, moving_average
FROM {chart_series_sql(TIMESTAMPED_TICKS, "ts, seq")}"""


def late_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticks that arrived after a tick with a later timestamp in the same category.

    These show how far arrival order, which the series uses, deviates from event-time order.
    """
    return indicators.find_late_arrivals(read_ticks(spark, data_dir))


LATE_TICKS_SQL = f"""
SELECT seq, category, ts,
       epoch_us(max(ts) OVER (PARTITION BY category ORDER BY seq)) - epoch_us(ts) AS late_micros
FROM {TIMESTAMPED_TICKS}
QUALIFY late_micros > 0"""


def trailing_time_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the category's mean price at each tick over a trailing five-minute event-time window.

    Unlike a row-based window, this covers the same duration regardless of tick rate. The window
    start is exclusive and the end is inclusive.
    """
    return indicators.compute_time_window_mean(read_ticks(spark, data_dir))


TRAILING_TIME_MEAN_SQL = f"""
SELECT seq, category, ts, count(*) OVER w AS n_ticks, avg(price) OVER w AS mean_price
FROM {TIMESTAMPED_TICKS}
WINDOW w AS (PARTITION BY category ORDER BY epoch_us(ts) RANGE 299999999 PRECEDING)"""


def side_average_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each buy tick's moving average to the product's latest sell-side moving average.

    ``sell_seq`` identifies the preceding sell tick in arrival order, or is null if there is none.
    The lookback is unbounded.
    """
    return indicators.match_buys_to_sell_averages(read_ticks(spark, data_dir))


SIDE_AVERAGE_ASOF_SQL = f"""
WITH series AS {chart_series_sql(VALID_TICKS, key="product_id, side")}
SELECT buy.seq, buy.product_id, buy.moving_average AS buy_average,
       sell.seq AS sell_seq, sell.moving_average AS sell_average
FROM (FROM series WHERE side = 'buy') AS buy
ASOF LEFT JOIN (FROM series WHERE side = 'sell') AS sell
  ON buy.product_id = sell.product_id AND buy.seq > sell.seq"""


def window_width_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score candidate moving average window sizes by how well they predict the next price.

    Returns one row per category and window size, with the mean absolute error over all ticks after
    the first 50. ``is_best`` flags the window size with the lowest error.
    """
    return indicators.score_window_sizes(read_ticks(spark, data_dir))


WINDOW_WIDTH_SEARCH_SQL = f"""
WITH scored AS (
    SELECT category, price, list(price) OVER (w ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS past
    FROM {VALID_TICKS}
    WINDOW w AS (PARTITION BY category ORDER BY seq)
    QUALIFY row_number() OVER w > 50)
SELECT category, ma_width, count(*) AS n_scored,
       avg(abs(list_avg(list_transform(past[-ma_width:], lambda p: p - price)))) AS mean_abs_error,
       row_number() OVER (PARTITION BY category ORDER BY mean_abs_error, ma_width) = 1 AS is_best
FROM (SELECT *, unnest([2, 5, 10, 20, 50]) AS ma_width FROM scored)
GROUP BY 1, 2"""
