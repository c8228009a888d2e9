"""Queries that aggregate market data by minute, hour and day."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import market
from tickloom.operators.correlation import compute_return_correlations
from tickloom.queries.shared_sql import TIMESTAMPED_TICKS
from tickloom.sources.tables import read_ticks

QUOTED_TICKS = """(
    SELECT * FROM ticks
    WHERE product_id IS NOT NULL AND ts IS NOT NULL AND isfinite(price) AND price > 0)"""


def tick_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ticks into one-minute OHLC bars per category.

    Open and close are determined by event time, with ``seq`` as the tiebreaker. ``weighted_price``
    is the size-weighted average price.
    """
    return market.build_minute_bars(read_ticks(spark, data_dir))


TICK_BARS_SQL = f"""
SELECT category, date_trunc('minute', ts) AS minute_start,
       first(price ORDER BY ts, seq) AS open_price, max(price) AS high_price,
       min(price) AS low_price, last(price ORDER BY ts, seq) AS close_price,
       avg(price) AS mean_price,
       sum(price * level_size) FILTER (sized) / sum(level_size) FILTER (sized) AS weighted_price,
       count(*) AS n_ticks
FROM (SELECT *, isfinite(level_size) AND level_size > 0 AS sized FROM {TIMESTAMPED_TICKS})
GROUP BY 1, 2"""


def filled_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each category's price to five-minute intervals, forward-filling gaps.

    This aligns the series for comparison. Each day's grid spans the category's first to last tick.
    """
    return market.resample_prices(read_ticks(spark, data_dir))


FILLED_PRICE_GRID_SQL = f"""
WITH occupied AS (
    SELECT category, time_bucket(INTERVAL 5 MINUTE, ts) AS slot, count(*) AS n,
           last(price ORDER BY ts, seq) AS last_price
    FROM {TIMESTAMPED_TICKS}
    GROUP BY 1, 2),
grid AS (
    SELECT category, unnest(generate_series(min(slot), max(slot), INTERVAL 5 MINUTE)) AS slot_start
    FROM occupied
    GROUP BY category, slot::DATE)
SELECT grid.category, slot_start, if(slot = slot_start, n, 0) AS n_ticks, last_price
FROM grid ASOF JOIN occupied ON grid.category = occupied.category AND slot_start >= slot"""


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up feed activity by day, product and side, with subtotals and a grand total.

    ``depth`` is the number of grouping columns. ``n_levels`` is an exact distinct count of price
    levels, so it is not additive across days.
    """
    return market.rollup_activity(read_ticks(spark, data_dir))


ACTIVITY_ROLLUP_SQL = f"""
SELECT (3 - bit_count(grouping(tick_date, product_id, side)))::INT AS depth,
       tick_date, product_id, side, count(*) AS n_ticks,
       count(*) FILTER (level_size = 0) AS n_removals,
       count(DISTINCT (product_id, side, price)) AS n_levels
FROM (SELECT *, ts::DATE AS tick_date FROM {TIMESTAMPED_TICKS})
GROUP BY ROLLUP (tick_date, product_id, side)
HAVING count(*) > 0"""


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five products with the largest price change in each hour.

    Products are ranked by absolute percentage change from the hour's first price to its last.
    """
    return market.get_top_hourly_movers(read_ticks(spark, data_dir))


TOP_MOVERS_SQL = f"""
SELECT hour_start, (row_number() OVER w)::INT AS move_rank, product_id, first_price, last_price
FROM (SELECT product_id, date_trunc('hour', ts) AS hour_start,
             first(price ORDER BY ts, seq) AS first_price,
             last(price ORDER BY ts, seq) AS last_price
      FROM {QUOTED_TICKS}
      GROUP BY 1, 2)
WINDOW w AS (PARTITION BY hour_start ORDER BY abs(last_price / first_price - 1) DESC, product_id)
QUALIFY move_rank <= 5"""


def implied_cross_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the implied EUR/USD rate per minute from assets quoted in both currencies.

    Returns one row per asset and minute with ticks in both currencies. Rates that differ between
    assets may indicate a bad quote.
    """
    return market.compute_implied_eur_usd_rate(read_ticks(spark, data_dir))


IMPLIED_CROSS_RATE_SQL = f"""
WITH quotes AS (
    SELECT left(product_id, -4) AS base_asset, right(product_id, 4) AS ending,
           date_trunc('minute', ts) AS minute_start, avg(price) AS price
    FROM {QUOTED_TICKS}
    GROUP BY 1, 2, 3)
SELECT base_asset, minute_start, usd.price AS usd_price, eur.price AS eur_price,
       usd.price / eur.price AS usd_per_eur
FROM quotes AS usd JOIN quotes AS eur USING (base_asset, minute_start)
WHERE usd.ending = '-USD' AND eur.ending = '-EUR'"""


def product_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the products' hourly log returns.

    Returns the upper triangle, one row per product pair with at least ten overlapping hours. Log
    returns are computed from the mean prices of consecutive hours.
    """
    return compute_return_correlations(read_ticks(spark, data_dir))


PRODUCT_CORRELATION_SQL = f"""
WITH levels AS (
    SELECT product_id, date_trunc('hour', ts) AS hour_start,
           if(min(price) = max(price), min(price), avg(price)) AS price
    FROM {QUOTED_TICKS}
    GROUP BY 1, 2),
moves AS (
    SELECT later.product_id, later.hour_start, ln(later.price / earlier.price) AS change
    FROM levels AS later
    JOIN levels AS earlier ON later.product_id = earlier.product_id
                          AND later.hour_start = earlier.hour_start + INTERVAL 1 HOUR)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_hours,
       CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change)
            THEN corr(a.change, b.change) END AS correlation
FROM moves AS a JOIN moves AS b ON a.hour_start = b.hour_start AND a.product_id < b.product_id
GROUP BY 1, 2
HAVING count(*) >= 10"""


def price_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear price trend per category and day.

    Returns the least-squares fitted prices at the day's first and last tick.
    """
    return market.fit_daily_trends(read_ticks(spark, data_dir))


PRICE_TREND_FIT_SQL = f"""
SELECT category, ts::DATE AS tick_date, count(*) AS n_ticks,
       min(ts) AS first_ts, max(ts) AS last_ts,
       regr_intercept(price, elapsed) AS start_fit,
       regr_intercept(price, elapsed) + regr_slope(price, elapsed) * max(elapsed) AS end_fit
FROM (SELECT *, epoch_us(ts) - epoch_us(min(ts) OVER (PARTITION BY category, ts::DATE)) AS elapsed
      FROM {TIMESTAMPED_TICKS})
GROUP BY 1, 2
HAVING first_ts < last_ts"""
