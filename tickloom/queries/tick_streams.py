"""Streaming queries that maintain tables and emit alerts from decoded ticks."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.queries.shared_sql import VALID_TICKS, TIMESTAMPED_TICKS
from tickloom.streaming import aggregates, tick_state
from tickloom.streaming.replay import TableReplay


def stream_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each category's tick count, mean price and latest tick.

    The latest tick is determined by arrival order. Each micro-batch writes only changed categories.
    """
    job = TableReplay(spark, data_dir, "ticks", in_order=False).through(
        aggregates.start_latest
    )
    return aggregates.get_latest_table(job).read()


STREAM_SNAPSHOT_SQL = f"""
SELECT category, count(*) OVER w AS n_ticks, avg(price) OVER w AS mean_price,
       seq AS last_seq, price AS last_price, ts AS last_ts
FROM {VALID_TICKS}
WINDOW w AS (PARTITION BY category)
QUALIFY seq = max(seq) OVER w"""


def stream_sliding_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain mean prices over five-minute sliding windows with a one-minute slide.

    Late ticks update earlier windows. Returns the final row for each category and non-empty window.
    """
    job = TableReplay(spark, data_dir, "ticks", in_order=False).through(
        aggregates.start_sliding_means
    )
    return aggregates.get_window_table(job).read()


STREAM_SLIDING_MEAN_SQL = f"""
SELECT category, date_trunc('minute', ts) - to_minutes(age) AS window_start, count(*) AS n_ticks,
       avg(price) AS mean_price, min(price) AS low_price, max(price) AS high_price
FROM (SELECT *, unnest(range(5)) AS age FROM {TIMESTAMPED_TICKS})
GROUP BY 1, 2"""


def stream_closed_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit final aggregates once per one-minute window, using a ten-minute watermark.

    Intended for append-only consumers. A window closes once any tick's event time is ten minutes
    past the window end. Ticks for closed windows are quarantined, and open windows emit no rows.
    """
    job = TableReplay(spark, data_dir, "ticks").through(tick_state.start_closed_minutes)
    return tick_state.get_minute_table(job).read()


def stream_drop_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the tick stream, keeping the first arrival of each tick.

    Ticks are duplicates if product, side, price, size and timestamp match (null-safe), regardless
    of how far apart they arrive. No other filtering is applied.
    """
    job = TableReplay(spark, data_dir, "ticks").through(aggregates.start_replay_filter)
    return aggregates.get_deduplicated_table(job).read()


STREAM_DROP_REPLAYS_SQL = """
SELECT seq, product_id, side, price, level_size, ts
FROM ticks
QUALIFY seq = min(seq) OVER (PARTITION BY product_id, side, price, level_size, ts)"""


def stream_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a price deviates by more than 5% from the average of the previous ten.

    Each alert is appended once as a single row. A category's first ten ticks never trigger alerts.
    """
    job = TableReplay(spark, data_dir, "ticks").through(tick_state.start_spike_alerts)
    return tick_state.get_alert_table(job).read()


STREAM_SPIKE_ALERTS_SQL = f"""
SELECT seq, category, ts, price, avg(price) OVER w AS prior_average
FROM {VALID_TICKS}
WINDOW w AS (PARTITION BY category ORDER BY seq ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER w = 10 AND abs(price - prior_average) > 0.05 * abs(prior_average)"""


def stream_series_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a per-category running mean that resets after 30 minutes of inactivity.

    The reset excludes stale prices from the mean. The gap is measured in event time, so replays are
    deterministic. ``run_start_seq`` identifies the run that each tick belongs to.
    """
    job = TableReplay(spark, data_dir, "ticks").through(tick_state.start_expiring_means)
    return tick_state.get_run_table(job).read().drop("newest_ts")


STREAM_SERIES_EXPIRY_SQL = f"""
WITH marked AS (
    SELECT *, coalesce(ts > max(ts) OVER w + INTERVAL 30 MINUTE, true) AS opens
    FROM {TIMESTAMPED_TICKS}
    WINDOW w AS (PARTITION BY category ORDER BY seq
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
runs AS (
    SELECT *, max(seq) FILTER (opens) OVER (PARTITION BY category ORDER BY seq) AS run_start_seq
    FROM marked)
SELECT seq, category, run_start_seq, row_number() OVER w AS idx, avg(price) OVER w AS mean_price
FROM runs
WINDOW w AS (PARTITION BY run_start_seq ORDER BY seq)"""


def stream_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each category's ticks, starting a new session after a gap of more than one minute.

    Returns one row per session in its final state. A late tick may extend a session or merge two.
    """
    job = TableReplay(spark, data_dir, "ticks", in_order=False).through(
        tick_state.start_sessions
    )
    return tick_state.get_session_table(job).read()


STREAM_ACTIVITY_SESSIONS_SQL = f"""
SELECT category, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_ticks,
       avg(price) AS mean_price
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY category ORDER BY ts) AS burst
      FROM (SELECT *, ts > lag(ts) OVER (PARTITION BY category ORDER BY ts) + INTERVAL 60 SECOND
                      AS opens
            FROM {TIMESTAMPED_TICKS}))
GROUP BY category, burst"""
