"""Order book queries: current state, historical state and price level lifecycles."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import book, feed_books
from tickloom.queries.shared_sql import (
    CHANGES,
    MESSAGES,
    json_string_sql,
    parse_number_sql,
)
from tickloom.sources.tables import read_for_parsing, read_ticks
from tickloom.streaming.replay import TableReplay
from tickloom.streaming.tick_state import standing_levels, start_book

BOOK_TICKS = """(
    SELECT *, lag(level_size, 1, 0) OVER w AS previous_size, lead(ts) OVER w AS next_ts
    FROM ticks
    WHERE product_id IS NOT NULL AND ts IS NOT NULL AND side IN ('buy', 'sell')
      AND isfinite(price) AND price > 0 AND isfinite(level_size) AND level_size >= 0
    WINDOW w AS (PARTITION BY product_id, side, price ORDER BY ts, seq))"""

SNAPSHOTS = f"""(
    SELECT seq, product_id, message
    FROM {MESSAGES}
    WHERE msg_type = 'snapshot' AND product_id IS NOT NULL
      AND json_type(message, '$.bids') = 'ARRAY' AND json_type(message, '$.asks') = 'ARRAY')"""

ENTRIES = f"""(
    WITH sides AS (
        SELECT *, 'buy' AS side, json_extract(message, '$.bids[*]') AS quotes FROM {SNAPSHOTS}
        UNION ALL
        SELECT *, 'sell', json_extract(message, '$.asks[*]') FROM {SNAPSHOTS}),
    texts AS (
        SELECT seq, pos, product_id, side, {json_string_sql("entry", "$[0]")} AS price_text,
               {json_string_sql("entry", "$[1]")} AS size_text
        FROM (SELECT seq, product_id, side, unnest(quotes) AS entry,
                     unnest(range(len(quotes))) AS pos
              FROM sides)
        UNION ALL
        SELECT seq, pos, product_id, side, price, size FROM {CHANGES})
    SELECT *, {parse_number_sql("price_text")} AS price, {parse_number_sql("size_text")} AS size
    FROM texts
    WHERE side IN ('buy', 'sell') AND price IS NOT NULL AND size IS NOT NULL)"""


def _period_end_books_sql(unit: str) -> str:
    """Build SQL for the active levels at the end of each ``unit`` in which a product has ticks."""
    return f"""(
    SELECT active.product_id, period, side, price, level_size
    FROM (SELECT DISTINCT product_id, date_trunc('{unit}', ts) AS period
          FROM {BOOK_TICKS}) AS active
    LEFT JOIN (SELECT *, date_trunc('{unit}', ts) AS since,
                      coalesce(date_trunc('{unit}', next_ts), 'infinity') AS until
               FROM {BOOK_TICKS} WHERE level_size > 0) AS stay
      ON stay.product_id = active.product_id AND since <= period AND period < until)"""


def feed_book_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each product's current book from its latest snapshot and subsequent updates.

    Returns one row per active level. Prices are compared numerically, regardless of formatting.
    """
    return feed_books.build_current_books(
        read_for_parsing(spark, data_dir, "feed_messages")
    )


FEED_BOOK_REBUILD_SQL = f"""
SELECT product_id, side, price, last(size ORDER BY seq, pos) AS level_size
FROM {ENTRIES}
LEFT JOIN (SELECT product_id, max(seq) AS reset_seq FROM {SNAPSHOTS} GROUP BY 1) USING (product_id)
WHERE coalesce(seq >= reset_seq, true)
GROUP BY 1, 2, 3
HAVING level_size > 0"""


def snapshot_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each snapshot with the book built from earlier messages to detect message loss.

    Returns one row per snapshot in ``book_messages``. Counts are null for a product's first
    snapshot, which has no prior book.
    """
    return feed_books.reconcile_snapshots(
        read_for_parsing(spark, data_dir, "book_messages")
    )


SNAPSHOT_RECONCILIATION_SQL = f"""
WITH feed_messages AS (FROM book_messages),
snapshots AS (
    SELECT seq AS snapshot_seq, product_id,
           lag(seq) OVER (PARTITION BY product_id ORDER BY seq) AS previous_snapshot_seq
    FROM {SNAPSHOTS}),
entries AS {ENTRIES},
in_snapshot AS (
    SELECT seq AS snapshot_seq, side, price, last(size ORDER BY pos) AS listed
    FROM entries
    GROUP BY 1, 2, 3
    HAVING listed > 0),
in_book AS (
    SELECT snapshot_seq, side, price, last(size ORDER BY seq, pos) AS built
    FROM entries
    ASOF JOIN snapshots ON entries.product_id = snapshots.product_id AND seq < snapshot_seq
    GROUP BY 1, 2, 3
    HAVING built > 0),
compared AS (
    SELECT snapshot_seq, count(*) FILTER (listed = built) AS n_agreed,
           count(*) FILTER (listed != built) AS n_resized,
           count(listed) FILTER (built IS NULL) AS n_missed,
           count(built) FILTER (listed IS NULL) AS n_stale
    FROM snapshots
    LEFT JOIN (FROM in_snapshot FULL JOIN in_book USING (snapshot_seq, side, price))
        USING (snapshot_seq)
    WHERE previous_snapshot_seq IS NOT NULL
    GROUP BY 1)
SELECT * FROM snapshots LEFT JOIN compared USING (snapshot_seq)"""


def trades_with_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trade to the best bid and ask as of its arrival.

    Returns one row per ticker message in ``book_messages``. Crossed books are not corrected, and an
    empty side yields null. This is the basis for trade side classification and slippage analysis.
    """
    return feed_books.join_trades_to_quotes(
        read_for_parsing(spark, data_dir, "book_messages")
    )


TRADES_WITH_QUOTES_SQL = f"""
WITH feed_messages AS (FROM book_messages),
trades AS (
    SELECT seq, product_id, {parse_number_sql("price")} AS trade_price
    FROM (SELECT *, {json_string_sql("message", "$.price")} AS price FROM {MESSAGES})
    WHERE msg_type = 'ticker' AND product_id IS NOT NULL AND trade_price IS NOT NULL),
stays AS (
    SELECT entry.product_id, side, price, size, entry.seq AS since,
           least(reset.seq, lead(entry.seq) OVER w, 9223372036854775807) AS until
    FROM {ENTRIES} AS entry
    ASOF LEFT JOIN {SNAPSHOTS} AS reset
        ON entry.product_id = reset.product_id AND entry.seq < reset.seq
    WINDOW w AS (PARTITION BY entry.product_id, side, price ORDER BY entry.seq, pos))
SELECT seq, trades.product_id, trade_price, max(price) FILTER (side = 'buy') AS best_bid,
       min(price) FILTER (side = 'sell') AS best_ask
FROM trades
LEFT JOIN (FROM stays WHERE size > 0) AS stay
    ON stay.product_id = trades.product_id AND since < seq AND seq < until
GROUP BY 1, 2, 3"""


def top_of_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's best bid and ask at the end of every minute in which it has ticks.

    A level is active until a size of 0 removes it. An empty side yields null, and crossed books are
    not corrected.
    """
    return book.get_best_quotes(read_ticks(spark, data_dir))


TOP_OF_BOOK_SQL = f"""
SELECT product_id, period AS minute_start,
       max(price) FILTER (side = 'buy') AS best_bid,
       arg_max(level_size, price) FILTER (side = 'buy') AS bid_size,
       min(price) FILTER (side = 'sell') AS best_ask,
       arg_min(level_size, price) FILTER (side = 'sell') AS ask_size
FROM {_period_end_books_sql("minute")}
GROUP BY 1, 2"""


def hourly_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's hourly bid-ask spread, and count its crossed and one-sided minutes."""
    return book.compute_quoted_spreads(read_ticks(spark, data_dir))


HOURLY_SPREADS_SQL = f"""
SELECT product_id, date_trunc('hour', minute_start) AS hour_start, count(*) AS n_minutes,
       count(*) FILTER (bps IS NULL) AS n_one_sided, count(*) FILTER (bps <= 0) AS n_crossed,
       avg(bps) FILTER (bps > 0) AS mean_spread_bps, max(bps) FILTER (bps > 0) AS widest_spread_bps
FROM (SELECT *, 10000 * (best_ask - best_bid) / ((best_ask + best_bid) / 2) AS bps
      FROM ({TOP_OF_BOOK_SQL}))
GROUP BY 1, 2"""


def book_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten levels per side, with cumulative size, at the end of every active hour.

    ``cumulative_size`` is the total size available at that level's price or better.
    """
    return book.compute_hourly_depth(read_ticks(spark, data_dir))


BOOK_DEPTH_SQL = f"""
SELECT product_id, period AS hour_start, side, (row_number() OVER w)::INT AS level_rank,
       price, level_size, sum(level_size) OVER w AS cumulative_size
FROM {_period_end_books_sql("hour")}
WHERE side IS NOT NULL
WINDOW w AS (PARTITION BY product_id, period, side ORDER BY if(side = 'buy', -price, price))
QUALIFY level_rank <= 10"""


def level_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lifetime of each price level in the book, from placement to removal.

    Returns one row per lifetime; ``closed_at`` is null for a level that is still active.
    """
    return book.compute_level_lifetimes(read_ticks(spark, data_dir))


LEVEL_LIFETIMES_SQL = f"""
SELECT first(seq ORDER BY ts, seq) AS open_seq, product_id, side, price, min(ts) AS opened_at,
       min(ts) FILTER (level_size = 0) AS closed_at, count(*) FILTER (level_size > 0) AS n_sizes
FROM (SELECT *, count(*) FILTER (level_size > 0 AND previous_size = 0) OVER w AS life
      FROM {BOOK_TICKS}
      WINDOW w AS (PARTITION BY product_id, side, price ORDER BY ts, seq))
WHERE life > 0
GROUP BY product_id, side, price, life"""


def book_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the size added to and withdrawn from each side of each book per minute.

    Ticks report a level's total size, so deltas are computed against its previous size.
    """
    return book.compute_size_flow(read_ticks(spark, data_dir))


BOOK_FLOW_SQL = f"""
SELECT product_id, side, date_trunc('minute', ts) AS minute_start,
       sum(greatest(level_size - previous_size, 0)) AS added_size,
       sum(greatest(previous_size - level_size, 0)) AS withdrawn_size
FROM {BOOK_TICKS}
GROUP BY 1, 2, 3"""


def stream_book_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an order book table from the tick stream by upserting and deleting levels.

    Returns one row per active level. Updates are ordered by exchange time, so a late-arriving tick
    cannot overwrite a newer one.
    """
    return standing_levels(
        TableReplay(spark, data_dir, "ticks", in_order=False).through(start_book)
    )


STREAM_BOOK_UPSERT_SQL = f"""
SELECT product_id, side, price, level_size, ts AS last_ts, seq AS last_seq
FROM {BOOK_TICKS}
WHERE next_ts IS NULL AND level_size > 0"""
