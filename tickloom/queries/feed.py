"""Raw feed queries: tick ingestion, filtering and data quality checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.loading import quarantine_messages
from tickloom.jobs.series import log_snapshot
from tickloom.operators import feed, feed_health
from tickloom.operators.series import SERIES_COLUMNS
from tickloom.plans.reuse import stored
from tickloom.queries.shared_sql import (
    CHANGES,
    MESSAGES,
    UPDATES,
    logged_series_sql,
    parse_number_sql,
    parse_timestamp_sql,
)
from tickloom.sources.tables import read_for_parsing, read_table
from tickloom.sources.text_files import read_lines
from tickloom.sources.topics import FolderTopic
from tickloom.storage import create_scratch_folder
from tickloom.streaming.ingest import start_ingest, read_lines_with_lineage
from tickloom.streaming.job import StreamJob
from tickloom.streaming.replay import TableReplay


def feed_to_tick_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a folder of tick files, one line per price change.

    Returns each output ``line`` with its source message's ``seq`` and its ``pos`` in that message.
    Numeric values are not validated; a malformed change quarantines the entire message.
    """
    job = _ingest_to_tick_files(spark, data_dir, traced=True)
    return read_lines_with_lineage(job, job.folder / "ticks")


FEED_TO_TICK_FILE_SQL = f"SELECT seq, pos, line FROM {CHANGES}"


def feed_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed to the tick topic, one record per price change.

    Returns the records as stored in the topic, tagged with ``seq`` and ``pos`` so that a consumer
    can restore the feed order. All products are published, without a cap.
    """
    topic = FolderTopic(create_scratch_folder(spark, "topic"))
    TableReplay(spark, data_dir, "feed_messages").through(
        lambda stream, job: start_ingest(stream, job, "topic", topic)
    )
    return topic.read().select("seq", "pos", "record_value")


FEED_TO_TOPIC_SQL = f"SELECT seq, pos, encode(line) AS record_value FROM {CHANGES}"


def feed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten a recorded feed in batch mode into one row of string fields per price change."""
    decoded_df = feed.decode_messages(_read_messages(spark, data_dir))
    return feed.flatten_updates(feed.filter_valid_updates(decoded_df))


FEED_CHANGES_SQL = f"""
SELECT seq, pos, msg_type, product_id, side, price, size, tick_time FROM {CHANGES}"""


def feed_to_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed into tick files, read them in order, and return each category's final row.

    This runs the end-to-end offline pipeline, whose two jobs exchange only plain text.
    """
    job = _ingest_to_tick_files(spark, data_dir)
    lines_df = read_lines(spark, (job.folder / "ticks").path)
    snapshot_df = log_snapshot(
        lines_df, job.folder / "results", job.folder / "line_quarantine"
    )
    return snapshot_df.select("category", "tick_time", *SERIES_COLUMNS)


FEED_TO_SNAPSHOT_SQL = f"""
WITH landed AS (
    SELECT seq, pos, product_id || '-' || side AS category, {parse_number_sql("price")} AS price, tick_time
    FROM {CHANGES}
    WHERE product_id != '' AND side != '' AND {parse_number_sql("price")} IS NOT NULL)
SELECT category, tick_time, idx, mean_price, components, moving_average
FROM {logged_series_sql("landed", "seq, pos")}
QUALIFY idx = max(idx) OVER (PARTITION BY category)"""


def subscription_filter(
    spark: SparkSession, data_dir: str, products: Sequence[str] = feed.DEFAULT_PRODUCTS
) -> DataFrame:
    """Filter the feed to level-2 messages for the subscribed products.

    Updates and snapshots keep their original payloads, so the result can be replayed as the feed
    of a smaller subscription.
    """
    subscribed_df = feed.filter_subscribed_messages(
        feed.parse_messages(_read_messages(spark, data_dir)), products
    )
    return subscribed_df.select("seq", "msg_type", "product_id", "payload")


SUBSCRIPTION_FILTER_SQL = f"""
SELECT seq, msg_type, product_id, payload
FROM {MESSAGES}
WHERE msg_type IN ('l2update', 'snapshot') AND product_id IN ('ETH-USD', 'ETH-EUR')"""


def ingest_cap(
    spark: SparkSession, data_dir: str, cap: int = feed.DEFAULT_CAP
) -> DataFrame:
    """Flag the updates included in a capture that stops after ``cap`` changes.

    Returns one row per valid update. An update is ``admitted`` if the number of preceding changes,
    ``rows_before``, is below ``cap``, so a message is never split.
    """
    updates_df = feed.filter_valid_updates(
        feed.decode_messages(_read_messages(spark, data_dir))
    )
    change_counts_df = stored(
        feed.with_change_count(updates_df).select("seq", "n_changes")
    )
    return feed.with_cap_status(change_counts_df, cap)


INGEST_CAP_SQL = f"""
SELECT seq, len(changes) AS n_changes,
       (sum(n_changes) OVER (ORDER BY seq) - n_changes)::BIGINT AS rows_before,
       rows_before < 741023 AS admitted
FROM {UPDATES}
WHERE good_header AND good_changes"""


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the messages that cannot be ingested, each with a rejection reason.

    ``not_object`` means the payload is not a single JSON object. An update gets ``bad_header`` or
    ``bad_changes`` if a field is missing, is not a string, or would break the tick line format.
    """
    return quarantine_messages(
        _read_messages(spark, data_dir), create_scratch_folder(spark, "quarantine")
    )


FEED_QUARANTINE_SQL = f"""
SELECT seq, 'not_object' AS reason, payload FROM {MESSAGES} WHERE message IS NULL
UNION ALL
SELECT seq, if(good_header, 'bad_changes', 'bad_header'), payload
FROM {UPDATES}
WHERE NOT (good_header AND good_changes)"""


def feed_type_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's messages and bytes per hour and message type.

    All messages are included, so the result shows how much traffic ingestion skips.
    """
    return feed_health.count_messages_by_type(_read_messages(spark, data_dir))


FEED_TYPE_CENSUS_SQL = f"""
SELECT date_trunc('hour', received_at) AS hour_start,
       if(message IS NULL, '(invalid)', coalesce(msg_type, '(untyped)')) AS msg_type,
       count(*) AS n_messages, sum(strlen(payload))::BIGINT AS n_bytes,
       max(strlen(payload)) AS max_bytes
FROM {MESSAGES}
GROUP BY 1, 2"""


def feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure update latency from the exchange to the recorder, per product and hour.

    Latencies are in microseconds, and can be negative if the recorder's clock was behind. The
    median and 99th percentile are exact observed values, without interpolation.
    """
    return feed_health.compute_update_latency(_read_messages(spark, data_dir))


FEED_LATENCY_SQL = f"""
SELECT product_id, hour_start, len(delays) AS n_messages,
       delays[(n_messages + 1) // 2] AS median_micros,
       delays[(99 * n_messages + 99) // 100] AS p99_micros, delays[-1] AS max_micros
FROM (SELECT product_id, date_trunc('hour', received_at) AS hour_start,
             list_sort(list(epoch_us(received_at) - epoch_us(sent_at))) AS delays
      FROM (SELECT *, {parse_timestamp_sql("tick_time")} AS sent_at FROM {MESSAGES})
      WHERE msg_type = 'l2update' AND product_id IS NOT NULL AND sent_at IS NOT NULL
      GROUP BY 1, 2)"""


def feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages: gaps of more than one minute between consecutive messages.

    Returns one row per outage, from the last message before it to the first one after.
    """
    return feed_health.find_feed_gaps(read_table(spark, data_dir, "feed_messages"))


FEED_SILENCES_SQL = """
SELECT *, epoch_us(silent_until) - epoch_us(silent_from) AS gap_micros
FROM (SELECT lag(received_at) OVER (ORDER BY received_at) AS silent_from,
             received_at AS silent_until
      FROM feed_messages)
WHERE gap_micros > 60000000"""


def feed_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate updates in the feed, which the series does not deduplicate.

    Returns one row per duplicated payload, with its first ``seq``, duplicate count and time span.
    """
    return feed_health.find_duplicate_updates(_read_messages(spark, data_dir))


FEED_RESENDS_SQL = f"""
SELECT min(seq) AS first_seq, product_id, count(*) - 1 AS n_resent,
       epoch_us(max(received_at)) - epoch_us(min(received_at)) AS span_micros
FROM {MESSAGES}
WHERE msg_type = 'l2update'
GROUP BY product_id, payload
HAVING n_resent > 0"""


def subscription_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscribed products with no ticks, and products with ticks but no subscription.

    Returns one row per product that has a level-2 subscription or any tick, even an invalid one.
    """
    subscriptions_df = read_table(spark, data_dir, "subscriptions")
    return feed_health.check_subscription_coverage(
        subscriptions_df, read_table(spark, data_dir, "ticks")
    )


SUBSCRIPTION_COVERAGE_SQL = """
SELECT product_id,
       CASE WHEN n IS NULL THEN 'silent' WHEN asked THEN 'ok' ELSE 'unrequested' END AS status,
       coalesce(n, 0) AS n_ticks, last_ts
FROM (SELECT DISTINCT product_id, true AS asked FROM subscriptions WHERE channel = 'level2')
FULL JOIN (SELECT product_id, count(*) AS n, max(ts) AS last_ts
           FROM ticks WHERE product_id IS NOT NULL GROUP BY 1) USING (product_id)"""


def _ingest_to_tick_files(
    spark: SparkSession, data_dir: str, traced: bool = False
) -> StreamJob:
    return TableReplay(spark, data_dir, "feed_messages").through(
        lambda stream, job: start_ingest(
            stream, job, "file", job.folder / "ticks", traced=traced
        )
    )


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "feed_messages")
