"""Feed and topic health metrics: message counts, latency, gaps, duplicates, offsets and coverage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import (
    MICROS_PER_MINUTE,
    micros_between,
    truncate_to_period,
    normalize_iso_timestamp,
    valid_time,
)
from tickloom.operators.feed import UPDATE_TYPE, parse_messages
from tickloom.plans import ordered
from tickloom.plans.grouping import join_lookup
from tickloom.plans.reuse import stored, with_columns_once

LEVEL2_CHANNEL = "level2"


def count_messages_by_type(messages: DataFrame) -> DataFrame:
    """Count messages and bytes per hour and type, falling back to ``(untyped)`` or ``(invalid)``."""
    return (
        parse_messages(messages)
        .select(
            truncate_to_period("received_at", 60).alias("hour_start"),
            F.expr(
                "IF(is_object, nvl(msg_type, '(untyped)'), '(invalid)') AS msg_type"
            ),
            F.expr("bigint(octet_length(payload)) AS bytes"),
        )
        .groupBy("hour_start", "msg_type")
        .agg(
            F.expr("count(*) AS n_messages"),
            F.expr("sum(bytes) AS n_bytes"),
            F.expr("max(bytes) AS max_bytes"),
        )
    )


def compute_update_latency(messages: DataFrame) -> DataFrame:
    """Compute the exact median, 99th percentile and maximum update latency per product and hour.

    Percentiles come from a cumulative count to avoid collecting an hour's latencies into a list.
    """
    updates = parse_messages(messages).filter(
        f"msg_type = '{UPDATE_TYPE}' AND product_id IS NOT NULL"
    )
    keys = ["product_id", "hour_start"]
    latency_counts = stored(
        with_columns_once(
            updates, sent_at=valid_time(normalize_iso_timestamp(F.col("time")))
        )
        .filter("sent_at IS NOT NULL")
        .withColumn("hour_start", truncate_to_period("received_at", 60))
        .groupBy(
            *keys, micros_between(F.col("sent_at"), F.col("received_at")).alias("delay")
        )
        .agg(F.expr("count(*) AS n"))
    )
    cumulative_count = ordered.cumulative("sum", "n")
    total_count = ordered.overall("sum", "n")
    ranked = ordered.scan(
        latency_counts, keys, ["delay"], reached=cumulative_count, total=total_count
    )
    return ranked.groupBy(*keys).agg(
        F.expr("sum(n) AS n_messages"),
        F.expr("min(delay) FILTER (WHERE 2 * reached >= total) AS median_micros"),
        F.expr("min(delay) FILTER (WHERE 100 * reached >= 99 * total) AS p99_micros"),
        F.expr("max(delay) AS max_micros"),
    )


def find_feed_gaps(messages: DataFrame, minutes: int = 1) -> DataFrame:
    """Find gaps longer than ``minutes`` in which no message was received.

    Such a gap cannot fit in a period of that length, so only each period's first and last
    timestamps are needed.
    """
    periods = stored(
        messages.groupBy(
            truncate_to_period("received_at", minutes).alias("period")
        ).agg(
            F.expr("min(received_at) AS silent_until"),
            F.expr("max(received_at) AS latest"),
        )
    )
    return (
        ordered.scan(periods, [], ["period"], silent_from=ordered.lag("latest"))
        .select("silent_from", "silent_until")
        .withColumn(
            "gap_micros", micros_between(F.col("silent_from"), F.col("silent_until"))
        )
        .filter(f"gap_micros > {minutes * MICROS_PER_MINUTE}")
    )


def find_duplicate_updates(messages: DataFrame) -> DataFrame:
    """Find updates with identical payloads and the time between their first and last delivery.

    Payloads are compared by SHA-256 hash to avoid shuffling the full text.
    """
    return (
        parse_messages(messages)
        .filter(f"msg_type = '{UPDATE_TYPE}'")
        .groupBy("product_id", F.expr("unhex(sha2(payload, 256))"))
        .agg(
            F.expr("min(seq) AS first_seq"),
            F.expr("count(*) - 1 AS n_resent"),
            micros_between(F.min("received_at"), F.max("received_at")).alias(
                "span_micros"
            ),
        )
        .filter("n_resent > 0")
        .select("first_seq", "product_id", "n_resent", "span_micros")
    )


def audit_offsets(records: DataFrame) -> DataFrame:
    """Count missing offsets and redelivered records per topic partition.

    Offsets are packed into 64-bit bitmaps, which shrinks the shuffle 64-fold and avoids a sort.
    Each record also marks the next offset. An offset that is present but unmarked starts a
    contiguous range, and the number of gaps is the number of ranges minus one.
    """
    bit_mask = "shiftleft(1L, int(offset & 63))"
    bitmaps = (
        records.selectExpr("*", "explode(array(0, 1)) AS step")
        .withColumn("offset", F.expr("record_offset + step"))
        .groupBy("partition_id", F.expr("shiftright(offset, 6)"))
        .agg(
            F.expr("count_if(step = 0) AS deliveries"),
            F.expr("min(record_offset) AS low"),
            F.expr("max(record_offset) AS high"),
            F.expr(f"bit_or(IF(step = 0, {bit_mask}, 0)) AS present"),
            F.expr(f"bit_or(IF(step = 1, {bit_mask}, 0)) AS marked"),
            F.expr(
                f"bit_or(IF(step = 0 AND record_value IS NULL, {bit_mask}, 0)) AS valueless"
            ),
        )
    )
    return bitmaps.groupBy("partition_id").agg(
        F.expr("sum(bit_count(present)) AS n_records"),
        F.expr("sum(deliveries - bit_count(present)) AS n_redelivered"),
        F.expr("min(low) AS first_offset"),
        F.expr("max(high) AS last_offset"),
        F.expr("max(high) - min(low) + 1 - sum(bit_count(present)) AS n_missing"),
        F.expr("sum(bit_count(present & ~marked)) - 1 AS n_gaps"),
        F.expr("sum(bit_count(valueless)) AS n_null_values"),
    )


def check_subscription_coverage(
    subscriptions: DataFrame, ticks: DataFrame
) -> DataFrame:
    """Classify each product as ``ok``, ``silent`` (no ticks) or ``unrequested`` (not subscribed)."""
    subscribed = subscriptions.filter(f"channel = '{LEVEL2_CHANNEL}'").withColumn(
        "asked", F.lit(True)
    )
    received = ticks.filter("product_id IS NOT NULL").withColumn("asked", F.lit(False))
    status = "CASE WHEN every(asked) THEN 'silent' WHEN any(asked) THEN 'ok' ELSE 'unrequested' END"
    return (
        received.unionByName(subscribed, allowMissingColumns=True)
        .groupBy("product_id")
        .agg(
            F.expr(f"{status} AS status"),
            F.expr("count_if(NOT asked) AS n_ticks"),
            F.expr("max(ts) AS last_ts"),
        )
    )


def deliveries(
    records: DataFrame, start_offsets: DataFrame, received: DataFrame
) -> DataFrame:
    """Summarize the ``records`` that a consumer skipped and ``received``, per topic partition.

    ``start_offsets`` holds the exclusive starting offset, ``joined_after``, of each partition that
    was not consumed from the beginning.
    """
    skipped = (
        join_lookup(
            records.select("partition_id", "record_offset"),
            start_offsets,
            ["partition_id"],
            "left",
        )
        .groupBy("partition_id", "joined_after")
        .agg(
            F.expr(
                "count(DISTINCT IF(record_offset <= joined_after, record_offset, NULL))"
            )
        )
        .toDF("partition_id", "joined_after", "n_skipped")
    )
    delivered = received.groupBy("partition_id").agg(
        F.expr("count(*) AS n_received"),
        F.expr("sum(length(record_value)) AS n_bytes"),
        F.expr("min(record_offset) AS first_offset"),
        F.expr("max(record_offset) AS last_offset"),
    )
    return skipped.join(delivered, "partition_id", "left").fillna(
        0, ["n_received", "n_bytes"]
    )
