"""Tick topic queries: series (standalone, with live ingest or backfilled), dumps and audits."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.feed_health import deliveries, audit_offsets
from tickloom.operators.series import SERIES_COLUMNS
from tickloom.operators.tick_lines import decode_records
from tickloom.plans.grouping import join_lookup
from tickloom.queries.shared_sql import (
    CHANGES,
    LINE_TICKS,
    logged_series_sql,
    parse_number_sql,
)
from tickloom.sources.tables import read_for_parsing, read_table
from tickloom.sources.topics import RECORD_KEYS, FolderTopic
from tickloom.storage import create_scratch_folder
from tickloom.streaming import series
from tickloom.streaming.ingest import POLL_SECONDS, read_dump, start_dump, start_ingest
from tickloom.streaming.job import StreamJob
from tickloom.streaming.live import LiveSeries
from tickloom.streaming.replay import TableReplay

# Midpoint of a standard two-day capture.
MIDWAY = "2024-03-10 12:00:00"

RECORDS = """(
    SELECT *, try(decode(record_value)) AS value_text
    FROM (SELECT DISTINCT partition_id, record_offset, appended_at, record_value
          FROM topic_records))"""

RECORD_TICKS = f"""(
    SELECT appended_at, partition_id, record_offset, f[2] || '-' || f[3] AS category,
           {parse_number_sql("f[4]")} AS price, f[6] AS tick_time
    FROM (SELECT *, string_split(value_text, ',') AS f FROM {RECORDS})
    WHERE len(f) = 6 AND f[2] != '' AND f[3] != '' AND price IS NOT NULL
      AND {parse_number_sql("f[5]")} IS NOT NULL)"""

CHANGE_TICKS = f"""(
    SELECT seq, pos, product_id || '-' || side AS category, {parse_number_sql("price")} AS price, tick_time
    FROM {CHANGES}
    WHERE product_id != '' AND side != '' AND {parse_number_sql("price")} IS NOT NULL
      AND {parse_number_sql("size")} IS NOT NULL)"""


def topic_series_stream(
    spark: SparkSession, data_dir: str, echo: bool = True
) -> DataFrame:
    """Consume the topic from the earliest offset and emit one series row per record.

    Records are ordered by broker timestamp, partition and offset. Redelivered records are
    deduplicated, and records that do not match the six-field schema are quarantined.
    """
    job = TableReplay(spark, data_dir, "topic_records").through(
        lambda records, job: series.start_topic_series(
            records, job, job.folder / "results"
        ),
        echo=echo,
    )
    series_df = series.get_series_table(job).read()
    return series_df.select(*RECORD_KEYS, "category", "tick_time", *SERIES_COLUMNS)


TOPIC_SERIES_STREAM_SQL = f"""
SELECT partition_id, record_offset, category, tick_time, idx, mean_price, components, moving_average
FROM {logged_series_sql(RECORD_TICKS, "appended_at, partition_id, record_offset")}"""


def live_feed_series(
    spark: SparkSession, data_dir: str, echo: bool = True
) -> DataFrame:
    """Ingest the raw feed into the topic while concurrently computing the series from it.

    Returns one row per valid change, keyed by its original ``seq`` and ``pos`` in the feed.
    """
    feed = TableReplay(spark, data_dir, "feed_messages")
    folder = create_scratch_folder(spark, "live")
    topic = FolderTopic(folder / "topic")
    results = folder / "results"
    with LiveSeries(
        feed.stream, topic, folder, results, poll_seconds=0.1, echo=echo
    ) as live:
        for _ in feed.deliveries():
            live.catch_up()
    return live.series.read().select(
        "seq", "pos", "category", "tick_time", *SERIES_COLUMNS
    )


LIVE_FEED_SERIES_SQL = f"""
SELECT seq, pos, category, tick_time, idx, mean_price, components, moving_average
FROM {logged_series_sql(CHANGE_TICKS, "seq, pos")}"""


def producer_handover(
    spark: SparkSession, data_dir: str, handover: str = MIDWAY
) -> DataFrame:
    """Cut over to a new producer on the same topic while a single consumer keeps its state.

    The first producer publishes the messages received before ``handover``. The second shares no
    state with it and publishes the rest. Returns one row per producer and category, with the tick
    count and the series values as of that producer's last tick.
    """
    folder = create_scratch_folder(spark, "handover")
    topic = FolderTopic(folder / "topic", batches_per_read=1)
    consumer = StreamJob(folder / "consumer", echo=False)

    def produce_and_consume(predicate: Column) -> int:
        producer = TableReplay(spark, data_dir, "feed_messages").through(
            lambda messages, job: start_ingest(
                messages.filter(predicate), job, "topic", topic
            )
        )
        records = topic.stream(consumer.folder)
        consumer.drain(series.start_topic_series(records, consumer, folder / "results"))
        return producer.producer_id()

    before_handover = F.col("received_at") < F.lit(handover).cast("timestamp_ntz")
    producer_ids = F.lit(
        [produce_and_consume(before_handover), produce_and_consume(~before_handover)]
    )
    producer_no = F.array_position(producer_ids, F.col("producer")).cast("int")
    return (
        series.get_series_table(consumer)
        .read()
        .groupBy(producer_no.alias("producer_no"), "category")
        .agg(
            F.expr("count(*) AS n_new"),
            F.expr("max(idx) AS idx"),
            F.expr("max_by(mean_price, idx) AS mean_price"),
            F.expr("max_by(moving_average, idx) AS moving_average"),
        )
    )


PRODUCER_HANDOVER_SQL = f"""
WITH published AS (
    SELECT *, if(received_at < '{MIDWAY}', 1, 2) AS producer_no
    FROM {CHANGE_TICKS} JOIN feed_messages USING (seq))
SELECT producer_no, category, count(*) OVER own AS n_new, idx, mean_price, moving_average
FROM {logged_series_sql("published", "producer_no, seq, pos")}
WINDOW own AS (PARTITION BY producer_no, category)
QUALIFY idx = max(idx) OVER own"""


def backfill_then_live_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each category's state from the tick files, then update it from the topic.

    This bootstraps a live job with historical data. Returns the final state, one row per category;
    ``n_backfilled`` is the number of ticks that came from the files.
    """
    history = read_for_parsing(spark, data_dir, "tick_lines")
    job = TableReplay(spark, data_dir, "topic_records").through(
        lambda records, job: series.start_backfilled_snapshot(records, job, history)
    )
    return (
        series.get_state_table(job)
        .read()
        .select("category", "n_backfilled", *SERIES_COLUMNS)
    )


BACKFILL_THEN_LIVE_SNAPSHOT_SQL = f"""
WITH files_then_topic AS (FROM {LINE_TICKS} UNION ALL BY NAME FROM {RECORD_TICKS})
SELECT category, count(line_id) OVER (PARTITION BY category) AS n_backfilled,
       idx, mean_price, components, moving_average
FROM {logged_series_sql("files_then_topic", "line_id, appended_at, partition_id, record_offset")}
QUALIFY idx = max(idx) OVER (PARTITION BY category)"""


def topic_raw_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll the topic once a second and append its raw records to a text dump.

    Returns the dump as read back: one row per distinct record, with its bytes and, if they are
    valid UTF-8, its text.
    """
    dump_folder = create_scratch_folder(spark, "dump")
    TableReplay(spark, data_dir, "topic_records").through(
        lambda records, job: start_dump(records, job, dump_folder), POLL_SECONDS
    )
    return read_dump(dump_folder)


TOPIC_RAW_DUMP_SQL = f"SELECT * FROM {RECORDS}"


def topic_tail_from_end(
    spark: SparkSession,
    data_dir: str,
    join_time: str = MIDWAY,
    start: str = "latest",
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Subscribe at the latest offsets, dump new records, and report delivery stats per partition.

    Each partition is preloaded up to its last record before ``join_time``. A consumer configured
    with the reader ``properties`` subscribes and stops, then resumes once the rest are appended.
    """
    folder = create_scratch_folder(spark, "tail")
    topic = FolderTopic(folder / "topic", start, properties or {})
    consumer = StreamJob(folder / "consumer")
    dump_folder = folder / "dump"

    records = read_table(spark, data_dir, "topic_records")
    prior_records = records.filter(
        F.col("appended_at") < F.lit(join_time).cast("timestamp_ntz")
    )
    end_offsets = prior_records.groupBy("partition_id").agg(
        F.expr("max(record_offset) AS end")
    )
    joined_df = join_lookup(records, end_offsets, ["partition_id"], "left")
    is_preloaded = F.expr("(record_offset <= end) IS TRUE")
    for batch_id, predicate in enumerate((is_preloaded, ~is_preloaded)):
        topic.append(0, batch_id, joined_df.filter(predicate).drop("end"))
        consumer.drain(start_dump(topic.stream(consumer.folder), consumer, dump_folder))
    return deliveries(
        topic.read(), topic.joined_after(consumer.folder), read_dump(dump_folder)
    )


TOPIC_TAIL_FROM_END_SQL = f"""
SELECT partition_id, joined_after, count(*) FILTER (skipped) AS n_skipped,
       count(*) FILTER (NOT skipped) AS n_received,
       coalesce(sum(octet_length(record_value)) FILTER (NOT skipped), 0)::BIGINT AS n_bytes,
       min(record_offset) FILTER (NOT skipped) AS first_offset,
       max(record_offset) FILTER (NOT skipped) AS last_offset
FROM (SELECT *, coalesce(record_offset <= joined_after, false) AS skipped
      FROM (SELECT *, max(record_offset) FILTER (appended_at < '{MIDWAY}')
                      OVER (PARTITION BY partition_id) AS joined_after
            FROM {RECORDS}))
GROUP BY 1, 2"""


def topic_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct records rejected from the series, with the rejection reason."""
    decoded_df = decode_records(read_for_parsing(spark, data_dir, "topic_records"))
    columns = [*RECORD_KEYS, "reason", "record_value"]
    return decoded_df.filter("reason IS NOT NULL").select(*columns).distinct()


TOPIC_REJECTS_SQL = f"""
SELECT partition_id, record_offset,
       CASE WHEN record_value IS NULL THEN 'null_value'
            WHEN value_text IS NULL THEN 'not_utf8'
            WHEN value_text = '' THEN 'blank'
            WHEN len(f) < 6 THEN 'too_few_fields'
            WHEN f[2] = '' OR f[3] = '' THEN 'no_category'
            WHEN {parse_number_sql("f[4]")} IS NULL THEN 'bad_price'
            WHEN len(f) > 6 THEN 'too_many_fields'
            WHEN {parse_number_sql("f[5]")} IS NULL THEN 'bad_size' END AS reason,
       record_value
FROM (SELECT *, string_split(value_text, ',') AS f FROM {RECORDS})
WHERE reason IS NOT NULL"""


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each partition for offset gaps and redelivered records.

    ``n_missing`` counts the missing offsets between a partition's first and last offset, and
    ``n_gaps`` counts the contiguous ranges they form.
    """
    return audit_offsets(read_table(spark, data_dir, "topic_records"))


TOPIC_OFFSET_AUDIT_SQL = """
SELECT partition_id, count(*) AS n_records, sum(copies - 1)::BIGINT AS n_redelivered,
       min(record_offset) AS first_offset, max(record_offset) AS last_offset,
       coalesce(sum(step - 1), 0)::BIGINT AS n_missing, count(*) FILTER (step > 1) AS n_gaps,
       count(*) FILTER (valueless) AS n_null_values
FROM (SELECT partition_id, record_offset, count(*) AS copies, count(record_value) = 0 AS valueless,
             record_offset - lag(record_offset) OVER w AS step
      FROM topic_records
      GROUP BY 1, 2
      WINDOW w AS (PARTITION BY partition_id ORDER BY record_offset))
GROUP BY 1"""
