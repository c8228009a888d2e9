"""Ingest the raw feed, write its price changes as tick lines, and dump topics for inspection."""

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.text import decode_utf8
from tickloom.operators import feed
from tickloom.operators.screening import screened
from tickloom.plans.reuse import cached, run_concurrently
from tickloom.sinks.console import print_lines
from tickloom.sinks.files import write_lines
from tickloom.sources.arriving import Stream
from tickloom.sources.text_files import with_read_order, read_lines
from tickloom.sources.topics import RECORD_KEYS, ROWS_PER_TASK, Topic, with_stamps
from tickloom.storage import Folder
from tickloom.streaming.arrivals import LineCounter, RecordDeduplicator
from tickloom.streaming.job import StreamJob

TARGETS = ("file", "topic", "print")
POLL_SECONDS = 1.0

# Lineage location within a traced batch. Text readers skip paths with a leading underscore.
LINEAGE_PATH = "_trace/places"

BatchWriter = Callable[[int, DataFrame], None]


def start_ingest(
    messages: Stream,
    job: StreamJob,
    target: str,
    destination: Folder | Topic | None = None,
    products: Sequence[str] | None = None,
    cap: int | None = None,
    traced: bool = False,
) -> StreamingQuery:
    """Stream messages to ``target``: a tick folder, a topic, or the console (unparsed).

    ``messages`` holds either ``seq`` and ``payload`` rows or lines from incoming text files. If
    set, ``products`` filters by product and ``cap`` stops output once that many changes are written.
    Malformed messages go to the job's ``quarantine`` table. With ``traced``, tick files include
    lineage and can be read back with ``read_lines_with_lineage``.
    """
    if target not in TARGETS:
        raise ValueError(
            f"the target must be one of {', '.join(TARGETS)}, not {target!r}"
        )
    if target == "print":
        return job.start(
            messages, lambda batch_df, _: print_lines(_get_ordered_payloads(batch_df))
        )
    if not isinstance(destination, Folder if target == "file" else Topic):
        raise ValueError(f"the target {target!r} cannot write to {destination!r}")

    if target == "file":
        write_batch = _make_tick_file_writer(job, destination, traced)
    else:
        write_batch = partial(destination.publish, job.producer_id())
    counter = LineCounter(job)
    quarantine = job.table("quarantine")
    cap_state = job.tally("changes_seen")

    def apply_cap(updates: DataFrame, batch_id: int) -> DataFrame:
        counted = feed.with_change_count(updates)
        previous_count = cap_state.before(batch_id, changes=0)["changes"]
        (change_count,) = counted.selectExpr("nvl(sum(n_changes), 0)").first()
        cap_state.record(batch_id, changes=previous_count + change_count)
        return feed.with_cap_status(counted, cap, previous_count).filter("admitted")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        numbered = counter.numbered(batch_df, batch_id, "seq").withColumnRenamed(
            "line", "payload"
        )
        valid_columns = ["seq", "msg_type", "product_id", "time", "changes"]
        with screened(
            feed.decode_messages(numbered), valid_columns, ["seq", "payload"]
        ) as (valid, malformed):
            updates = valid.filter(F.col("msg_type") == feed.UPDATE_TYPE)
            if products is not None:
                updates = feed.filter_subscribed_messages(updates, products)
            if cap is not None:
                updates = apply_cap(updates, batch_id)
            run_concurrently(
                job.spark,
                lambda: write_batch(batch_id, feed.format_tick_lines(updates)),
                lambda: quarantine.append_if_any(batch_id, malformed),
            )

    return job.start(messages, process_batch)


def start_line_relay(lines: Stream, job: StreamJob, topic: Topic) -> StreamingQuery:
    """Publish each tick file line to the topic unchanged, with its line number as ``seq``."""
    counter = LineCounter(job)
    producer_id = job.producer_id()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stamped = counter.numbered(batch_df, batch_id).selectExpr(
            "line_id AS seq", "0 AS pos", "line"
        )
        topic.publish(producer_id, batch_id, stamped)

    return job.start(lines, process_batch)


def read_lines_with_lineage(job: StreamJob, folder: Folder) -> DataFrame:
    """Read each ``line`` of the job's tick files with its source ``seq`` and ``pos``."""
    spark, text_log = job.spark, job.text_log(folder)
    batch_paths = [text_log.of(batch_id).path for batch_id in text_log.batch_ids()]
    lines, order_by = with_read_order(read_lines(spark, batch_paths))
    lines_with_part = lines.selectExpr(
        "*",
        "split_part(file_name, '/', -2) AS batch",
        "bigint(split_part(split_part(file_name, '/', -1), '-', 2)) AS part",
    )
    row_index = (
        F.row_number().over(Window.partitionBy("batch", "part").orderBy(*order_by)) - 1
    )
    lineage = (
        spark.read.schema("seq bigint, pos int, place bigint")
        .parquet(*(f"{batch_path}/{LINEAGE_PATH}" for batch_path in batch_paths))
        .selectExpr("*", "split_part(_metadata.file_path, '/', -4) AS batch")
    )
    return (
        lines_with_part.withColumn("place", F.col("part") * ROWS_PER_TASK + row_index)
        .join(lineage, ["batch", "place"], "left")
        .select("seq", "pos", "line")
    )


def _make_tick_file_writer(job: StreamJob, folder: Folder, traced: bool) -> BatchWriter:
    """Return a writer of plain-text tick files that preserve arrival order when sorted by path."""
    text_log = job.text_log(folder)

    def write(lines: DataFrame, staging_folder: Folder) -> None:
        sorted_lines = lines.orderBy("seq", "pos")
        with cached(sorted_lines) if traced else nullcontext():
            write_lines(sorted_lines.select("line"), staging_folder)
            if traced:
                lineage = sorted_lines.selectExpr(
                    "seq", "pos", "monotonically_increasing_id() AS place"
                )
                lineage.write.parquet((staging_folder / LINEAGE_PATH).path)

    return lambda batch_id, lines: text_log.publish(batch_id, partial(write, lines))


def _get_ordered_payloads(messages: DataFrame) -> DataFrame:
    renamed = messages.withColumnsRenamed({"seq": "line_id", "payload": "line"})
    lines, order_by = with_read_order(renamed)
    return lines.orderBy(*order_by).select("line")


def start_dump(
    records: Stream, job: StreamJob, dump_folder: Folder | None = None
) -> StreamingQuery:
    """Append raw topic records to ``dump_folder`` as JSON Lines, or print them if it is None.

    Values are written as Base64, and also as text if valid UTF-8. A poll with no new records
    writes nothing.
    """
    deduplicator = RecordDeduplicator(job)
    text_log = job.text_log(dump_folder) if dump_folder else None

    def write_batch(batch_id: int, new_records: DataFrame) -> None:
        value_text = decode_utf8(F.col("record_value")).alias("value_text")
        appended_at = F.col("appended_at").cast("string").alias("appended_at")
        lines = new_records.select(
            F.to_json(F.struct(*RECORD_KEYS, appended_at, "record_value", value_text))
        )
        if text_log is None:
            print_lines(lines)
        elif not new_records.isEmpty():
            text_log.append(batch_id, lines)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(deduplicator.dropped_from(batch_df, batch_id)) as new_records:
            deduplicator.remember(new_records, batch_id)
            write_batch(batch_id, new_records)

    return job.start(records.transform(with_stamps), process_batch)


def read_dump(dump_folder: Folder) -> DataFrame:
    """Read dumped topic records, restoring their values byte for byte."""
    schema = (
        "partition_id bigint, record_offset bigint, appended_at string, record_value binary, "
        "value_text string"
    )
    dump_folder.create()
    records = dump_folder.spark.read.json(
        dump_folder.path, schema, mode="FAILFAST", recursiveFileLookup=True
    )
    return records.withColumn("appended_at", F.col("appended_at").cast("timestamp_ntz"))
