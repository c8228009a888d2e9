"""Test line ordering across splits and files, result log discovery, and the Kafka record schema."""

import gzip

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from tests.captures import NOON
from tickloom import commands
from tickloom.cli import build_parser
from tickloom.sources.text_files import number_lines, read_lines, read_result_logs
from tickloom.sources.topics import KafkaTopic
from tickloom.streaming.arrivals import RecordDeduplicator
from tickloom.streaming.job import StreamJob


def test_line_order_is_restored_across_splits_and_files(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 1000)
    configure("spark.sql.files.openCostInBytes", 0)

    def make_numbered_lines(first, last):
        return "".join(f"{number}\n" for number in range(first, last + 1)).encode()

    (tmp_path / "c.txt").write_bytes(make_numbered_lines(1051, 4000))
    (tmp_path / "b.txt.gz").write_bytes(gzip.compress(make_numbered_lines(1001, 1050)))
    (tmp_path / "a.txt").write_bytes(make_numbered_lines(1, 1000))
    lines_df = read_lines(spark, str(tmp_path))
    assert lines_df.select("file_name", "split_start").distinct().count() > 15
    assert number_lines(lines_df).filter("line_id = bigint(line)").count() == 4000
    assert (
        number_lines(lines_df, per_file=True).filter("line = '1060'").first().line_id
        == 10
    )


def test_read_result_logs_skips_in_progress_files(folder, tmp_path):
    for path in (
        "file/h1/part-0",
        "file/h1/.part-1.inprogress",
        "kafka/h2/part-0",
        "batch/h3/x",
    ):
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text(f"{path}\n")
    lines_df = read_result_logs(folder, ["file", "kafka"], numbered=True)
    assert sorted(lines_df.collect()) == [
        (1, "file", "h1", "part-0", "file/h1/part-0"),
        (2, "kafka", "h2", "part-0", "kafka/h2/part-0"),
    ]
    with pytest.raises(FileNotFoundError):
        read_result_logs(folder / "elsewhere", ["file"])


def to_consumer_records(produced_df, first_offset):
    """Add the metadata columns that the broker and Spark's Kafka connector would supply."""
    return produced_df.selectExpr(
        "*",
        f"{first_offset} + monotonically_increasing_id() % 1024 AS offset",
        "TIMESTAMP '2024-03-09 12:00:00Z' AS timestamp",
    )


def test_kafka_records_are_keyless_and_republished_batch_is_deduplicated(spark, folder):
    topic = KafkaTopic("broker.invalid:9092", partitions=3)
    lines_df = spark.range(12).selectExpr(
        "id DIV 2 AS seq", "int(id % 2) AS pos", "string(id) line"
    )
    produced_df = topic.to_kafka(1, lines_df)
    assert produced_df.columns == ["partition", "value", "headers"]
    assert produced_df.filter("partition != spark_partition_id()").isEmpty()

    original_df, redelivered_df = (
        topic.from_kafka(to_consumer_records(produced_df, offset))
        for offset in (0, 100)
    )
    deduplicator = RecordDeduplicator(StreamJob(folder))
    deduplicated_df = deduplicator.dropped_from(original_df.union(redelivered_df), 0)
    received_df = deduplicated_df.selectExpr("seq", "pos", "string(record_value)")
    assert sorted(received_df.collect()) == sorted(lines_df.collect())
    assert deduplicated_df.first().appended_at == NOON

    deduplicator.remember(deduplicated_df, 0)
    assert deduplicator.dropped_from(redelivered_df, 1).isEmpty()
    new_records_df = topic.from_kafka(
        to_consumer_records(topic.to_kafka(2, lines_df), 200)
    )
    assert (
        deduplicator.dropped_from(redelivered_df.union(new_records_df), 1).count() == 12
    )


def test_kafka_options_are_passed_to_reader_and_writer(spark, folder, monkeypatch):
    captured_options = []

    def capture_options_and_raise(_, **options):
        captured_options.append(options)
        raise ConnectionError("there is no broker in the tests")

    flags = [
        "--kafka",
        "broker.invalid",
        "--partitions",
        "1",
        "--kafka-options",
        '{"a": "b"}',
    ]
    args = build_parser().parse_args(["dump", "--work", folder.path, *flags])
    monkeypatch.setattr(DataStreamReader, "options", capture_options_and_raise)
    monkeypatch.setattr(DataFrameWriter, "options", capture_options_and_raise)
    with pytest.raises(ConnectionError):
        args.run(spark, args)
    with pytest.raises(ConnectionError):
        commands._resolve_topic(spark, args).publish(
            1, 0, spark.sql("SELECT 1 seq, 0 pos, '' line")
        )
    assert [call_options["a"] for call_options in captured_options] == ["b", "b"]
    assert captured_options[0]["startingOffsets"] == "latest"
