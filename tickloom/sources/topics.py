"""The tick topic, backed by Kafka or by a folder that emulates it.

Records have no key, so a category's ticks are spread across all partitions. To recover arrival
order, each record published by this library carries sequence fields: the ``producer`` ID, the
message's ``seq`` and the ``pos`` within that message. Producers started later have higher IDs.
Records from external producers have null sequence fields and are ordered by broker timestamp.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import from_epoch_micros
from tickloom.plans.grouping import create_literal_df
from tickloom.sinks.batch_tables import INITIAL_BATCH_ID, BatchFolders, BatchState
from tickloom.sources.arriving import (
    ChunkedFileStream,
    Stream,
    create_file_stream_reader,
    stream_file_paths,
)
from tickloom.sources.tables import SCHEMAS
from tickloom.storage import Folder

DEFAULT_TOPIC = "ticks"
STARTING_OFFSETS = ("earliest", "latest")

PRODUCER_SEQUENCE_FIELDS = {"producer": "bigint", "seq": "bigint", "pos": "int"}
RECORD_SCHEMA = ", ".join(
    [SCHEMAS["topic_records"], *map(" ".join, PRODUCER_SEQUENCE_FIELDS.items())]
)
RECORD_KEYS = ["partition_id", "record_offset"]
RECORD_ORDER = [*PRODUCER_SEQUENCE_FIELDS, "appended_at", *RECORD_KEYS]

# The lower 33 bits of monotonically_increasing_id hold the row number within a task.
ROWS_PER_TASK = 2**33


def with_stamps(records: DataFrame) -> DataFrame:
    """Add any missing producer sequence fields as null columns."""
    missing_cols = (
        name for name in PRODUCER_SEQUENCE_FIELDS if name not in records.columns
    )
    return records.selectExpr(
        "*",
        *(f"{PRODUCER_SEQUENCE_FIELDS[name]}(NULL) AS {name}" for name in missing_cols),
    )


def _validate_starting_offset(start: str) -> None:
    if start not in STARTING_OFFSETS:
        raise ValueError(
            f"a consumer starts at {' or '.join(STARTING_OFFSETS)}, not at {start!r}"
        )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. Offsets increase across batches but are not contiguous.

    ``options`` are passed through to the file reader. If set, ``batches_per_read`` limits the
    number of published batches in each consumer micro-batch.
    """

    folder: Folder
    start: str = "earliest"
    options: Mapping[str, str] = field(default_factory=dict)
    batches_per_read: int | None = None

    def __post_init__(self):
        _validate_starting_offset(self.start)

    def publish(self, producer_id: int, batch_id: int, lines: DataFrame) -> None:
        """Publish rows of ``seq``, ``pos`` and ``line``; each task writes one topic partition."""
        row_index_sql = f"pmod(monotonically_increasing_id(), {ROWS_PER_TASK})"
        records = lines.select(
            F.expr("bigint(spark_partition_id()) AS partition_id"),
            F.expr(
                f"{self.folder.count() * ROWS_PER_TASK}L + {row_index_sql} AS record_offset"
            ),
            from_epoch_micros(F.expr("unix_micros(current_timestamp())")).alias(
                "appended_at"
            ),
            F.expr("binary(line) AS record_value"),
            F.expr(f"{producer_id}L AS producer"),
            "seq",
            "pos",
        )
        self.append(producer_id, batch_id, records)

    def append(self, producer_id: int, batch_id: int, records: DataFrame) -> None:
        """Append records unchanged, unless this producer has already committed the batch."""
        batches = BatchFolders(self.folder, prefix=f"producer-{producer_id:019d}-")
        batches.publish(batch_id, lambda staging: records.write.parquet(staging.path))

    def read(self) -> DataFrame:
        """Read all records currently in the topic."""
        self.folder.create()
        return self._read([self.folder.path])

    def stream(self, consumer_folder: Folder) -> Stream:
        """Stream records from ``start`` for the job whose work folder is ``consumer_folder``."""
        spark, path = self.folder.spark, self.folder.path
        self.folder.create()
        if self.batches_per_read:
            batch_paths = stream_file_paths(spark, path).select(
                F.regexp_replace("path", "/[^/]*$", "")
            )
            records = ChunkedFileStream(batch_paths, self._read, self.batches_per_read)
        else:
            reader = create_file_stream_reader(spark).options(**self.options)
            records = reader.schema(RECORD_SCHEMA).parquet(path)
        if not self._joined_after(consumer_folder):
            return records
        end_offsets = F.broadcast(self.joined_after(consumer_folder))
        is_new = "joined_after IS NULL OR record_offset > joined_after"
        return records.transform(
            lambda df: df.join(end_offsets, "partition_id", "left")
            .filter(is_new)
            .drop("joined_after")
        )

    def joined_after(self, consumer_folder: Folder) -> DataFrame:
        """Return the last offset skipped per ``partition_id`` when the consumer subscribed."""
        schema = "partition_id bigint, joined_after bigint"
        return create_literal_df(
            self.folder.spark, self._joined_after(consumer_folder), schema
        )

    def _joined_after(self, consumer_folder: Folder) -> list[dict]:
        state = BatchState(consumer_folder / "joined")
        if not state.batch_ids():
            end_offsets = []
            if self.start == "latest":
                max_offset = F.max("record_offset").alias("joined_after")
                end_offsets = (
                    self.read().groupBy("partition_id").agg(max_offset).collect()
                )
            state.record(INITIAL_BATCH_ID, ends=[row.asDict() for row in end_offsets])
        return state.before(0)["ends"]

    def _read(self, paths: list[str]) -> DataFrame:
        reader = self.folder.spark.read.options(**self.options).schema(RECORD_SCHEMA)
        return reader.parquet(*paths, recursiveFileLookup=True)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector.

    Publishing requires ``partitions``, the number of topic partitions to use, with one task each.
    ``options`` are passed through to the connector, e.g. for security or ``maxOffsetsPerTrigger``.
    """

    servers: str
    name: str = DEFAULT_TOPIC
    partitions: int | None = None
    start: str = "earliest"
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        _validate_starting_offset(self.start)

    def publish(self, producer_id: int, batch_id: int, lines: DataFrame) -> None:
        """Publish with at-least-once delivery; consumers deduplicate on the sequence fields."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        self.to_kafka(producer_id, lines).write.format("kafka").options(
            **options
        ).save()

    def stream(self, consumer_folder: Folder) -> DataFrame:
        """Stream records from ``start``. Spark tracks offsets in the consumer's checkpoint."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": self.start,
            "includeHeaders": "true",
            **self.options,
        }
        return self.from_kafka(
            consumer_folder.spark.readStream.format("kafka").options(**options).load()
        )

    def to_kafka(self, producer_id: int, lines: DataFrame) -> DataFrame:
        """Build Kafka rows, partitioned deterministically by ``seq`` and in sequence order."""
        if not self.partitions:
            raise ValueError(
                "publishing to Kafka needs the number of the topic's partitions"
            )
        headers = ", ".join(
            f"struct('{name}' AS key, binary(string({name})) AS value)"
            for name in PRODUCER_SEQUENCE_FIELDS
        )
        return (
            lines.withColumn("partition", F.expr(f"pmod(hash(seq), {self.partitions})"))
            .repartitionById(self.partitions, "partition")
            .sortWithinPartitions("seq", "pos")
            .withColumn("producer", F.lit(producer_id))
            .selectExpr(
                "partition", "binary(line) AS value", f"array({headers}) AS headers"
            )
        )

    @staticmethod
    def from_kafka(df: DataFrame) -> DataFrame:
        """Convert Kafka connector rows to ``RECORD_SCHEMA``."""

        def parse_header(name: str) -> Column:
            header = f"get(filter(headers, header -> header.key = '{name}'), 0).value"
            return F.expr(
                f"try_cast(string({header}) AS {PRODUCER_SEQUENCE_FIELDS[name]}) AS {name}"
            )

        return df.select(
            F.expr("bigint(partition) AS partition_id"),
            F.expr("offset AS record_offset"),
            from_epoch_micros(F.unix_micros("timestamp")).alias("appended_at"),
            F.expr("value AS record_value"),
            *map(parse_header, PRODUCER_SEQUENCE_FIELDS),
        )


Topic = FolderTopic | KafkaTopic
