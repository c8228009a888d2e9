"""Line numbering and deduplication of redelivered records for streaming input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import epoch_micros
from tickloom.plans.grouping import create_literal_df, get_top_n_per_key
from tickloom.sources.text_files import number_lines
from tickloom.streaming.job import StreamJob


class LineCounter:
    """Assigns consecutive line numbers to streamed text files across micro-batches."""

    def __init__(self, job: StreamJob):
        self._tally = job.tally("lines_read")

    def numbered(
        self, lines: DataFrame, batch_id: int, id_column: str = "line_id"
    ) -> DataFrame:
        """Add line numbers as ``id_column``, unless it already exists, as in recorded tables."""
        if id_column in lines.columns:
            return lines
        offset = self._tally.before(batch_id, lines=0)["lines"]
        numbered = number_lines(lines, offset)
        self._tally.record(batch_id, lines=offset + numbered.count())
        return numbered.withColumnRenamed("line_id", id_column)


class RecordDeduplicator:
    """Deduplicates topic records using a high-water mark per partition and producer.

    Each partition is read in order, and a producer's ``(seq, pos)`` stamps increase within it. A
    record is therefore a duplicate if it does not exceed its high-water mark: the maximum stamp
    or, for unstamped records, the maximum offset and broker timestamp. Like consumer offsets, the
    marks are small enough to store in a metadata file.
    """

    _SOURCE = ["partition_id", "source"]
    _MARK = (
        "partition_id bigint, source bigint, last_offset bigint, last_micros bigint, "
        "last_stamp struct<seq: bigint, pos: int>"
    )

    def __init__(self, job: StreamJob):
        self._spark = job.spark
        self._tally = job.tally("marks")

    def dropped_from(self, records: DataFrame, batch_id: int) -> DataFrame:
        """Drop records consumed in earlier batches and duplicates within this batch."""
        new_records = self._with_source(records)
        if (marks := self._marks_before(batch_id)) is not None:
            offset_seen = "record_offset <= last_offset AND micros <= last_micros"
            is_duplicate = (
                f"IF(seq IS NULL, {offset_seen}, struct(seq, pos) <= last_stamp)"
            )
            new_records = new_records.join(
                F.broadcast(marks), self._SOURCE, "left"
            ).filter(f"{is_duplicate} IS NOT TRUE")
        dedup_keys = [*self._SOURCE, F.expr("nvl(seq, record_offset)"), "pos"]
        return get_top_n_per_key(
            new_records, dedup_keys, ["record_offset"], 1, "_copy"
        ).select(*records.columns)

    def remember(self, records: DataFrame, batch_id: int) -> None:
        """Advance the high-water marks to cover this batch and persist them."""
        marks = self._with_source(records).selectExpr(
            *self._SOURCE,
            "record_offset AS last_offset",
            "micros AS last_micros",
            "struct(seq, pos) AS last_stamp",
        )
        if (previous_marks := self._marks_before(batch_id)) is not None:
            marks = marks.unionByName(previous_marks)
        max_exprs = (
            F.expr(f"max({column}) AS {column}") for column in marks.columns[2:]
        )
        updated_marks = marks.groupBy(*self._SOURCE).agg(*max_exprs).collect()
        self._tally.record(
            batch_id, marks=[mark.asDict(recursive=True) for mark in updated_marks]
        )

    def _marks_before(self, batch_id: int) -> DataFrame | None:
        marks = self._tally.before(batch_id, marks=[])["marks"]
        return create_literal_df(self._spark, marks, self._MARK) if marks else None

    @staticmethod
    def _with_source(records: DataFrame) -> DataFrame:
        micros = epoch_micros(F.col("appended_at"))
        return records.withColumns(
            {"source": F.expr("nvl(producer, -1)"), "micros": micros}
        )
