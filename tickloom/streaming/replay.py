"""Replay a recorded table as a stream."""

import math
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom import settings
from tickloom.functions.times import EPOCH
from tickloom.sources.arriving import NO_AGE_LIMIT_OPTIONS
from tickloom.sources.tables import (
    SCHEMAS,
    read_table,
    repartition_if_small,
    get_table_folder,
)
from tickloom.storage import Folder, create_scratch_folder
from tickloom.streaming.job import StreamJob

QueryStarter = Callable[[DataFrame, StreamJob], StreamingQuery]

# For each table, a numeric expression that is non-decreasing in arrival order.
ARRIVAL_COLUMN_BY_TABLE = {
    "ticks": "seq",
    "feed_messages": "seq",
    "tick_lines": "line_id",
    "bar_lines": "line_id",
    "text_lines": "line_id",
    "topic_records": f"(appended_at - {EPOCH}) DIV INTERVAL '0.001' SECOND",
}


class TableReplay:
    """Replays a table as a ``stream`` of bounded micro-batches.

    Files are streamed in place if they fit in one micro-batch or ``in_order`` is false. Otherwise
    the table is first split into consecutive chunks, in one pass without a shuffle, and the chunks
    are moved into a watched folder one at a time. Jobs are responsible for ordering the rows
    within each micro-batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        table: str,
        in_order: bool = True,
        least_batches: int = 1,
    ):
        self.spark = spark
        table_folder = get_table_folder(spark, data_dir, table)
        table_bytes = table_folder.size()
        batch_bytes = (
            settings.REPLAY_BYTES.get(spark) * spark.sparkContext.defaultParallelism
        )
        chunks_by_size = math.ceil(table_bytes / batch_bytes) if in_order else 1
        num_chunks = max(
            chunks_by_size, least_batches, settings.REPLAY_BATCHES.get(spark)
        )

        reader = spark.readStream.schema(SCHEMAS[table]).options(**NO_AGE_LIMIT_OPTIONS)
        self._moves: list[tuple[Folder, Folder]] = []
        if num_chunks == 1:
            # Spark can stream a single-file path only with recursiveFileLookup enabled.
            reader = reader.option("recursiveFileLookup", table_folder.is_file())
            stream = reader.option("maxBytesPerTrigger", batch_bytes).parquet(
                table_folder.path
            )
        else:
            folder = create_scratch_folder(spark, f"replay-{table}")
            staging_folder = folder / "waiting"
            landing_folder = folder / "landed"
            chunk_names = _write_chunks(
                read_table(spark, data_dir, table),
                ARRIVAL_COLUMN_BY_TABLE[table],
                num_chunks,
                staging_folder,
            )
            self._moves = [
                (staging_folder / name, landing_folder / name) for name in chunk_names
            ]
            landing_folder.create()
            stream = reader.parquet(landing_folder.path, recursiveFileLookup=True)
        # Every table except ticks holds raw text that still needs parsing.
        self.stream = (
            stream
            if table == "ticks"
            else repartition_if_small(stream, table_bytes // num_chunks)
        )

    def deliveries(self) -> Iterator[None]:
        """Make the next chunk available to ``stream`` on each iteration."""
        if not self._moves:
            yield
        for source, target in self._moves:
            source.move_to(target)
            yield

    def runs(self, start_query: QueryStarter, job: StreamJob) -> list[StreamingQuery]:
        """Resume and drain ``job`` once per chunk, and return the completed queries."""
        queries = []
        for _ in self.deliveries():
            queries.append(start_query(self.stream, job))
            job.drain(queries[-1])
        return queries

    def through(
        self,
        start_query: QueryStarter,
        poll_seconds: float | None = None,
        echo: bool = True,
    ) -> StreamJob:
        """Replay the whole table through a new job in a scratch folder, and return the job."""
        job = StreamJob(create_scratch_folder(self.spark, "stream"), poll_seconds, echo)
        self.runs(start_query, job)
        return job


def _write_chunks(
    df: DataFrame, arrival_expr: str, num_chunks: int, folder: Folder
) -> list[str]:
    """Write roughly equal-sized chunks to ``folder`` and return their names in arrival order."""
    position_expr = f"double({arrival_expr})"
    probabilities = [i / num_chunks for i in range(1, num_chunks)]
    upper_bounds = df.selectExpr(f"{position_expr} AS at").approxQuantile(
        "at", probabilities, 0.1 / num_chunks
    )
    if upper_bounds:
        chunk_name = F.expr(
            _chunk_name_sql(position_expr, upper_bounds, 0, len(upper_bounds))
        )
        df.withColumn("stretch", chunk_name).write.partitionBy("stretch").parquet(
            folder.path
        )
    else:
        df.write.parquet((folder / "stretch=empty").path)
    return [name for name in folder.names() if name.startswith("stretch=")]


def _chunk_name_sql(
    position_expr: str, upper_bounds: list[float], low: int, high: int
) -> str:
    """Build a SQL binary search for the first chunk with an upper bound >= ``position_expr``."""
    if low == high:
        return f"'{low:06d}'"
    middle = (low + high) // 2
    left_sql = _chunk_name_sql(position_expr, upper_bounds, low, middle)
    right_sql = _chunk_name_sql(position_expr, upper_bounds, middle + 1, high)
    return f"IF({position_expr} <= {upper_bounds[middle]!r}D, {left_sql}, {right_sql})"
