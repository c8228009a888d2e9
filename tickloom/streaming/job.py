"""Checkpoint, state, output and trigger management shared by all streaming jobs."""

import secrets
import time
from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickloom import settings
from tickloom.sinks.batch_tables import (
    INITIAL_BATCH_ID,
    AppendTable,
    BatchFolders,
    BatchState,
    TextLog,
    UpsertTable,
)
from tickloom.sinks.console import EchoMode
from tickloom.sinks.files import generate_run_name
from tickloom.sources.arriving import ChunkedFileStream, Stream
from tickloom.storage import Folder, scratch_scope

BatchHandler = Callable[[DataFrame, int], None]
Output = TypeVar("Output", bound=BatchFolders)

# Keep state in RocksDB rather than on the heap, unless the session overrides these settings.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob:
    """A streaming query with its state and outputs. Restarting it resumes from the checkpoint.

    With ``poll_seconds``, the query triggers at that interval until stopped. Otherwise it processes
    all available input and terminates. Jobs that print their output do so only if ``echo`` is set,
    and print from the executors. With ``echo="terminal"``, all rows go through the driver.
    """

    def __init__(
        self, folder: Folder, poll_seconds: float | None = None, echo: EchoMode = True
    ):
        self.spark = folder.spark
        self.folder = folder
        self.poll_seconds = poll_seconds
        self.echo = echo
        self._outputs: dict[str, BatchFolders] = {}
        self._upsert_tables: dict[str, UpsertTable] = {}

    def table(self, name: str) -> AppendTable:
        return self.writes_to(AppendTable(self.folder / name))

    def tally(self, name: str) -> BatchState:
        return self.writes_to(BatchState(self.folder / name))

    def text_log(self, folder: Folder) -> TextLog:
        """Return a text log prefixed with the job's first run name, so jobs can share ``folder``."""
        identity = BatchState(self.folder / "identity")
        identity.record(INITIAL_BATCH_ID, name=generate_run_name())
        return self.writes_to(TextLog(folder, prefix=f"{identity.before(0)['name']}-"))

    def producer_id(self) -> int:
        """Return the job's stable producer ID, built from its first run time and random bits."""
        state = BatchState(self.folder / "producer")
        state.record(
            INITIAL_BATCH_ID,
            number=time.time_ns() // 10**6 << 20 | secrets.randbits(20),
        )
        return state.before(0)["number"]

    def upsert_table(
        self, name: str, keys: Sequence[str], newest: Sequence[str] = ()
    ) -> UpsertTable:
        table = self._upsert_tables.setdefault(
            name, UpsertTable(self.folder / name, keys, newest)
        )
        self.writes_to(table.changes)
        return table

    def writes_to(self, output: Output) -> Output:
        """Register and return an output that uses this job's batch IDs."""
        return self._outputs.setdefault(output.folder.path, output)

    def start(
        self, stream: Stream, handler: BatchHandler, output_mode: str = "append"
    ) -> StreamingQuery:
        """Start the query, calling ``handler`` at least once with each micro-batch and its ID."""
        checkpoint = self.folder / "checkpoint"
        chunk_state = BatchState(self.folder / "portions")
        if not checkpoint.exists():
            # A new query restarts batch IDs at 0, so its batches would be skipped as already written.
            for output in self._outputs.values():
                if any(batch_id >= 0 for batch_id in output.batch_ids()):
                    raise FileExistsError(
                        f"{output.folder.path} holds another stream's batches"
                    )
        elif chunk_state.folder.exists() != isinstance(stream, ChunkedFileStream):
            raise ValueError(
                "a job's limit per batch can be changed, but not added or taken away"
            )

        def process_in_scope(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                handler(batch_df, batch_id)

        if isinstance(stream, ChunkedFileStream):
            chunk_state.folder.create()
            poll_handler = _make_chunked_handler(stream, process_in_scope, chunk_state)
            writer = stream.paths.writeStream.foreachBatch(poll_handler)
        else:
            writer = stream.writeStream.outputMode(output_mode).foreachBatch(
                process_in_scope
            )
        if self.poll_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{int(self.poll_seconds * 1000)} milliseconds"
            )
        store_config = {
            key: self.spark.conf.get(key, value)
            for key, value in STATE_STORE_CONFIG.items()
        }
        with settings.overridden(self.spark, store_config):
            return writer.start(checkpointLocation=checkpoint.path)

    def drain(self, query: StreamingQuery) -> None:
        """Wait for the query to process all input available at its start, then stop it."""
        try:
            if self.poll_seconds is None:
                query.awaitTermination()
            else:
                query.processAllAvailable()
        finally:
            query.stop()


def _make_chunked_handler(
    stream: ChunkedFileStream, handler: BatchHandler, chunk_state: BatchState
) -> BatchHandler:
    """Return a handler that splits the paths found by each poll into numbered batches.

    Each batch is logged before it is processed. After a failure, the last logged batch is retried
    with the same ID and paths.
    """

    def process_poll(paths_df: DataFrame, poll_id: int) -> None:
        paths = sorted({path for (path,) in paths_df.collect()})
        last_chunk = chunk_state.before(None, poll=None, batch=-1)
        retry_spans = [last_chunk["span"]] if last_chunk["poll"] == poll_id else []
        starts = range(retry_spans[0][1] if retry_spans else 0, len(paths), stream.size)
        spans = [*retry_spans, *((start, start + stream.size) for start in starts)]
        for batch_id, span in enumerate(
            spans, last_chunk["batch"] + 1 - len(retry_spans)
        ):
            chunk_state.record(batch_id, poll=poll_id, batch=batch_id, span=span)
            handler(stream.read(paths[slice(*span)]), batch_id)

    return process_poll
