"""Concurrent ingest and analysis queries, connected by the tick topic."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack

from tickloom.operators.series import DEFAULT_WIDTH
from tickloom.sinks.console import EchoMode
from tickloom.sources.arriving import Stream
from tickloom.sources.topics import Topic
from tickloom.storage import Folder
from tickloom.streaming.ingest import POLL_SECONDS, start_ingest
from tickloom.streaming.job import StreamJob
from tickloom.streaming.series import get_series_table, start_topic_series


class LiveSeries:
    """Context manager that runs the feed-to-topic and topic-to-series queries until exit.

    Each query has its own checkpoint, so they recover independently.
    """

    def __init__(
        self,
        messages: Stream,
        topic: Topic,
        folder: Folder,
        results: Folder,
        width: int = DEFAULT_WIDTH,
        products: Sequence[str] | None = None,
        cap: int | None = None,
        poll_seconds: float = POLL_SECONDS,
        echo: EchoMode = True,
    ):
        ingest_job = StreamJob(folder / "ingest", poll_seconds)
        analysis_job = StreamJob(folder / "analysis", poll_seconds, echo)
        self.series = get_series_table(analysis_job)
        records = topic.stream(analysis_job.folder)
        with ExitStack() as stack:
            self.ingest = start_ingest(
                messages, ingest_job, "topic", topic, products, cap
            )
            stack.callback(self.ingest.stop)
            self.analysis = start_topic_series(records, analysis_job, results, width)
            stack.callback(self.analysis.stop)
            self._running = stack.pop_all()

    def catch_up(self) -> None:
        """Block until all messages received so far have been processed into series rows."""
        for query in (self.ingest, self.analysis):
            # The first call may return early if a trigger polled just before the input arrived.
            query.processAllAvailable()
            query.processAllAvailable()

    def await_termination(self) -> None:
        """Block until either query terminates, raising its exception if it failed."""
        while not (
            self.ingest.awaitTermination(1) or self.analysis.awaitTermination(1)
        ):
            continue

    def __enter__(self) -> LiveSeries:
        return self

    def __exit__(self, *_) -> None:
        self._running.close()
