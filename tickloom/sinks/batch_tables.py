"""Incremental sinks that commit each numbered batch exactly once.

A batch is written to a hidden staging folder and then renamed, so readers never see partial
output. A batch retried after a failure is skipped if its folder already exists. Like a streaming
checkpoint, this requires a file system with atomic renames.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom import settings
from tickloom.plans.grouping import get_top_n_per_key
from tickloom.sinks.files import write_lines
from tickloom.storage import Folder

BATCH_COLUMN = "batch"
DELETED_COLUMN = "_deleted"
# Batch ID of the initial state, which precedes a stream's first batch (ID 0).
INITIAL_BATCH_ID = -1


class BatchFolders:
    """A folder with one ``<prefix><batch_id>`` subfolder per batch; names sort in batch order."""

    def __init__(self, folder: Folder, prefix: str = f"{BATCH_COLUMN}="):
        self.folder, self.prefix = folder, prefix
        self._made: set[int] = set()

    def of(self, batch_id: int) -> Folder:
        return self.folder / f"{self.prefix}{batch_id:010d}"

    def batch_ids(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        names = (name for name in self.folder.names() if name.startswith(self.prefix))
        committed_ids = (int(name.removeprefix(self.prefix)) for name in names)
        return sorted(
            batch_id
            for batch_id in committed_ids
            if before is None or batch_id < before
        )

    def publish(self, batch_id: int, write: Callable[[Folder], None]) -> None:
        """Call ``write`` on a staging folder and commit it, unless the batch already exists."""
        target = self.of(batch_id)
        if not target.exists():
            staging = self.folder / f".draft-{uuid.uuid4().hex}"
            write(staging)
            staging.move_to(target)
            self._made.add(batch_id)

    def discard_before(self, batch_id: int) -> None:
        """Delete older batches written by this instance. Batches from earlier runs are retained."""
        for expired_id in [
            written_id for written_id in self._made if written_id < batch_id
        ]:
            self.of(expired_id).remove()
            self._made.remove(expired_id)


class TextLog(BatchFolders):
    """Text files, appended batch by batch."""

    def append(self, batch_id: int, lines: DataFrame) -> None:
        self.publish(batch_id, lambda staging: write_lines(lines, staging))


class BatchState(BatchFolders):
    """Small key-value state, persisted as JSON between batches."""

    def before(self, batch_id: int | None, **defaults: object) -> dict:
        """Return the latest state (before ``batch_id``, if given), falling back to ``defaults``."""
        prior_ids = self.batch_ids(before=batch_id)
        return (
            json.loads(self.of(prior_ids[-1]).read_note("tally.json"))
            if prior_ids
            else defaults
        )

    def record(self, batch_id: int, **values: object) -> None:
        self.publish(
            batch_id,
            lambda staging: staging.write_note("tally.json", json.dumps(values)),
        )
        self.discard_before(batch_id - 1)


class AppendTable(BatchFolders):
    """A Parquet table, appended batch by batch. Any Parquet reader can open its folder."""

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.schema: StructType | None = None

    def append(
        self, batch_id: int, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write the batch unless it already exists, and read it back from storage."""
        self.schema = df.schema
        writer = df.write.partitionBy(*partition_by)
        self.publish(batch_id, lambda staging: writer.parquet(staging.path))
        return self._reader().parquet(self.of(batch_id).path)

    def append_if_any(self, batch_id: int, df: DataFrame) -> None:
        """Like ``append``, but create no folder for an empty batch."""
        if df.count():
            self.append(batch_id, df)

    def read(self) -> DataFrame:
        return self._reader().parquet(self.folder.path).drop(BATCH_COLUMN)

    def read_numbered(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, with the batch ID in ``BATCH_COLUMN``."""
        paths = (self.of(batch_id).path for batch_id in batch_ids)
        return self._reader().option("basePath", self.folder.path).parquet(*paths)

    def _reader(self) -> DataFrameReader:
        reader = self.folder.spark.read
        return reader.schema(self.schema) if self.schema else reader


class UpsertTable:
    """A keyed merge-on-read table in which each batch inserts, updates and deletes rows.

    A batch writes only its changes, regardless of table size. Reads return the latest version of
    each key, ordered by the ``newest`` columns if given, then by batch ID. Periodic compaction into
    a full snapshot bounds the versions per key. Earlier table states remain readable throughout.
    """

    def __init__(self, folder: Folder, keys: Sequence[str], newest: Sequence[str] = ()):
        self.keys, self.newest = keys, newest
        self.changes = AppendTable(folder / "changes")
        self.copies = AppendTable(folder / "copies")

    def has(self, batch_id: int) -> bool:
        """Return whether this batch or a later one has been committed."""
        return any(
            committed_id >= batch_id for committed_id in self.changes.batch_ids()
        )

    def upsert(
        self, batch_id: int, df: DataFrame, deleted: DataFrame | None = None
    ) -> None:
        """Apply a batch of changes. Keys must be unique across ``df`` and ``deleted`` combined."""
        changes = df.withColumn(DELETED_COLUMN, F.lit(False))
        if deleted is not None:
            changes = changes.unionByName(
                deleted.withColumn(DELETED_COLUMN, F.lit(True))
            )
        self.changes.append(batch_id, changes)

        # Exclude this batch from compaction, since a retry may need to read the state before it.
        snapshot_ids, change_ids = self._parts(before=batch_id)
        if len(change_ids) >= settings.COMPACT_EVERY.get(df.sparkSession):
            self.copies.append(
                change_ids[-1],
                self.read(batch_id).withColumn(DELETED_COLUMN, F.lit(False)),
            )
            for snapshot_id in snapshot_ids:
                self.copies.discard_before(snapshot_id)
                self.changes.discard_before(snapshot_id + 1)

    def read(
        self, before: int | None = None, where: Column | None = None
    ) -> DataFrame | None:
        """Read the current state, or the state ``before`` a batch; None if nothing was written yet.

        The ``where`` predicate is pushed down to the file scan. If it matches one version of a key,
        it must also match all later versions.
        """
        snapshot_ids, change_ids = self._parts(before)
        sources = ((self.copies, snapshot_ids), (self.changes, change_ids))
        dfs = [
            table.read_numbered(batch_ids) for table, batch_ids in sources if batch_ids
        ]
        if not dfs:
            return None
        df = reduce(DataFrame.unionByName, dfs)
        if where is not None:
            df = df.filter(where)
        if len(snapshot_ids) + len(change_ids) > 1:
            newest_first = [F.desc(column) for column in (*self.newest, BATCH_COLUMN)]
            df = get_top_n_per_key(df, self.keys, newest_first, 1, "_age")
        return df.filter(f"NOT {DELETED_COLUMN}").drop(
            BATCH_COLUMN, DELETED_COLUMN, "_age"
        )

    def _parts(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the IDs of the latest snapshot, if any, and of the change batches after it."""
        snapshot_ids = self.copies.batch_ids(before)[-1:]
        change_ids = self.changes.batch_ids(before)
        return snapshot_ids, [
            i for i in change_ids if not snapshot_ids or i > snapshot_ids[0]
        ]
