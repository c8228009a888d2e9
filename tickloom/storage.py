"""Hadoop file system helpers and scratch storage shared by all executors."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, closing, contextmanager
from contextvars import ContextVar
from functools import cached_property

from pyspark.sql import SparkSession

_scratch_scope: ContextVar[ExitStack] = ContextVar("scratch_scope")


class Folder:
    """A path on a Hadoop-compatible file system, resolved from its URI scheme."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    @cached_property
    def _location(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _files(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        return self._files.getFileStatus(self._location).isFile()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )

    def count(self) -> int:
        """Return the number of entries in the folder."""
        return len(self._files.listStatus(self._location)) if self.exists() else 0

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._files.getContentSummary(self._location).getLength()

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def qualified(self) -> Folder:
        """Return the fully qualified path, which resolves identically on every node."""
        return Folder(self.spark, self._files.makeQualified(self._location).toString())

    def write_file(self, name: str, content: bytes) -> None:
        """Write a small file to the folder, failing if it already exists."""
        with closing(self._files.create((self / name)._location, False)) as stream:
            stream.write(content)

    def write_note(self, name: str, text: str) -> None:
        self.write_file(name, text.encode())

    def read_note(self, name: str) -> str:
        with closing(self._files.open((self / name)._location)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def move_to(self, target: Folder) -> None:
        """Rename the folder so that its contents appear at ``target`` atomically."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._files.rename(self._location, target._location):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete the folder recursively. Use only on folders the caller created in this run."""
        self._files.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Like ``remove``, but deferred until the application exits."""
        self._files.deleteOnExit(self._location)


def get_checkpoint_root(spark: SparkSession) -> Folder:
    """The shared folder that the session names in ``spark.checkpoint.dir``.

    Only a session that runs on one machine may fall back to a temporary folder; on a cluster that
    folder would be lost with the executor that holds it.
    """
    if checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None):
        return Folder(spark, checkpoint_dir)
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        if not context.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_folder = Folder(spark, f"file:{tempfile.mkdtemp(prefix='tickloom-')}")
        temp_folder.remove_at_exit()
        context.setCheckpointDir(temp_folder.path)
    return Folder(spark, context.getCheckpointDir())


def create_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Create a shared folder, deleted when the active ``scratch_scope`` or application exits."""
    folder = get_checkpoint_root(spark) / f"{prefix}-{uuid.uuid4().hex}"
    folder.create()
    scope = _scratch_scope.get(None)
    if scope is None:
        folder.remove_at_exit()
    else:
        scope.callback(folder.remove)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so long-running streams do not leak them."""
    with ExitStack() as scope:
        scope.callback(_scratch_scope.reset, _scratch_scope.set(scope))
        yield
