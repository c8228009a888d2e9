"""Run NumPy code on Arrow data inside Spark tasks, in blocks of bounded size."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.arrays import run_starts
from tickloom.storage import get_checkpoint_root

BLOCK_BYTES = 2**20

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_session(spark: SparkSession) -> None:
    """Ship the library to the executors and limit the Arrow batch size.

    Batches are capped at 4 MiB unless the session already sets a limit. With Spark's default, each
    core would hold several 64 MiB batches in off-heap memory.
    """
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, 4 * BLOCK_BYTES)
    if spark.sparkContext not in _prepared_contexts:
        archive_name = f"tickloom-{uuid.uuid4().hex}.zip"
        root = get_checkpoint_root(spark).qualified()
        root.write_file(archive_name, _build_library_archive())
        (root / archive_name).remove_at_exit()
        spark.sparkContext.addPyFile((root / archive_name).path)
        _prepared_contexts.add(spark.sparkContext)


@cache
def _build_library_archive() -> bytes:
    def add_sources(folder: Traversable, path: str) -> None:
        for entry in folder.iterdir():
            if entry.is_dir():
                add_sources(entry, f"{path}/{entry.name}")
            elif entry.name.endswith(".py"):
                archive.writestr(f"{path}/{entry.name}", entry.read_bytes())

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        add_sources(files("tickloom"), "tickloom")
    return buffer.getvalue()


def iter_text_blocks(
    batches: Iterable[pa.Array], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.Array]:
    """Rebatch texts, in order, into blocks that exceed ``block_bytes`` by at most one text."""
    pending, remaining_bytes = [], block_bytes
    for texts in batches:
        end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
        while len(texts):
            n_texts = min(
                int(np.searchsorted(end_offsets, remaining_bytes)) + 1, len(texts)
            )
            pending.append(texts[:n_texts])
            remaining_bytes -= end_offsets[n_texts - 1]
            texts = texts[n_texts:]
            end_offsets = end_offsets[n_texts:] - end_offsets[n_texts - 1]
            if remaining_bytes <= 0:
                yield pa.concat_arrays(pending)
                pending, remaining_bytes = [], block_bytes
    if pending:
        yield pa.concat_arrays(pending)


def make_text_udf(
    spark: SparkSession,
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Callable[[Column], Column]:
    """Build an Arrow UDF from a function that maps a block of texts to one value per text.

    Nulls are passed to ``function`` as empty strings.
    """
    prepare_session(spark)

    @F.arrow_udf(result_type)
    def map_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(function, iter_text_blocks(batches, block_bytes))
        # The Python worker outlives this stage, and later stages need this memory for the heap.
        pa.default_memory_pool().release_unused()

    return lambda text: map_blocks(F.coalesce(text.cast("string"), F.lit("")))


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Shuffle by integer ``keys`` and call ``function(block, bounds)`` on blocks of whole groups.

    Group ``i`` spans rows ``bounds[i]`` to ``bounds[i + 1]``. Unlike ``applyInArrow``, this stays
    vectorised over millions of tiny groups. The caller must ensure that group sizes are bounded.
    """
    prepare_session(df.sparkSession)

    def get_group_bounds(block: pa.RecordBatch) -> np.ndarray:
        return np.append(
            run_starts(*(block[key].to_numpy() for key in keys)), len(block)
        )

    def map_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_group: list[pa.RecordBatch] = []
        for batch in batches:
            block_rows = len(batch) * block_bytes // (batch.nbytes + 1) + 1
            for offset in range(0, len(batch), block_rows):
                block = pa.concat_batches(
                    [*partial_group, batch.slice(offset, block_rows)]
                )
                bounds = get_group_bounds(block)[:-1]
                partial_group = [block.slice(bounds[-1])]
                if bounds[-1]:
                    yield function(block.slice(0, bounds[-1]), bounds)
        for block in partial_group:
            yield function(block, get_group_bounds(block))

    return (
        df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(map_blocks, schema)
    )
