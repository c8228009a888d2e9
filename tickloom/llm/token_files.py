"""Read and write token ids as Arrow IPC files that can be memory-mapped for training.

Each document's token ids are followed by an end-of-document id, concatenated in ``doc_id`` order
and packed into fixed-length sequences. A file is an Arrow stream of equal-length record batches
plus an index footer, which allows zero-copy random access to any sequence::

    input_ids    fixed_size_list<uint16>[length]    uint32 for vocabularies larger than 65,536
    mask         fixed_size_list<bool>[length]      false for padding at the end of a file
    doc_ids      list<int64>                        documents that start in this sequence
    doc_offsets  list<int32>                        their start offsets within the sequence

A Parquet table, ``manifest``, in the same folder lists each file and the offset of its first token.
Every task attempt writes to a unique file name and Spark commits only the manifest, so failed or
retried tasks cannot corrupt the output. They may leave partial files, which the manifest omits.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickloom.llm.arrays import list_array
from tickloom.llm.corpus import text_or_empty
from tickloom.llm.steps import materialize
from tickloom.llm.tasks import prepare_session, iter_text_blocks
from tickloom.llm.vocabularies import WordTokenCache, read_vocabulary
from tickloom.llm.words import as_strings
from tickloom.plans import ordered
from tickloom.plans.reuse import stored
from tickloom.storage import Folder, scratch_scope

BATCH_TOKENS = 2**19
FILES_PER_READ_TASK = 4


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
) -> DataFrame:
    """Tokenize ``docs``, write the token files to a new folder ``path`` and return the manifest.

    One file is written per ``doc_id`` range partition; ``spark.sql.shuffle.partitions`` sets how
    many. A null or empty text produces only ``end_id``, and a long text spans as many sequences as
    needed. Null ids sort first, rows with the same id are ordered by text hash, and duplicates are
    kept. Other columns are ignored. Empty input produces an empty manifest and no files.
    """
    spark = docs.sparkSession
    folder = Folder(spark, path).qualified()
    if sequence_length < 1 or end_id < 0:
        raise ValueError("sequence_length must be positive, and end_id not negative")
    if (folder / "manifest").exists():
        raise FileExistsError(f"{path} already holds token files")
    prepare_session(spark)
    folder.create()
    encoder = spark.sparkContext.broadcast(
        _Encoder(read_vocabulary(tokenizer_path), end_id)
    )
    base_path = folder.path

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        name = f"tokens-{task.partitionId():06d}-{task.taskAttemptId()}.arrow"
        chunks = (
            encoder.value.encode(batch["doc_id"], batch["text"]) for batch in batches
        )
        if totals := _write_file(
            f"{base_path}/{name}", _pack_sequences(chunks, sequence_length)
        ):
            yield pa.RecordBatch.from_pylist(
                [{"part": task.partitionId(), "file": name, **totals}]
            )

    # Include the input partition id so heavily duplicated rows can span ranges, reducing skew.
    sort_keys = ("doc_id", F.xxhash64("text"), "origin")
    file_stats = (
        docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
        .withColumn("origin", F.spark_partition_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            write_partition,
            "part bigint, file string, n_sequences bigint, n_tokens bigint",
        )
    )
    with scratch_scope():
        token_offset = ordered.before("sum", "n_tokens")
        manifest = ordered.scan(stored(file_stats), [], ["part"], start=token_offset)
        return materialize(manifest.fillna({"start": 0}), folder / "manifest")


def read_token_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read token files back as one row per document.

    ``start`` is the document's global token offset. ``ids`` holds its ``n_tokens`` token ids,
    including the end-of-document id, as little-endian unsigned 32-bit integers.
    """
    prepare_session(spark)
    base_path = Folder(spark, path).qualified().path
    manifest = spark.read.parquet(f"{base_path}/manifest")

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with TokenFile(f"{base_path}/{entry['file']}") as file:
                yield from file.documents(entry["start"])

    n_tasks = max(
        manifest.count() // FILES_PER_READ_TASK, spark.sparkContext.defaultParallelism
    )
    return manifest.repartition(n_tasks).mapInArrow(
        read_files, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


class TokenFile:
    """Random-access reader for a token file's (ids, mask) pairs. Local files are memory-mapped."""

    def __init__(self, path: str):
        filesystem, fs_path = _resolve_filesystem(path)
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        self._source = (
            pa.memory_map(fs_path) if is_local else filesystem.open_input_file(fs_path)
        )
        self._reader = pa.ipc.open_file(self._source)
        last_index = self._reader.num_record_batches - 1
        self._batch_rows = len(self._reader.get_batch(0))
        self._length = last_index * self._batch_rows + len(
            self._reader.get_batch(last_index)
        )

    def __enter__(self) -> TokenFile:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._source.close()

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return zero-copy views of a sequence's token ids and mask."""
        batch_index, row = divmod(range(self._length)[number], self._batch_rows)
        batch = self._reader.get_batch(batch_index)
        return batch["input_ids"][row].values.to_numpy(), batch["mask"][row].values

    def documents(self, start: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield batches of documents. ``start`` is the global offset of the file's first token."""
        remainder = None
        for index in range(self._reader.num_record_batches):
            chunk = _TokenChunk.from_sequences(self._reader.get_batch(index)).after(
                remainder
            )
            complete_docs, remainder = chunk.cut(chunk.starts[-1])
            yield complete_docs.as_documents(start)
            start += len(complete_docs.ids)
        yield remainder.as_documents(start)


@dataclass(frozen=True)
class _TokenChunk:
    """Contiguous token ids, with the ids and offsets of the documents that start in the chunk."""

    ids: np.ndarray
    doc_ids: pa.Array
    starts: np.ndarray

    @classmethod
    def from_sequences(cls, batch: pa.RecordBatch) -> _TokenChunk:
        ids = batch["input_ids"].flatten().filter(batch["mask"].flatten())
        row_indices = pc.list_parent_indices(batch["doc_offsets"]).to_numpy()
        doc_offsets = batch["doc_offsets"].flatten().to_numpy()
        starts = row_indices * batch["input_ids"].type.list_size + doc_offsets
        return cls(ids.to_numpy(), batch["doc_ids"].flatten(), starts)

    def after(self, previous: _TokenChunk | None) -> _TokenChunk:
        if previous is None:
            return self
        return _TokenChunk(
            np.concatenate([previous.ids, self.ids]),
            pa.concat_arrays([previous.doc_ids, self.doc_ids]),
            np.concatenate([previous.starts, self.starts + len(previous.ids)]),
        )

    def cut(self, offset: int) -> tuple[_TokenChunk, _TokenChunk]:
        n_docs = self.starts.searchsorted(offset)
        return (
            _TokenChunk(self.ids[:offset], self.doc_ids[:n_docs], self.starts[:n_docs]),
            _TokenChunk(
                self.ids[offset:], self.doc_ids[n_docs:], self.starts[n_docs:] - offset
            ),
        )

    def as_sequences(self, length: int) -> pa.RecordBatch:
        ids = np.pad(self.ids, (0, -len(self.ids) % length))
        list_offsets = self.starts.searchsorted(np.arange(0, len(ids) + 1, length))
        columns = {
            "input_ids": pa.FixedSizeListArray.from_arrays(ids, length),
            "mask": pa.FixedSizeListArray.from_arrays(
                np.arange(len(ids)) < len(self.ids), length
            ),
            "doc_ids": list_array(list_offsets, self.doc_ids),
            "doc_offsets": list_array(
                list_offsets, (self.starts % length).astype(np.int32)
            ),
        }
        return pa.record_batch(columns)

    def as_documents(self, start: int) -> pa.RecordBatch:
        offsets = np.append(self.starts, len(self.ids))
        buffers = map(pa.py_buffer, (4 * offsets, self.ids.astype("<u4")))
        ids = pa.Array.from_buffers(
            pa.large_binary(), len(self.starts), [None, *buffers]
        )
        columns = {
            "doc_id": self.doc_ids,
            "start": start + self.starts,
            "n_tokens": np.diff(offsets),
            "ids": ids.cast(pa.binary()),
        }
        return pa.record_batch(columns)


@dataclass(frozen=True)
class _Encoder:
    """Encodes texts with a ``tokenizers`` tokenizer loaded from its JSON definition."""

    definition: str
    end_id: int

    def encode(self, doc_ids: pa.Array, texts: pa.Array) -> _TokenChunk:
        if self._table:
            encoded = self._table.encode(pc.ascii_split_whitespace(texts))
        else:
            encoded = self._by_library(texts)
        offsets = encoded.offsets.to_numpy()
        ids = np.insert(encoded.values.to_numpy(), offsets[1:], self.end_id)
        return _TokenChunk(
            ids.astype(self._id_type), doc_ids, offsets[:-1] + np.arange(len(texts))
        )

    def _by_library(self, texts: pa.Array) -> pa.ListArray:
        parts = []
        for block in iter_text_blocks([texts], 2**14):
            encoded = self._tokenizer.encode_batch_fast(
                as_strings(block), add_special_tokens=False
            )
            parts.append(
                pa.array([encoding.ids for encoding in encoded], pa.list_(pa.int32()))
            )
        return pa.concat_arrays(parts)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _table(self) -> WordTokenCache | None:
        """Per-word token cache if the tokenizer splits on and discards whitespace, else None."""
        splitter = self._tokenizer.pre_tokenizer
        added = self._tokenizer.get_added_tokens_decoder().values()
        if splitter is None or any(
            token.content.split() != [token.content] for token in added
        ):
            return None
        pre_tokens = [
            token for token, _ in splitter.pre_tokenize_str(" a b\t1\n2\v.\f,\rc  ")
        ]
        return (
            WordTokenCache(self._by_library) if pre_tokens == list("ab12.,c") else None
        )

    @cached_property
    def _id_type(self) -> type:
        max_id = max(self.end_id, *self._tokenizer.get_vocab().values())
        return np.uint16 if max_id < 2**16 else np.uint32


def _pack_sequences(
    chunks: Iterable[_TokenChunk], length: int
) -> Iterator[pa.RecordBatch]:
    """Pack token ids into batches of sequences. Only the last batch can be short or padded."""
    batch_tokens = max(BATCH_TOKENS // length, 1) * length
    remainder = None
    for chunk in chunks:
        remainder = chunk.after(remainder)
        while len(remainder.ids) > batch_tokens:
            full_batch, remainder = remainder.cut(batch_tokens)
            yield full_batch.as_sequences(length)
    if remainder is not None:
        yield remainder.as_sequences(length)


def _write_file(path: str, batches: Iterator[pa.RecordBatch]) -> dict[str, int] | None:
    """Write the batches and return sequence and token counts, or None if there are no batches."""
    first = next(batches, None)
    if first is None:
        return None
    totals = {"n_sequences": 0, "n_tokens": 0}
    filesystem, fs_path = _resolve_filesystem(path)
    with filesystem.open_output_stream(fs_path) as sink, pa.ipc.new_file(
        sink, first.schema
    ) as writer:
        for batch in chain([first], batches):
            writer.write_batch(batch)
            totals["n_sequences"] += len(batch)
            totals["n_tokens"] += batch["mask"].values.true_count
    return totals


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow filesystem and a path within it."""
    scheme, _, rest = path.partition(":/")
    if scheme == "file" or not rest:
        return fs.LocalFileSystem(), f"/{rest.lstrip('/')}" if rest else path
    return fs.FileSystem.from_uri(f"s3:/{rest}" if scheme == "s3a" else path)
