"""Exact substring deduplication: find and remove long byte strings that repeat in a corpus.

A corpus-wide suffix array does not fit on one machine, so it is built in buckets that can be
searched independently. The *anchor* (minimizer) of a window of ``least`` bytes is the minimum hash
of its n-grams, so identical windows have the same anchor. Consecutive windows with the same anchor
form a *tile*, and every occurrence of a window falls in a tile with that anchor.

1. Count only the anchors. A tile whose anchor occurs once has no repeats and is never shuffled.
2. Deduplicate identical tiles before the shuffle, so a million copies cost the same as two.
3. Re-split buckets with too many distinct tiles using longer n-grams, up to the full window.
4. Use ``interval_tree`` to list each bucket's maximal repeats and all of their occurrences.
5. Map the repeats back to every occurrence of their tile and merge them across tiles.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.arrays import flat_bytes, sequence_indices, concat_ranges, run_starts
from tickloom.llm.corpus import text_or_empty
from tickloom.llm.interval_tree import covered_spans, ngram_hashes, maximal_repeats
from tickloom.llm.steps import lookup_join, run_with_temp_tables, materialize
from tickloom.llm.tasks import map_groups, prepare_session

# Number of windows per anchor computation, sized so that their hashes stay in the CPU cache.
WINDOWS_PER_CHUNK = 2**15

# Strings have two-integer composite keys: (id, hash) for documents and (anchor, hash) for tiles.
_DOC_KEY = ["owner", "hash"]
_TILE_KEY = ["anchor", "tile"]
_TILE_SCHEMA = "owner bigint, hash bigint, copies bigint, at int, size int, anchor bigint, recurs boolean"


@dataclass(frozen=True)
class SubstringDeduplicator:
    """Finds and removes repeated substrings of ``least`` bytes or more.

    ``bucket_tiles`` limits the number of distinct tiles per bucket, and therefore task memory.

    Texts are processed as UTF-8 without truncation, and null texts are treated as empty. A repeat
    never crosses a document boundary, but its occurrences may be in the same document and may
    overlap. Rows with null or duplicate ids are treated as ordinary documents, and duplicate rows
    count as repeats of each other. Empty input gives empty output. Other columns are ignored.
    """

    least: int = 200
    bucket_tiles: int = 2048

    def remove(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_bytes``, the ``removed`` spans and the ``kept`` bytes per row.

        All occurrences are removed, including the first. Each span has a ``start`` and an exclusive
        ``end`` byte offset, either of which may fall inside a multi-byte character.
        """

        def find_removed_spans() -> DataFrame:
            merged = _merge_spans(self._in_documents(docs, grouped=False), _DOC_KEY)
            return merged.groupBy(*_DOC_KEY).agg(
                F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed")
            )

        kept_segments = F.zip_with(
            F.array_prepend("removed.end", 0),
            F.array_append("removed.start", F.length("data")),
            lambda start, end: F.substring("data", start + 1, end - start).cast(
                "string"
            ),
        )
        return (
            _add_doc_keys(docs)
            .join(
                run_with_temp_tables(docs.sparkSession, find_removed_spans),
                _DOC_KEY,
                "left",
            )
            .withColumn("removed", F.coalesce("removed", F.array()))
            .select(
                "doc_id",
                F.length("data").cast("bigint").alias("n_bytes"),
                "removed",
                F.array_join(kept_segments, "").cast("binary").alias("kept"),
            )
        )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``group_id``, ``doc_id``, ``start`` and ``end`` per maximal repeat occurrence.

        Repeats from adjacent tiles are merged if they occur in the same locations. As a result, if
        part of a repeat (``least`` bytes or more) also occurs elsewhere, the repeat may be reported
        as separate fragments around that part.
        """

        def find_groups() -> DataFrame:
            occurrences = materialize(self._in_documents(docs, grouped=True))
            first_occurrence = F.min(F.struct(*_DOC_KEY, "start")).alias("first")
            relative_positions = materialize(
                occurrences.join(
                    occurrences.groupBy("piece").agg(first_occurrence), "piece"
                ).select(
                    "piece",
                    *_DOC_KEY,
                    F.col("first.start").alias("origin"),
                    F.expr("start - first.start AS shift"),
                    F.expr("end - start AS length"),
                )
            )
            layouts = relative_positions.groupBy("piece", "origin", "length").agg(
                F.bit_xor(F.xxhash64(*_DOC_KEY, "shift")).alias("layout")
            )
            spans = layouts.selectExpr("*", "origin AS start", "origin + length AS end")
            merged = _merge_spans(
                spans, ["layout"], F.min_by("piece", "start").alias("piece")
            )
            doc_keys = _add_doc_keys(docs).select("doc_id", *_DOC_KEY)
            return (
                relative_positions.join(merged, "piece")
                .join(doc_keys, _DOC_KEY)
                .select(
                    "piece", "doc_id", F.expr("start + shift"), F.expr("end + shift")
                )
                .toDF("group_id", "doc_id", "start", "end")
            )

        return run_with_temp_tables(docs.sparkSession, find_groups)

    def _in_documents(self, docs: DataFrame, grouped: bool) -> DataFrame:
        if self.least < 1:
            raise ValueError("a repeat must have at least one byte")
        prepare_session(docs.sparkSession)
        ngram_sizes = sorted(
            {max(self.least * percent // 100, 1) for percent in (32, 88, 100)}
        )
        strings = _add_doc_keys(docs).select(
            *_DOC_KEY, "data", F.lit(1).cast("bigint").alias("copies")
        )
        # Duplicate rows share a key and each emits the same occurrences, so deduplicate them.
        return self._occurrences(strings, ngram_sizes, grouped).distinct()

    def _occurrences(
        self, strings: DataFrame, ngram_sizes: Sequence[int], grouped: bool
    ) -> DataFrame:
        """Return the ``start`` and ``end`` of repeats in ``strings``, computed per tile.

        If ``grouped``, emit one row per occurrence of each ``piece``; otherwise merge the spans
        within each tile.
        """
        tiles = self._shared_tiles(strings, ngram_sizes[0])
        distinct_tiles = materialize(
            tiles.groupBy(*_TILE_KEY, "data").agg(F.sum("copies").alias("copies"))
        )
        bucket_sizes = distinct_tiles.groupBy("anchor").count()
        skewed_anchors = materialize(
            bucket_sizes.filter(F.col("count") > self.bucket_tiles).select("anchor")
        )
        if len(ngram_sizes) == 1 or skewed_anchors.isEmpty():
            repeats = self._scan(distinct_tiles, grouped)
        else:
            regular_tiles, skewed_tiles = (
                lookup_join(distinct_tiles, skewed_anchors, ["anchor"], how)
                for how in ("anti", "semi")
            )
            skewed_strings = skewed_tiles.withColumnsRenamed(
                dict(zip(_TILE_KEY, _DOC_KEY))
            )
            string_repeats = self._occurrences(skewed_strings, ngram_sizes[1:], grouped)
            tile_repeats = string_repeats.withColumnsRenamed(
                dict(zip(_DOC_KEY, _TILE_KEY))
            )
            repeats = self._scan(regular_tiles, grouped).unionByName(tile_repeats)
        return tiles.join(repeats, _TILE_KEY).selectExpr(
            *_DOC_KEY, "at + start AS start", "at + end AS end", "piece"
        )

    def _shared_tiles(self, strings: DataFrame, ngram_size: int) -> DataFrame:
        """Return tiles whose anchor occurs more than once, with their bytes and offset ``at``."""

        def split_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                tiles = _split_into_tiles(
                    *flat_bytes(batch["data"]), self.least, ngram_size
                )
                string_idx = tiles.pop("string")
                parent_columns = {
                    name: batch[name].take(string_idx) for name in (*_DOC_KEY, "copies")
                }
                yield pa.record_batch(parent_columns | tiles)

        def extract_shared_tiles() -> DataFrame:
            tile_metadata = materialize(strings.mapInArrow(split_batches, _TILE_SCHEMA))
            total = F.expr("sum(copies + int(recurs)) AS total")
            shared_anchors = materialize(
                tile_metadata.groupBy("anchor")
                .agg(total)
                .filter("total > 1")
                .drop("total")
            )
            tiles_by_string = materialize(
                tile_metadata.join(shared_anchors, "anchor", "semi")
                .groupBy(*_DOC_KEY)
                .agg(
                    F.sort_array(F.collect_set(F.struct("at", "size", "anchor"))).alias(
                        "tiles"
                    )
                )
            )
            return (
                strings.join(tiles_by_string, _DOC_KEY)
                .select(*_DOC_KEY, "copies", "data", F.inline("tiles"))
                .selectExpr(
                    *_DOC_KEY,
                    "copies",
                    "at",
                    "anchor",
                    "substr(data, at + 1, size) AS data",
                )
                .withColumn("tile", F.xxhash64("data"))
            )

        return run_with_temp_tables(strings.sparkSession, extract_shared_tiles)

    def _scan(self, tiles: DataFrame, grouped: bool) -> DataFrame:
        def scan_batch(batch: pa.RecordBatch, _bounds: np.ndarray) -> pa.RecordBatch:
            data, offsets = flat_bytes(batch["data"])
            strings = data, offsets, batch["copies"].to_numpy() > 1
            if grouped:
                start, end, repeat_hashes = _list_occurrences(
                    maximal_repeats(*strings, self.least), data
                )
            else:
                start, end = covered_spans(*strings, self.least)
                repeat_hashes = np.zeros(len(start), np.int64)
            tile_idx = sequence_indices(offsets, start)
            relative_bounds = [
                (pos - offsets[tile_idx]).astype(np.int32) for pos in (start, end)
            ]
            columns = [
                *batch.select(_TILE_KEY).take(tile_idx).columns,
                *relative_bounds,
                repeat_hashes,
            ]
            return pa.record_batch(columns, [*_TILE_KEY, "start", "end", "piece"])

        schema = "anchor bigint, tile bigint, start int, end int, piece bigint"
        return map_groups(tiles, ["anchor"], scan_batch, schema, 4 * WINDOWS_PER_CHUNK)


def _add_doc_keys(docs: DataFrame) -> DataFrame:
    data = text_or_empty().cast("binary")
    owner = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0))
    keys = owner.alias("owner"), F.xxhash64(data).alias("hash")
    return docs.select("doc_id", *keys, data.alias("data"))


def _merge_spans(
    spans: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Merge overlapping or adjacent spans per key. Each key's spans must be in one document."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("apart", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("apart").over(window))
        .groupBy(*keys, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), *extra_aggs)
    )


def _split_into_tiles(
    data: np.ndarray, offsets: np.ndarray, window_size: int, ngram_size: int
) -> dict:
    """Split strings into tiles of consecutive windows that share an anchor.

    Returns each tile's ``string`` index, offset ``at``, ``size``, ``anchor`` and whether that
    anchor ``recurs`` nearby. The anchor never changes in periodic text, so tiles are capped at
    ``window_size`` windows.
    """
    changes, anchors, recurring = _anchor_changes(data, window_size, ngram_size)
    starts = np.union1d(changes, offsets[offsets < len(data)])
    string_idx = sequence_indices(offsets, starts)
    stops = np.minimum(
        np.append(starts, len(data))[1:], offsets[string_idx + 1] - window_size + 1
    )
    tile_counts = -(-np.maximum(stops - starts, 0) // window_size)
    string_idx = np.repeat(string_idx, tile_counts)
    stops = np.repeat(stops, tile_counts)
    starts = np.repeat(starts, tile_counts) + window_size * concat_ranges(
        0, tile_counts
    )
    anchors = anchors[sequence_indices(changes, starts)]
    return {
        "string": string_idx,
        "at": (starts - offsets[string_idx]).astype(np.int32),
        "size": (np.minimum(stops - starts, window_size) + window_size - 1).astype(
            np.int32
        ),
        "anchor": anchors,
        "recurs": np.isin(anchors, recurring),
    }


def _anchor_changes(
    data: np.ndarray, window_size: int, ngram_size: int
) -> tuple[np.ndarray, ...]:
    """Return the offsets where the anchor changes, the new anchors and those that recur nearby."""
    chunk_results = [3 * [np.empty(0, np.int64)]]
    for chunk_start in range(0, len(data) - window_size + 1, WINDOWS_PER_CHUNK):
        hashes = ngram_hashes(
            data[chunk_start : chunk_start + WINDOWS_PER_CHUNK + 2 * window_size],
            ngram_size,
        ).view(np.int64)
        rolling_min, width = hashes, 1
        while step := min(width, window_size - ngram_size + 1 - width):
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        changes = run_starts(rolling_min[:WINDOWS_PER_CHUNK])
        candidates = np.flatnonzero(hashes <= rolling_min[changes].max())
        candidates = candidates[hashes[candidates].argsort(kind="stable")]
        recurs_nearby = (hashes[candidates[1:]] == hashes[candidates[:-1]]) & (
            np.diff(candidates) < window_size
        )
        chunk_results.append(
            [
                chunk_start + changes,
                rolling_min[changes],
                np.unique(hashes[candidates[1:][recurs_nearby]]),
            ]
        )
    positions, anchors, recurring = map(np.concatenate, zip(*chunk_results))
    changes = run_starts(anchors)
    return positions[changes], anchors[changes], recurring


def _list_occurrences(
    repeats: Iterator[tuple[int, list[int]]], data: np.ndarray
) -> np.ndarray:
    """Return the start, end and content hash of every occurrence of each repeat."""
    rows = []
    for length, starts in repeats:
        repeat_hash = (
            xxhash.xxh3_64_intdigest(data[starts[0] : starts[0] + length]) - 2**63
        )
        rows += [(start, start + length, repeat_hash) for start in set(starts)]
    return np.array(rows, np.int64).reshape(-1, 3).T.copy()
