"""Detect and remove evaluation benchmark contamination in a corpus.

A word-level sliding window computes a 64-bit SimHash at each position of every document.
Multi-index hashing on the fingerprints' 16-bit blocks retrieves all benchmark windows within a
Hamming radius: if two fingerprints differ in at most ``r`` bits, one of their four blocks differs
in at most ``r // 4``. Each candidate is then verified using the exact weighted Jaccard similarity
between the shingles of the full benchmark item and those of the aligned passage.

One pass per distinct item length is too expensive for a real benchmark, so window sizes grow in
steps of about 25%. Each item is indexed at every offset, using the largest window size that fits.

The benchmark is sharded by byte size and broadcast, and the corpus is scanned once per shard.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import lengths_to_offsets, sequence_indices, concat_ranges
from tickloom.llm.corpus import digest, unique_column_name, text_or_empty
from tickloom.llm.steps import lookup_join, materialize
from tickloom.llm.tasks import make_text_udf
from tickloom.llm.words import WordSpans, compute_shingle_hashes

# Number of windows fingerprinted per chunk, sized so that the bit counts fit in the CPU cache.
SLAB_WORDS = 2**13

_NUM_BLOCKS = 4
_MATCH_ARROW_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "first_word": pa.int64(),
        "n_words": pa.int64(),
        "similarity": pa.float64(),
    }
)
_MATCHES_SCHEMA = "array<struct<item_id: bigint, first_word: bigint, n_words: bigint, similarity: double>>"


@dataclass(frozen=True)
class LeakSearchConfig:
    """Leak detection settings: the Hamming ``radius`` and the shingle ``similarity`` threshold.

    Shingles are weighted by letter count times frequency, which downweights runs of short common
    words. ``shard_bytes`` is the target size of a benchmark shard and does not affect results.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    radius: int = 7
    shard_bytes: int = 4 * 2**20


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Find the rows of ``docs`` that contain a passage from ``benchmark`` (``item_id``, ``text``).

    Returns ``doc_id``, the maximum ``similarity``, and ``matches``: the best passage for each leaked
    item, with ties broken by earliest position. Matching ignores case, punctuation and whitespace.

    Null or empty texts and items shorter than one shingle never match. Long texts are not truncated.
    Duplicate documents are each reported, duplicate items are deduplicated, and null ids are
    preserved. The result is empty if either input is empty. Other columns are ignored.
    """
    matches = _find_matches(docs, _shard_benchmark(benchmark, config), config)
    matches_by_digest = matches.groupBy("digest").agg(
        F.min("shard").alias("shard"),
        F.sort_array(F.collect_set("match")).alias("matches"),
    )
    # Emit each input row once by keeping only its first match in the first matching shard.
    first_matches = matches.filter("place = 0").select("doc_id", "digest", "shard")
    return lookup_join(first_matches, matches_by_digest, ["digest", "shard"]).select(
        "doc_id", F.array_max("matches.similarity").alias("similarity"), "matches"
    )


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the rows reported by ``find_leaks``, preserving all columns.

    The first shard is applied as a filter, so a single-shard benchmark needs no join or shuffle.
    """
    first_shard, *other_shards = _shard_benchmark(benchmark, config)
    if other_shards:
        join_key = unique_column_name(docs, "digest")
        leak_digests = (
            _find_matches(docs, other_shards, config)
            .select(F.col("digest").alias(join_key))
            .distinct()
        )
        keyed_docs = docs.withColumn(join_key, digest(text_or_empty()))
        docs = lookup_join(keyed_docs, leak_digests, [join_key], "left_anti").drop(
            join_key
        )
    matches, _ = _build_shard_matcher(first_shard, config)
    return docs.filter(F.size(matches) == 0)


def _shard_benchmark(benchmark: DataFrame, config: LeakSearchConfig) -> list[DataFrame]:
    """Hash-partition the distinct items into one or more shards of up to about ``shard_bytes``."""
    items = materialize(
        benchmark.select(
            F.col("item_id").cast("bigint"), text_or_empty().alias("text")
        ).distinct()
    )
    (n_bytes,) = items.selectExpr("nvl(sum(octet_length(text) + 8), 0)").first()
    n_shards = n_bytes // config.shard_bytes + 1
    return [
        items.filter(f"pmod(xxhash64(item_id, text), {n_shards}) = {i}")
        for i in range(n_shards)
    ]


def _build_shard_matcher(
    shard: DataFrame, config: LeakSearchConfig
) -> tuple[Column, Broadcast]:
    """Return a column of the shard's matches in ``text`` and the broadcast variable it uses."""
    spark = shard.sparkSession
    shard_broadcast = spark.sparkContext.broadcast(
        _BenchmarkShard(shard.toArrow(), config)
    )
    match_udf = make_text_udf(
        spark,
        lambda texts: shard_broadcast.value.matches(texts),
        _MATCHES_SCHEMA,
        2**18,
    )
    return match_udf(F.col("text")), shard_broadcast


def _find_matches(
    docs: DataFrame, shards: Sequence[DataFrame], config: LeakSearchConfig
) -> DataFrame:
    """Return one row per ``match`` with ``doc_id``, ``digest``, ``shard`` and its index ``place``."""

    def search_shard(shard_id: int) -> DataFrame:
        matches, shard_broadcast = _build_shard_matcher(shards[shard_id], config)
        exploded = docs.select(
            "doc_id", "text", F.posexplode(matches).alias("place", "match")
        )
        materialized = materialize(
            exploded.withColumn("digest", digest(text_or_empty())).drop("text")
        )
        shard_broadcast.unpersist()
        return materialized.withColumn("shard", F.lit(shard_id))

    return reduce(DataFrame.union, map(search_shard, range(len(shards))))


class SlidingSimHash:
    """Sliding-window SimHash over a sequence of hashes, computed from prefix sums of their bits."""

    def __init__(self, hashes: np.ndarray, max_window_size: int):
        self._count_type = np.min_scalar_type(max_window_size)
        bits = np.unpackbits(hashes.view(np.uint8)).astype(self._count_type, copy=False)
        # Pack several counters into each uint64. Prefix sums carry across counters, but the
        # difference of two sums is still exact because no counter overflows within a window.
        packed = bits.reshape(-1, 64).view(np.uint64)
        self._totals = np.zeros((len(packed) + 1, packed.shape[1]), np.uint64)
        np.cumsum(packed, axis=0, out=self._totals[1:])

    def fingerprints(self, window_size: int) -> np.ndarray:
        """Return each window's fingerprint: the bitwise majority of its ``window_size`` hashes."""
        counts = (self._totals[window_size:] - self._totals[:-window_size]).view(
            self._count_type
        )
        return np.packbits(counts > window_size // 2).view(np.uint64)


class HammingIndex:
    """Index for finding all fingerprints within Hamming distance ``radius`` of a query."""

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        values = np.arange(2**16, dtype=np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // _NUM_BLOCKS]
        self._tables = []
        for block in _split_fingerprints(fingerprints):
            keys = (block[:, None] ^ flip_masks).ravel()
            counts = np.bincount(keys, minlength=2**16)
            postings = (keys.argsort() // len(flip_masks)).astype(np.int32)
            self._tables.append(
                (counts > 0, lengths_to_offsets(counts).astype(np.int32), postings)
            )

    def neighbours(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of query and neighbour indices. Pairs may be duplicated."""
        query_idx, candidate_idx = [], []
        for block, (occupied, offsets, postings) in zip(
            _split_fingerprints(queries), self._tables
        ):
            hits = np.flatnonzero(occupied.take(block))
            keys = block[hits].astype(np.int64)
            counts = offsets[keys + 1] - offsets[keys]
            query_idx.append(np.repeat(hits, counts))
            candidate_idx.append(postings[concat_ranges(offsets[keys], counts)])
        query_idx = np.concatenate(query_idx)
        candidate_idx = np.concatenate(candidate_idx)
        in_radius = (
            np.bitwise_count(queries[query_idx] ^ self._fingerprints[candidate_idx])
            <= self._radius
        )
        return query_idx[in_radius], candidate_idx[in_radius]


def _split_fingerprints(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _NUM_BLOCKS).T


class _HashedPassages:
    """Word hashes for a batch of texts."""

    def __init__(self, texts: pa.Array):
        words = WordSpans.of_letters(texts)
        self.hashes = words.hashes()
        self.letters = words.lengths
        self.offsets = words.offsets

    def shingles(self, start: int, stop: int, size: int) -> Counter:
        """Return the weight of each shingle in the word range ``[start, stop)``."""
        letter_offsets = lengths_to_offsets(self.letters[start:stop])
        shingles = compute_shingle_hashes(self.hashes[start:stop], size)
        weights = Counter()
        for shingle, weight in zip(
            shingles.tolist(), (letter_offsets[size:] - letter_offsets[:-size]).tolist()
        ):
            weights[shingle] += weight
        return weights


@dataclass(frozen=True)
class _BenchmarkShard:
    """A shard of benchmark items. Each worker builds the index lazily on first use."""

    items: pa.Table
    search: LeakSearchConfig

    def matches(self, texts: pa.Array) -> pa.Array:
        docs = _HashedPassages(texts)
        item_offsets = self._passages.offsets
        shingle_size = self.search.shingle_words
        best_matches: list[dict[int, dict]] = [{} for _ in range(len(texts))]
        for doc, item, aligned_start in sorted(set(self._candidates(docs))):
            start = max(aligned_start, docs.offsets[doc])
            stop = min(
                aligned_start + item_offsets[item + 1] - item_offsets[item],
                docs.offsets[doc + 1],
            )
            doc_shingles = docs.shingles(start, stop, shingle_size)
            item_shingles = self._passages.shingles(
                item_offsets[item], item_offsets[item + 1], shingle_size
            )
            similarity = (doc_shingles & item_shingles).total() / (
                doc_shingles | item_shingles
            ).total()
            best_similarity = best_matches[doc].get(item, {}).get("similarity", 0)
            if similarity >= self.search.similarity and similarity > best_similarity:
                best_matches[doc][item] = {
                    "item_id": self.items["item_id"][item].as_py(),
                    "first_word": start - docs.offsets[doc],
                    "n_words": stop - start,
                    "similarity": similarity,
                }
        return pa.array(
            [list(by_item.values()) for by_item in best_matches],
            pa.list_(_MATCH_ARROW_TYPE),
        )

    def _candidates(self, docs: _HashedPassages) -> Iterator[tuple[int, int, int]]:
        """Yield (document index, item index, aligned item start) for each SimHash window match."""
        max_window_size = max(self._indexes, default=1)
        for chunk_start in range(0, len(docs.hashes), SLAB_WORDS):
            simhash = SlidingSimHash(
                docs.hashes[
                    chunk_start : chunk_start + SLAB_WORDS + max_window_size - 1
                ],
                max_window_size,
            )
            for window_size, (index, window_starts) in self._indexes.items():
                windows, neighbours = index.neighbours(
                    simhash.fingerprints(window_size)[:SLAB_WORDS]
                )
                if len(windows):
                    doc_pos = chunk_start + windows
                    item_pos = window_starts[neighbours]
                    doc = sequence_indices(docs.offsets, doc_pos)
                    item = sequence_indices(self._passages.offsets, item_pos)
                    aligned_start = doc_pos - (item_pos - self._passages.offsets[item])
                    in_bounds = doc_pos + window_size <= docs.offsets[doc + 1]
                    yield from map(
                        tuple,
                        np.column_stack([doc, item, aligned_start])[in_bounds].tolist(),
                    )

    @cached_property
    def _passages(self) -> _HashedPassages:
        return _HashedPassages(self.items["text"].combine_chunks())

    @cached_property
    def _indexes(self) -> dict[int, tuple[HammingIndex, np.ndarray]]:
        """Map each window size to an index of item windows and their starting word positions."""
        starts = self._passages.offsets[:-1]
        lengths = np.diff(self._passages.offsets)
        indexes, size = {}, self.search.shingle_words
        while size <= lengths.max(initial=0):
            next_size = size + size // 4 + 1
            in_bucket = (size <= lengths) & (lengths < next_size)
            if in_bucket.any():
                word_idx = concat_ranges(starts[in_bucket], lengths[in_bucket])
                windows = concat_ranges(
                    lengths_to_offsets(lengths[in_bucket])[:-1],
                    lengths[in_bucket] - size + 1,
                )
                fingerprints = SlidingSimHash(
                    self._passages.hashes[word_idx], size
                ).fingerprints(size)
                indexes[size] = (
                    HammingIndex(fingerprints[windows], self.search.radius),
                    word_idx[windows],
                )
            size = next_size
        return indexes
