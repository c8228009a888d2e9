"""Build word shingle sets sorted in a corpus-wide order, rarest first.

Prefix filtering is exact under any ordering, but only selective if rare shingles come first.
Counting shingles directly would shuffle more data than the corpus itself. Instead, words are
counted in a fixed-size hash table, and each shingle is ranked by the mean log count of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    mix64,
)
from tickloom.llm.corpus import text_or_empty
from tickloom.llm.tasks import prepare_session, iter_text_blocks
from tickloom.llm.words import WordSpans, compute_shingle_hashes

SLOT_BITS = 20
BLOCK_BYTES = 2**18

# A shingle is packed into a positive bigint: rank in the high bits, hash in the low _HASH_BITS.
_HASH_BITS = 52
_STEPS_PER_DOUBLING = 32


@dataclass(frozen=True)
class Shingler:
    """Converts texts into sets of shingles of ``size`` words.

    ``commonness`` holds the scaled log word count of each hash slot.
    """

    size: int
    commonness: np.ndarray

    @classmethod
    def for_corpus(cls, docs: DataFrame, size: int) -> Shingler:
        """Build a shingler from the word frequencies in ``docs``."""
        prepare_session(docs.sparkSession)
        partial_counts = docs.select(text_or_empty()).mapInArrow(
            _count_words, "slot bigint, count bigint"
        )
        slots, counts = partial_counts.groupBy("slot").sum("count").toArrow().columns
        log_counts = np.zeros(2**SLOT_BITS, np.uint16)
        log_counts[slots.to_numpy()] = _STEPS_PER_DOUBLING * np.log2(counts.to_numpy())
        return cls(size, log_counts)

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles in ascending order, and the per-text offsets.

        A text with fewer than ``size`` words is padded to one shingle; a text with no words has
        no shingles.
        """
        words = WordSpans.between_spaces(texts)
        n_words = np.diff(words.offsets)
        padding = np.where(n_words > 0, np.maximum(self.size - n_words, 0), 0)
        hashes = np.insert(
            words.hashes(), np.repeat(words.offsets[1:], padding), GOLDEN_RATIO_64
        )
        counts = np.maximum(n_words + padding - self.size + 1, 0)
        starts = concat_ranges(lengths_to_offsets(n_words + padding)[:-1], counts)

        prefix_sums = lengths_to_offsets(
            self.commonness.take(_slots(hashes)).astype(np.int64)
        )
        ranks = (prefix_sums[self.size :] - prefix_sums[: -self.size]) // self.size
        shingle_hashes = mix64(compute_shingle_hashes(hashes, self.size)) >> np.uint64(
            64 - _HASH_BITS
        )
        shingles = (ranks << _HASH_BITS | shingle_hashes.view(np.int64))[starts]
        offsets = lengths_to_offsets(counts)
        for start, stop in pairwise(offsets.tolist()):
            shingles[start:stop].sort()
        distinct_idx = run_starts(shingles, np.repeat(np.arange(len(counts)), counts))
        return shingles[distinct_idx], distinct_idx.searchsorted(offsets)


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).view(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(2**SLOT_BITS, np.int64)
    for texts in iter_text_blocks((batch[0] for batch in batches), BLOCK_BYTES):
        np.add.at(counts, _slots(WordSpans.between_spaces(texts).hashes()), 1)
    used_slots = np.flatnonzero(counts)
    yield pa.record_batch({"slot": used_slots, "count": counts[used_slots]})
