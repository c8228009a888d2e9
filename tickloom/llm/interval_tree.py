"""Find maximal repeats in a small batch of byte strings using an enhanced suffix array.

Suffixes that share a prefix form a contiguous interval in the suffix array. These longest common
prefix (LCP) intervals nest into a tree, which is traversed bottom-up in one pass with a stack. An
interval's common prefix is right-maximal: it cannot be extended to the right in all occurrences.
If it is also left-diverse (the preceding bytes differ), it is a maximal repeat, and the interval
contains all of its occurrences.
"""

from collections.abc import Iterator, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tickloom.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    mix64,
)

# Sentinel for the start of a string or for differing preceding bytes. Never equals a real byte.
DIVERSE = -1

# Number of bytes compared per iteration when computing the LCP of adjacent suffixes.
_STRIDE = 64


def ngram_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` bytes using prefix doubling."""
    if length < 8:
        hashes = mix64(data.astype(np.uint64) + GOLDEN_RATIO_64)
        hashed_length = 1
    else:
        hashes = mix64(sliding_uint64(data)[:-7] + GOLDEN_RATIO_64)
        hashed_length = 8
    while hashed_length < length:
        step = min(hashed_length, length - hashed_length)
        combined = hashes[:-step] * GOLDEN_RATIO_64
        combined ^= combined >> np.uint64(31)
        combined += hashes[step:]
        hashes = combined
        hashed_length = hashed_length + step
    return hashes


def maximal_repeats(
    data: np.ndarray, offsets: np.ndarray, is_duplicated: np.ndarray, min_length: int
) -> Iterator[tuple[int, list[int]]]:
    """Yield the length and all positions of each maximal repeat of at least ``min_length`` bytes.

    ``data`` holds the concatenated strings, each at least ``min_length`` bytes long.
    ``is_duplicated`` flags the strings that represent multiple identical copies.
    """
    starts, lcp, prev_bytes = _enhanced_suffix_array(
        data, offsets, is_duplicated, min_length
    )
    for length, start, stop in left_diverse_intervals(lcp, prev_bytes):
        yield length, starts[start:stop].tolist()


def covered_spans(
    data: np.ndarray, offsets: np.ndarray, is_duplicated: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping occurrences of ``maximal_repeats`` and return the span starts and ends.

    Only the longest repeat at each start position matters, so nested occurrences are never listed.
    Intervals arrive in post-order, so iterating in reverse lets children overwrite their parents.
    """
    starts, lcp, prev_bytes = _enhanced_suffix_array(
        data, offsets, is_duplicated, min_length
    )
    max_lengths = np.zeros(len(starts), np.int32)
    for length, start, stop in reversed(list(left_diverse_intervals(lcp, prev_bytes))):
        max_lengths[start:stop] = length
    order = starts.argsort()
    order = order[max_lengths[order] > 0]
    max_ends = np.maximum.accumulate((starts + max_lengths)[order])
    first_idx = np.flatnonzero(starts[order] >= np.append(0, max_ends)[:-1])
    last_idx = np.append(first_idx, len(order))[1:] - 1
    return starts[order[first_idx]], max_ends[last_idx]


def left_diverse_intervals(
    lcp: Sequence[int], prev_bytes: Sequence[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield (prefix length, start rank, exclusive end rank) for each left-diverse LCP interval.

    ``lcp[i]`` is the common prefix length of the suffixes at ranks ``i`` and ``i + 1``, and
    ``prev_bytes[i]`` is the byte preceding the suffix at rank ``i``.
    """
    stack = [[0, 0, DIVERSE]]
    for rank, (depth, byte) in enumerate(zip([*lcp, 0], prev_bytes)):
        start = rank
        while depth < stack[-1][0]:
            length, start, sibling_byte = stack.pop()
            byte = byte if byte == sibling_byte else DIVERSE
            if byte == DIVERSE:
                yield length, start, rank + 1
        if depth > stack[-1][0]:
            stack.append([depth, start, byte])
        elif byte != stack[-1][2]:
            stack[-1][2] = DIVERSE


def _enhanced_suffix_array(
    data: np.ndarray, offsets: np.ndarray, is_duplicated: np.ndarray, min_length: int
) -> tuple[np.ndarray, list[int], list[int]]:
    """Build the suffix array, LCP array and preceding bytes for the candidate suffixes."""
    starts, string_ids, prev_bytes = _candidate_suffixes(
        data, offsets, is_duplicated, min_length
    )
    raw = data.tobytes()
    ends = offsets[string_ids + 1]
    suffixes = list(map(slice, starts.tolist(), ends.tolist()))
    order = np.array(
        sorted(range(len(starts)), key=lambda i: raw[suffixes[i]]), np.int64
    )
    order = np.repeat(order, 1 + is_duplicated[string_ids[order]])
    lcp = _common_prefix_lengths(data, starts[order], ends[order])
    return (
        starts[order],
        np.where(lcp < min_length, 0, lcp).tolist(),
        prev_bytes[order].tolist(),
    )


def _candidate_suffixes(
    data: np.ndarray, offsets: np.ndarray, is_duplicated: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the positions, string indices and preceding bytes of the suffixes to sort.

    Suffixes are bucketed by a hash of their first ``min_length`` bytes. If all suffixes in a bucket
    have the same preceding byte, it has no left-diverse interval and is pruned. Hash collisions
    only add extra candidates.
    """
    counts = np.diff(offsets) - min_length + 1
    starts = concat_ranges(offsets[:-1], counts)
    prev_bytes = data[starts - 1].astype(np.int16)
    prev_bytes[lengths_to_offsets(counts)[:-1]] = DIVERSE
    string_ids = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    hashes = ngram_hashes(data, min_length)[starts]
    order = hashes.argsort()
    bucket_starts = run_starts(hashes[order])
    bucket_sizes = np.diff(bucket_starts, append=len(order))
    min_byte, max_byte = (
        f.reduceat(prev_bytes[order], bucket_starts) for f in (np.minimum, np.maximum)
    )
    is_repeated = (bucket_sizes > 1) | is_duplicated[string_ids[order[bucket_starts]]]
    candidates = order[
        np.repeat(
            is_repeated & ((min_byte == DIVERSE) | (min_byte != max_byte)), bucket_sizes
        )
    ]
    return starts[candidates], string_ids[candidates], prev_bytes[candidates]


def _common_prefix_lengths(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute the LCP length of each pair of consecutive slices of ``data``."""
    windows = sliding_window_view(np.pad(data, (0, _STRIDE)), _STRIDE)
    lengths = ends - starts
    lcp = np.minimum(lengths[:-1], lengths[1:])
    pending = np.flatnonzero(starts[:-1] != starts[1:])
    offset = 0
    while len(pending):
        mismatches = (
            windows[starts[pending] + offset] != windows[starts[pending + 1] + offset]
        )
        has_mismatch = mismatches.any(axis=1)
        pairs = pending[has_mismatch]
        lcp[pairs] = np.minimum(
            lcp[pairs], offset + mismatches[has_mismatch].argmax(axis=1)
        )
        offset += _STRIDE
        pending = pending[lcp[pending] > offset]
    return lcp
