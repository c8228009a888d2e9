"""NumPy helpers for ragged arrays: variable-length sequences stored in one flat array.

Sequence ``i`` runs from ``offsets[i]`` to ``offsets[i + 1]``, as in Arrow.
"""

import numpy as np
import pyarrow as pa

# The odd number nearest to 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit hash mix in which each output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(32))) * GOLDEN_RATIO_64
    values ^= values >> np.uint64(29)
    values *= GOLDEN_RATIO_64
    values ^= values >> np.uint64(32)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sequence_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that contains each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changed)


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the offsets of a string or binary array without nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each element as a uint64, zero-padded past the end."""
    return np.ndarray(
        len(data), "<u8", data.tobytes() + bytes(8), strides=data.itemsize
    )


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
