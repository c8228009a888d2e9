"""Split a batch of texts into words and hash them without creating a Python object per word."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64,
    flat_bytes,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)

_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class WordSpans:
    """Word spans within ``symbols``. Text ``i`` contains words ``offsets[i]:offsets[i + 1]``."""

    symbols: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> WordSpans:
        """Split texts on ASCII whitespace, lowercasing ASCII letters only."""
        data, text_offsets = flat_bytes(pc.ascii_lower(texts))
        symbols = np.insert(data, text_offsets[1:], 0x20)
        word_mask = (symbols != 0x20) & ((symbols < 0x09) | (symbols > 0x0D))
        return cls._from_marks(
            symbols, word_mask, text_offsets + np.arange(len(text_offsets))
        )

    @classmethod
    def of_letters(cls, texts: pa.Array) -> WordSpans:
        """Split texts into lowercased runs of Unicode letters, marks and digits."""
        utf16_texts = [f"{text} ".encode("utf-16-le") for text in as_strings(texts)]
        symbols = _build_lowercase_table().take(
            np.frombuffer(b"".join(utf16_texts), "<u2")
        )
        return cls._from_marks(
            symbols,
            symbols != 0,
            lengths_to_offsets([len(data) // 2 for data in utf16_texts]),
        )

    @classmethod
    def _from_marks(
        cls, symbols: np.ndarray, word_mask: np.ndarray, text_offsets: np.ndarray
    ) -> WordSpans:
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts = boundaries[::2].copy()
        return cls(
            symbols,
            starts,
            boundaries[1::2] - starts,
            np.searchsorted(starts, text_offsets),
        )

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_length`` symbols."""
        lengths = (
            self.lengths
            if prefix_length is None
            else np.minimum(self.lengths, prefix_length)
        )
        stride = 8 // self.symbols.itemsize
        sums = (
            self._load(self.starts, lengths) + lengths.view(np.uint64) * GOLDEN_RATIO_64
        )
        long_words = np.flatnonzero(lengths > stride)
        if len(long_words):
            n_extra_chunks = (lengths[long_words] - 1) // stride
            word_idx = np.repeat(long_words, n_extra_chunks)
            chunk_offsets = stride * concat_ranges(1, n_extra_chunks)
            chunks = self._load(
                self.starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
            )
            chunks = mix64(chunks + chunk_offsets.view(np.uint64) * GOLDEN_RATIO_64)
            sums[long_words] += np.add.reduceat(
                chunks, lengths_to_offsets(n_extra_chunks)[:-1]
            )
        return mix64(sums)

    def _load(self, positions: np.ndarray, n_symbols: np.ndarray) -> np.ndarray:
        masks = _LOW_BYTE_MASKS.take(n_symbols * self.symbols.itemsize, mode="clip")
        return self._eight_bytes[positions] & masks

    @cached_property
    def _eight_bytes(self) -> np.ndarray:
        return sliding_uint64(self.symbols)


def as_strings(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings, replacing invalid UTF-8 (which Spark allows) with U+FFFD."""
    return [
        data.decode(errors="replace")
        for data in texts.cast(pa.large_binary()).to_pylist()
    ]


def compute_shingle_hashes(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    """Return a hash for every full window of ``shingle_size`` consecutive words."""
    n_shingles = max(len(word_hashes) - shingle_size + 1, 0)
    hashes = word_hashes[:n_shingles].copy()
    for offset in range(1, shingle_size):
        hashes *= GOLDEN_RATIO_64
        hashes += word_hashes[offset : offset + n_shingles]
    return hashes


@cache
def _build_lowercase_table() -> np.ndarray:
    """Map each UTF-16 code unit to its lowercase form, or to 0 for non-word characters."""

    def to_lowercase_unit(char: str) -> int:
        is_word_char = unicodedata.category(char).startswith(("L", "M", "N", "Cs"))
        return ord(char.lower()[0]) if is_word_char else 0

    return np.array(
        [to_lowercase_unit(chr(code_unit)) for code_unit in range(2**16)], np.uint16
    )
