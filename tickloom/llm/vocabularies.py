"""Shared helpers for the tokenization operators: vocabulary loading and per-word token caching."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm.arrays import list_array, lengths_to_offsets

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.tiktoken"

# Vocabularies are broadcast, so their file size is capped.
MOST_FILE_BYTES = 64 * 2**20

MOST_TABLE_BYTES = 32 * 2**20


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> str:
    """Return the contents of a tokenizer file. The file only needs to exist on the driver."""
    file = Path(path)
    if file.stat().st_size > MOST_FILE_BYTES:
        raise ValueError(f"{path} is too large to broadcast")
    return file.read_text(encoding="utf-8")


class WordTokenCache:
    """Caches the token IDs of the distinct words a worker has processed.

    When the cache is full, the newer half is evicted. Frequent words tend to appear early, so they
    remain cached.
    """

    def __init__(self, encode_words: Callable[[pa.Array], pa.ListArray]):
        self._encode_words = encode_words
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.ListArray) -> pa.ListArray:
        """Return the token IDs for each text, given as a list of words."""
        words = texts.flatten().dictionary_encode()
        cache_indices = self._rows_of(words.dictionary.cast(pa.string()))
        token_ids = self._ids.take(cache_indices).take(words.indices)
        if self._words.nbytes + self._ids.nbytes > MOST_TABLE_BYTES:
            n_retained = len(self._words) // 2
            self._words, self._ids = self._words[:n_retained], self._ids[:n_retained]
        word_offsets = lengths_to_offsets(texts.value_lengths().to_numpy())
        return list_array(token_ids.offsets.to_numpy()[word_offsets], token_ids.values)

    def _rows_of(self, words: pa.Array) -> np.ndarray:
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            self._ids = pa.concat_arrays(
                [self._ids, self._encode_words(words.take(misses))]
            )
            self._words = pa.concat_arrays([self._words, words.take(misses)])
        return cache_indices
