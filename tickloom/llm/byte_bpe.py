"""Vectorized byte-level BPE that applies merges across a corpus instead of one word at a time.

Each task deduplicates the words in its partition and concatenates them into a linked list of
tokens. An inverted index maps each mergeable token pair to the positions where it occurs. Merges
are processed in rank order; each is applied at all of its positions at once, and only the pairs to
the left and right of those positions are reindexed. No shuffle is required.
"""

from __future__ import annotations

import base64
import heapq
import sys
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.arrays import flat_bytes, list_array, concat_ranges, run_starts
from tickloom.llm.tasks import iter_text_blocks, make_text_udf
from tickloom.llm.vocabularies import WordTokenCache, read_vocabulary
from tickloom.llm.words import as_strings

# Pre-tokenization pattern for the public 50,256-token rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes of text per batch. Its uncached words are merged in one pass to amortize the fixed cost.
MERGE_BATCH_BYTES = 4 * 2**20

_NONE = -1


class ByteBpe:
    """Encode and decode columns with the ranks of a ``.tiktoken`` file, without special tokens.

    Both operations are row-wise, so document IDs, duplicate rows and other columns have no effect,
    and empty input gives empty output. Texts and words are never truncated.
    """

    def __init__(
        self, spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN
    ):
        merges_bc = spark.sparkContext.broadcast(
            MergeTable.parse(read_vocabulary(ranks_path), pattern)
        )

        @F.arrow_udf("binary")
        def decode_udf(ids: pa.Array) -> pa.Array:
            return merges_bc.value.decode(ids)

        self._decoded = decode_udf
        self._encoded = make_text_udf(
            spark,
            lambda texts: merges_bc.value.encode(texts),
            "array<int>",
            MERGE_BATCH_BYTES,
        )

    def encode(self, text: Column) -> Column:
        """Encode text as token IDs (empty for null or empty text). Ties merge left to right."""
        return self._encoded(text)

    def decode(self, ids: Column) -> Column:
        """Decode token IDs to bytes. Returns null for a null array or any null or unknown ID."""
        return self._decoded(ids)


class PreTokenizer:
    """Split texts into pattern matches, consistent with tiktoken's Unicode tables.

    The ``regex`` package may recognize newer letters and digits that tiktoken treats as symbols,
    so those are replaced with a placeholder symbol during matching.
    """

    def __init__(self, pattern: str):
        self._pattern = regex.compile(pattern)
        self._stand_ins = dict.fromkeys(
            map(ord, _chars_unknown_to_tiktoken()), "\ufffd"
        )
        self._least_lead_byte = min(
            (chr(n).encode()[0] for n in self._stand_ins), default=255
        )

    def split(self, texts: pa.Array) -> pa.ListArray:
        use_fast_path = flat_bytes(texts)[0].max(initial=0) < self._least_lead_byte
        split_fn = self._matches if use_fast_path else self._matches_with_stand_ins
        return pa.array(map(split_fn, as_strings(texts)), pa.list_(pa.string()))

    def _matches(self, text: str) -> list[str]:
        return self._pattern.findall(text, concurrent=False)

    def _matches_with_stand_ins(self, text: str) -> list[str]:
        matches = self._pattern.finditer(
            text.translate(self._stand_ins), concurrent=False
        )
        return [text[match.start() : match.end()] for match in matches]


@cache
def _chars_unknown_to_tiktoken() -> set[str]:
    alnum_pattern = r"[\p{L}\p{N}]"
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4").tobytes()
    alnum_chars = regex.sub(
        r"[^\p{L}\p{N}]+", "", code_points.decode("utf-32-le", "ignore")
    )
    ranks = {bytes([value]): value for value in range(256)}
    probe = tiktoken.Encoding(
        "probe", pat_str=alnum_pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return set(alnum_chars) - set(probe.decode(probe.encode_ordinary(alnum_chars)))


@dataclass(frozen=True)
class MergeTable:
    """A BPE vocabulary with a lookup from sorted token ``pairs`` to their ``merged`` tokens.

    A token's ID is also its rank.
    """

    splitter: PreTokenizer
    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray

    @classmethod
    def parse(cls, ranks_text: str, pattern: str) -> MergeTable:
        lines = (line.rpartition(" ") for line in ranks_text.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, _, rank in lines}
        merges = sorted(
            (_pair_key(*_last_merge(token, ranks)), rank)
            for token, rank in ranks.items()
            if len(token) > 1
        )
        pairs, merged = np.array([*merges, (np.iinfo(np.int64).max, _NONE)]).T.copy()
        id_to_token = {rank: token for token, rank in ranks.items()}
        tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        byte_ids = np.array([ranks[bytes([value])] for value in range(256)], np.int32)
        return cls(
            PreTokenizer(pattern), tokens, byte_ids, pairs, merged.astype(np.int32)
        )

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token's rank for each pair, or -1 if the pair is not mergeable."""
        keys = _pair_key(left.astype(np.int64), right)
        indices = self.pairs.searchsorted(keys)
        return np.where(self.pairs[indices] == keys, self.merged[indices], _NONE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words = [
            self.splitter.split(block) for block in iter_text_blocks([texts], 2**16)
        ]
        return self._table.encode(pa.concat_arrays(words))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        in_range = pc.and_(
            pc.greater_equal(ids.values, 0), pc.less(ids.values, len(self.tokens))
        )
        tokens = self.tokens.take(pc.if_else(in_range, ids.values, None))
        joined = pc.binary_join(list_array(ids.offsets.to_numpy(), tokens), b"")
        return pc.if_else(ids.is_valid(), joined, None)

    @cached_property
    def _table(self) -> WordTokenCache:
        return WordTokenCache(lambda words: _TokenLinkedList(self, words).run())


class _TokenLinkedList:
    """Doubly linked list of the tokens of non-empty words. All words end at one sentinel node."""

    def __init__(self, merges: MergeTable, words: pa.Array):
        data, self.offsets = flat_bytes(words)
        sentinel = len(data)
        self.merges = merges
        self.tokens = np.append(merges.byte_ids[data], np.int32(_NONE))
        self.after = np.arange(1, sentinel + 2, dtype=np.int32)
        self.before = np.arange(-1, sentinel, dtype=np.int32)
        self.after[self.offsets - 1] = self.before[self.offsets] = sentinel
        self.rank_at = np.full(sentinel + 1, _NONE, np.int32)
        self.index: dict[int, list[np.ndarray]] = {}
        self.due: list[int] = []

    def run(self) -> pa.ListArray:
        all_positions = np.arange(len(self.tokens), dtype=np.int32)
        for positions in np.array_split(all_positions, len(all_positions) // 2**18 + 1):
            self._index_pairs(positions)
        while self.due:
            self._apply(heapq.heappop(self.due))
        remaining = np.flatnonzero(self.tokens != _NONE)
        return list_array(remaining.searchsorted(self.offsets), self.tokens[remaining])

    def _index_pairs(self, positions: np.ndarray) -> None:
        """Index each position by the rank of the pair that currently starts there."""
        ranks = self.merges.rank_of(
            self.tokens[positions], self.tokens[self.after[positions]]
        )
        self.rank_at[positions] = ranks
        order = ranks.argsort()[np.count_nonzero(ranks == _NONE) :]
        ranks, positions = ranks[order], positions[order]
        starts = run_starts(ranks).tolist()
        for rank, (start, stop) in zip(
            ranks[starts].tolist(), pairwise([*starts, len(ranks)])
        ):
            if rank not in self.index:
                self.index[rank] = []
                heapq.heappush(self.due, rank)
            self.index[rank].append(positions[start:stop])

    def _apply(self, rank: int) -> None:
        """Merge all occurrences of the pair with this rank, skipping stale index entries."""
        candidates = np.concatenate(self.index.pop(rank))
        left = candidates[self.rank_at[candidates] == rank]
        if not len(left):
            return
        if self.tokens[left[0]] == self.tokens[self.after[left[0]]]:
            left = self._without_overlaps(np.sort(left))
        right = self.after[left]
        self.tokens[left] = rank
        self.tokens[right] = self.rank_at[right] = _NONE
        self.after[left] = self.after[right]
        self.before[self.after[left]] = left
        predecessors = self.before[left]
        self._index_pairs(
            np.concatenate([left, predecessors[self.tokens[predecessors] != rank]])
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in runs of one token, keeping every other pair from the left."""
        starts = np.flatnonzero(
            np.append(True, self.after[positions[:-1]] != positions[1:])
        )
        return positions[
            concat_ranges(0, np.diff(starts, append=len(positions))) % 2 == 0
        ]


def _pair_key(left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
    return left << 32 | right


def _last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[int, int]:
    """Recover the pair of token IDs that merge into ``token``, which rank files do not store."""
    parts = [bytes([value]) for value in token]
    token_rank = ranks[token]
    while len(parts) > 2:
        rank, i = min(
            (ranks.get(a + b, token_rank), i)
            for i, (a, b) in enumerate(pairwise(parts))
        )
        if rank >= token_rank:
            raise ValueError(f"no merges of lower rank lead to the token {token!r}")
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return ranks[parts[0]], ranks[parts[1]]
