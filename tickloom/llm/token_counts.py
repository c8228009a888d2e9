"""Compute exact token counts without materialising the tokens.

Texts are concatenated and split into fixed-size chunks, ignoring word boundaries. All chunks run
through the counting transducer in parallel, producing a *state map* per chunk: a mapping from each
candidate entry state to the exit state and the number of tokens emitted. State maps compose
associatively, so a parallel prefix scan yields the cumulative count at every chunk.
"""

import json
import re
import unicodedata
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.normalizers import NFC

from tickloom.llm.arrays import lengths_to_offsets
from tickloom.llm.corpus import text_or_empty
from tickloom.llm.tasks import make_text_udf
from tickloom.llm.transducer import START, CountingTransducer, check_supported
from tickloom.llm.vocabularies import read_vocabulary
from tickloom.llm.words import as_strings

CHUNK = 64
CHUNKS_PER_SCAN = 2**15

# Number of lookback symbols used to predict a chunk's entry state.
RUN_UP = 12

_ABSENT = -1


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, matching the tokenizer's counts.

    No special tokens are added, and one that appears in a text counts as a single token. Null or
    empty texts have 0 bytes and 0 tokens; long texts are not truncated. Rows are processed
    independently without a shuffle, so null and duplicate ids are preserved and empty input gives
    empty output. Other columns are ignored.
    """
    spark = docs.sparkSession
    definition = read_vocabulary(tokenizer_path)
    check_supported(definition)
    counter = spark.sparkContext.broadcast(TokenCounter(definition))
    count_udf = make_text_udf(
        spark,
        lambda texts: counter.value.count(texts),
        "bigint",
        CHUNK * CHUNKS_PER_SCAN * 3 // 4,
    )
    return docs.select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        count_udf(F.col("text")).alias("n_tokens"),
    )


@dataclass(frozen=True)
class TokenCounter:
    """Counts tokens in blocks of texts. Each worker caches compiled transitions across blocks."""

    definition: str

    def count(self, texts: pa.Array) -> pa.Array:
        padded = [self._for_tape(text) for text in as_strings(texts)]
        chunks = np.frombuffer("".join(padded).encode("utf-32-le"), "<i4").reshape(
            -1, CHUNK
        )
        running_totals = [np.zeros(1, np.int64)]
        state = START
        for start in range(0, len(chunks), CHUNKS_PER_SCAN):
            state = self._transducer.trimmed(state)
            maps = _build_state_maps(
                self._transducer, chunks[start : start + CHUNKS_PER_SCAN], state
            )
            counts, state = _prefix_scan(*maps)
            running_totals.append(running_totals[-1][-1] + counts)
        offsets = lengths_to_offsets([len(text) // CHUNK for text in padded])
        return pa.array(np.diff(np.concatenate(running_totals)[offsets]))

    def _for_tape(self, text: str) -> str:
        """Normalise to NFC and pad with spaces to a chunk boundary, ending the last pre-token.

        Each special token is replaced with a standalone digit, which also counts as one token and
        ends the preceding pre-token.
        """
        text = self._special_tokens.sub(" 0 ", text)
        if not unicodedata.is_normalized("NFC", text):
            text = NFC().normalize_str(text)
        return text + " " * (CHUNK - len(text) % CHUNK)

    @cached_property
    def _special_tokens(self) -> re.Pattern:
        tokens = [
            token["content"] for token in json.loads(self.definition)["added_tokens"]
        ]
        return re.compile(
            "|".join(map(re.escape, sorted(tokens, key=len, reverse=True))) or "(?!)"
        )

    @cached_property
    def _transducer(self) -> CountingTransducer:
        return CountingTransducer(self.definition)


def _build_state_maps(
    transducer: CountingTransducer, chunks: np.ndarray, initial_state: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return entry states, exit states and token counts, each of shape (trials, chunks).

    Speculative trials are added until every exit state of a chunk is an entry state of the next.
    The state usually depends only on recent input, so the first prediction nearly always suffices.
    Long runs of a repeating pattern are the exception, so a state found there is tried on an
    exponentially growing number of subsequent chunks.
    """
    chunk_indices = np.arange(len(chunks))
    predicted_states, _ = transducer.run(
        np.full(len(chunks) - 1, START), chunks[:-1, -RUN_UP:]
    )
    pending = np.append(initial_state, predicted_states)
    entries, exits, counts = [], [], []
    while len(active := np.flatnonzero(pending != _ABSENT)):
        entries.append(pending)
        exits.append(np.full(len(chunks), _ABSENT))
        counts.append(np.zeros(len(chunks), np.int64))
        exits[-1][active], counts[-1][active] = transducer.run(
            pending[active], chunks[active]
        )

        visited = np.array(entries)
        incoming = (np.append(_ABSENT, states[:-1]) for states in exits)
        pending = np.max(
            [_untried_states(states, visited) for states in incoming], axis=0
        )
        source_indices = np.maximum.accumulate(
            np.where(pending != _ABSENT, chunk_indices, 0)
        )
        in_lookahead = chunk_indices - source_indices < min(
            4.0 ** (len(entries) - 3), len(chunks)
        )
        pending = _untried_states(
            np.where(in_lookahead, pending[source_indices], _ABSENT), visited
        )
    return np.array(entries), np.array(exits), np.array(counts)


def _untried_states(states: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return np.where((entries == states).any(axis=0), _ABSENT, states)


def _prefix_scan(
    entries: np.ndarray, exits: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return the cumulative token count at the end of each chunk, and the final state.

    After the pass with a given ``stride``, column ``c`` holds the composed map of the
    ``2 * stride`` chunks ending at ``c``. For each trial of the first of those chunks, it gives
    their total token count and the matching trial of chunk ``c + 1``.
    """
    successors = exits.copy()
    for trial, states in enumerate(exits):
        successors[trial, :-1] = (entries[:, 1:] == states[:-1]).argmax(axis=0)
    stride = 1
    while stride < entries.shape[1]:
        trials = successors[:, :-stride]
        counts[:, stride:] = counts[:, :-stride] + np.take_along_axis(
            counts[:, stride:], trials, 0
        )
        successors[:, stride:] = np.take_along_axis(successors[:, stride:], trials, 0)
        stride *= 2
    return counts[0], int(successors[0, -1])
