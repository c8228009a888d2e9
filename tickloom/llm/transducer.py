"""Deterministic token-counting transducer compiled from a BPE tokenizer with end-of-word suffixes.

The transducer consumes code points. A state holds the type of the current pre-tokenizer piece and
the suffix of that piece whose tokenization can still change. Each transition lowercases its
character, advances the pre-tokenizer, and emits the number of tokens it finalizes.

BPE has bounded lookahead, so the state space is finite, but it contains many millions of states.
Transitions are therefore compiled lazily on first use and cached in a lookup table.
"""

import json
from enum import IntEnum
from functools import lru_cache
from os.path import commonprefix

import numpy as np
from tokenizers import Tokenizer, models

from tickloom.llm.arrays import GOLDEN_RATIO_64

# The normalizers and pre-tokenizer pattern that the state machine implements.
NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

START = 0
MOST_TRANSITIONS = 2**20
MOST_STATES = 2**19

_SYMBOL_BITS = 21
_COUNT_BITS = 16
_FREE = -1


class PieceType(IntEnum):
    """Type of the current pre-tokenizer piece, or of the piece a character would start."""

    NOTHING = 0
    LETTERS = 1
    DIGIT = 2
    SIGNS = 3
    CONTRACTION = 4


State = tuple[PieceType, str]


def check_supported(tokenizer_json: str) -> None:
    """Raise ``ValueError`` if the tokenizer definition cannot be compiled into a transducer."""
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    unsupported_options = ("single_word", "lstrip", "rstrip", "normalized")
    if not (
        (config["normalizer"] or {}).get("normalizers") == NORMALIZERS
        and [step["type"] for step in pre_tokenizers] == ["Split", "ByteLevel"]
        and pre_tokenizers[0]["pattern"] == {"Regex": SPLIT_PATTERN}
        and not (
            pre_tokenizers[1]["add_prefix_space"] or pre_tokenizers[1]["use_regex"]
        )
        and model["type"] == "BPE"
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_options
        )
    ):
        raise ValueError(
            "only lower-casing byte-level BPE that drops white space can be compiled"
        )


class CountingTransducer:
    """Counts tokens for a batch of input sequences using vectorized transition lookups."""

    def __init__(self, tokenizer_json: str):
        self._rules = _TransitionRules(tokenizer_json)
        self._clear()

    def run(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each row of ``symbols`` from its state and return final states and token counts."""
        token_counts = np.zeros(len(states), np.int64)
        for column in np.ascontiguousarray(symbols.T):
            transitions = self._transitions(states << _SYMBOL_BITS | column)
            token_counts += transitions & (2**_COUNT_BITS - 1)
            states = transitions >> _COUNT_BITS
        return states, token_counts

    def trimmed(self, state: int) -> int:
        """Clear the transition cache if it is full, and return the updated ID of ``state``."""
        if self._table.size < MOST_TRANSITIONS and len(self._states) < MOST_STATES:
            return state
        current_state = self._states[state]
        self._clear()
        return self._number(current_state)

    def _clear(self) -> None:
        self._states: list[State] = []
        self._numbers: dict[State, int] = {}
        self._table = _HashTable()
        self._number((PieceType.NOTHING, ""))

    def _number(self, state: State) -> int:
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return state_id

    def _transitions(self, keys: np.ndarray) -> np.ndarray:
        transitions, missing = self._table.get(keys)
        if len(missing):
            new_keys, inverse = np.unique(keys[missing], return_inverse=True)
            compiled = np.array([self._compile(key) for key in new_keys.tolist()])
            self._table.add(new_keys, compiled)
            transitions[missing] = compiled[inverse]
        return transitions

    def _compile(self, key: int) -> int:
        state_id, symbol = divmod(key, 2**_SYMBOL_BITS)
        state, n_tokens = self._rules.step(self._states[state_id], chr(symbol))
        return self._number(state) << _COUNT_BITS | n_tokens


class _TransitionRules:
    """Computes the transition for a state and character from the tokenizer definition."""

    def __init__(self, tokenizer_json: str):
        model = json.loads(tokenizer_json)["model"]
        merges = [
            tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]
        ]
        word_suffix = model["end_of_word_suffix"] or ""
        stripped_tokens = (token.removesuffix(word_suffix) for token in model["vocab"])
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._at_word_end = self._tokenizer.model
        self._within_word = models.BPE(model["vocab"], merges)
        self._beginnings = {
            token[: n + 1] for token in stripped_tokens for n in range(len(token))
        }
        self._spellings = lru_cache(2**14)(self._spellings)
        self._open_tokens = lru_cache(2**16)(self._open_tokens)

    def step(self, state: State, char: str) -> tuple[State, int]:
        total = 0
        for kind, char_bytes in self._spellings(char):
            state, n_tokens = self._advance(*state, kind, char_bytes)
            total += n_tokens
        return state, total

    def _advance(
        self, piece_type: PieceType, pending: str, kind: PieceType, char_bytes: str
    ) -> tuple[State, int]:
        n_tokens = 0
        if piece_type is PieceType.CONTRACTION:
            candidate = pending + char_bytes
            if candidate in CONTRACTIONS:
                return (PieceType.NOTHING, ""), self._closing_count(candidate)
            if any(contraction.startswith(candidate) for contraction in CONTRACTIONS):
                return (piece_type, candidate), 0
            if pending == "'":
                piece_type = PieceType.SIGNS
            else:
                piece_type = PieceType.LETTERS
                pending = pending[1:]
                n_tokens = self._closing_count("'")
        if kind is not piece_type:
            n_tokens += self._closing_count(pending)
            pending = ""
            if char_bytes == "'":
                return (PieceType.CONTRACTION, char_bytes), n_tokens
        if kind in (PieceType.NOTHING, PieceType.DIGIT):
            return (PieceType.NOTHING, ""), n_tokens + self._closing_count(char_bytes)
        pending += char_bytes
        final_tokens = self._final_tokens(pending)
        return (kind, pending[sum(map(len, final_tokens)) :]), n_tokens + len(
            final_tokens
        )

    def _final_tokens(self, pending: str) -> tuple[str, ...]:
        """Return the leading tokens of ``pending`` that further input cannot change.

        The token covering the last byte must start where the remaining text is a prefix of some
        vocabulary token. BPE tokenizes the text before a token boundary independently of what
        follows, so the common prefix of the tokenizations before all such starts is final.
        """
        starts = [i for i in range(len(pending)) if pending[i:] in self._beginnings]
        return (
            commonprefix([self._open_tokens(pending[:i]) for i in starts])
            if starts[0]
            else ()
        )

    def _open_tokens(self, text: str) -> tuple[str, ...]:
        return tuple(token.value for token in self._within_word.tokenize(text))

    def _closing_count(self, pending: str) -> int:
        return len(self._at_word_end.tokenize(pending))

    def _spellings(self, char: str) -> list[tuple[PieceType, str]]:
        """Lowercase ``char`` and return each resulting character's piece type and byte encoding.

        Delegates to the tokenizer because its Unicode tables may differ from Python's.
        """
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        encodings = []
        for lower_char in self._tokenizer.normalizer.normalize_str(char):
            if not (pieces := pre_tokenize(lower_char)):
                encodings.append((PieceType.NOTHING, " "))
            elif len(pre_tokenize(f"a{lower_char}")) == 1:
                encodings.append((PieceType.LETTERS, pieces[0][0]))
            else:
                is_punctuation = len(pre_tokenize(f"!{lower_char}")) == 1
                encodings.append(
                    (
                        PieceType.SIGNS if is_punctuation else PieceType.DIGIT,
                        pieces[0][0],
                    )
                )
        return encodings


class _HashTable:
    """Integer hash table with linear probing and vectorized lookups and inserts."""

    def __init__(self):
        self._allocate(16)

    def get(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the values for ``keys`` and the indices of any missing keys."""
        entries = self._entries.take(self._slots(keys), axis=0)
        return entries[:, 1], np.flatnonzero(entries[:, 0] == _FREE)

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert key-value pairs. Keys must be unique and not already in the table."""
        while 3 * (self.size + len(keys)) > len(self._entries):
            existing_entries = self._entries[self._entries[:, 0] != _FREE]
            self._allocate(self._bits + 1)
            self.add(*existing_entries.T.copy())
        self.size += len(keys)
        while len(keys):
            slots = self._slots(keys)
            self._entries[slots, 0] = keys
            inserted = self._entries[slots, 0] == keys
            self._entries[slots[inserted], 1] = values[inserted]
            keys, values = keys[~inserted], values[~inserted]

    def _allocate(self, bits: int) -> None:
        self._bits, self.size = bits, 0
        self._entries = np.full((2**bits, 2), _FREE, np.int64)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot, or the free slot where it would be inserted."""
        slots = (
            keys.view(np.uint64) * GOLDEN_RATIO_64 >> np.uint64(64 - self._bits)
        ).view(np.int64)
        slot_keys = self._entries.take(2 * slots)
        collisions = np.flatnonzero((slot_keys != keys) & (slot_keys != _FREE))
        while len(collisions):
            slots[collisions] = next_slots = (slots[collisions] + 1) & (
                len(self._entries) - 1
            )
            slot_keys = self._entries.take(2 * next_slots)
            collisions = collisions[
                (slot_keys != keys[collisions]) & (slot_keys != _FREE)
            ]
        return slots
