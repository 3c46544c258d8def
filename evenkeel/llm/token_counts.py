"""Count subword tokens with a finite-state transducer compiled from the tokenizer's vocabulary.

For every prefix of a text, byte-pair merging ends in one token, and that token only depends on
which vocabulary entries may still continue here and on the tokens before them. These few facts
are the state; reading a character leads to the next state and emits the change in the number of
tokens. States are compiled when a text first reaches them and kept in a table.

Tokens never cross the beginning of a word, so every state has the same successor there. A text
is cut into chunks at such places: the state map of a chunk is constant, all chunks advance
together, and the emitted counts are composed by sums. Texts are counted where they are read.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

#: What the vocabulary writes for a space, and before every text.
SPACE = "▁"

#: Characters per chunk, about; a chunk ends at the next beginning of a word.
CHUNK = 256

#: Characters of several texts that are counted together.
TOGETHER = 1 << 20

#: States a worker keeps; beyond that it compiles anew.
MOST_STATES = 400_000

#: Symbols that lead every state to the start: a break between texts, and characters outside the
#: vocabulary, which become one token per byte. A space that begins a word follows.
BREAK, WORD, FIRST = 0, 5, 6

_EMPTY = -1


class Transducer:
    """A deterministic transducer for the BPE vocabulary of a sentencepiece model file."""

    def __init__(self, path: str) -> None:
        model = SentencePieceProcessor(model_file=path)
        usual = [
            i for i in range(model.piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
                    or model.is_unused(i))
        ]
        self._scores = {model.id_to_piece(i): model.get_score(i) for i in usual}
        if any(SPACE in piece.lstrip(SPACE) for piece in self._scores):
            raise ValueError(f"{path}: an entry goes on after the end of a word")
        chars = sorted({c for piece in self._scores for c in piece if c != SPACE})
        self._chars = [*[""] * FIRST, SPACE, *chars]
        self._symbols = np.ones(0x110000, np.int32)
        self._symbols[0x80:] = 2
        self._symbols[0x800:] = 3
        self._symbols[0x10000:] = 4
        for symbol, char in enumerate(self._chars[FIRST:], FIRST):
            self._symbols[ord(char)] = symbol
        self._symbols[0x20] = FIRST
        # A trie of the entries: where a character leads, and the entry that ends at a node.
        self._below: list[dict[str, int]] = [{}]
        self._entry: list[str | None] = [None]
        for piece in self._scores:
            node = 0
            for char in piece:
                if char not in self._below[node]:
                    self._below[node][char] = len(self._below)
                    self._below.append({})
                    self._entry.append(None)
                node = self._below[node][char]
            self._entry[node] = piece
        self._reset()

    def _reset(self) -> None:
        # A state lists, for each place where a token may begin: the trie node reached since, the
        # token before that place, and the number of tokens up to there relative to all so far.
        self._states: list[tuple] = [((0, None, 0),)]
        self._numbers = {self._states[0]: 0}
        self._stay: dict[tuple[str | None, str], bool] = {}
        self._size, self._used = 1 << 16, 0
        self._keys = np.full(self._size, _EMPTY, np.int64)
        self._next = np.zeros(self._size, np.int32)
        self._emit = np.zeros(self._size, np.int16)

    def _merged(self, text: str) -> list[str]:
        """The tokens of a short text: again and again join the neighbours of highest score."""
        parts = list(text)
        while True:
            scores = [self._scores.get(a + b) for a, b in zip(parts, parts[1:])]
            known = [s for s in scores if s is not None]
            if not known:
                return parts
            at = scores.index(max(known))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _stays(self, before: str | None, token: str) -> bool:
        """Whether merging leaves ``token`` as it is after the token ``before``."""
        key = (before, token)
        if key not in self._stay:
            whole = [token] if before is None else [before, token]
            self._stay[key] = self._merged("".join(whole)) == whole
        return self._stay[key]

    def _compile(self, state: int, symbol: int) -> tuple[int, int]:
        """Next state and emitted count for a symbol of the vocabulary."""
        char = self._chars[symbol]
        reached = [
            (self._below[node][char], before, count)
            for node, before, count in self._states[state]
            if char in self._below[node]
        ]
        token, total = next(
            (self._entry[node], count + 1)
            for node, before, count in reached
            if self._entry[node] is not None and self._stays(before, self._entry[node])
        )
        found = (*((n, b, c - total) for n, b, c in reached if self._below[n]), (0, token, 0))
        if found not in self._numbers:
            self._numbers[found] = len(self._states)
            self._states.append(found)
        return self._numbers[found], total

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Table position of every key, or of the free place where it belongs."""
        slots = (keys * 0x9E3779B97F4A7C1 >> 20) & (self._size - 1)
        open_ = np.flatnonzero((self._keys[slots] != keys) & (self._keys[slots] != _EMPTY))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & (self._size - 1)
            held = self._keys[slots[open_]]
            open_ = open_[(held != keys[open_]) & (held != _EMPTY)]
        return slots

    def _add(self, keys: np.ndarray, states: np.ndarray, counts: np.ndarray) -> None:
        """Put new rows into the table, which stays half empty."""
        self._used += len(keys)
        if 2 * self._used > self._size:
            full = self._keys != _EMPTY
            keys = np.append(keys, self._keys[full])
            states = np.append(states, self._next[full])
            counts = np.append(counts, self._emit[full])
            while 2 * self._used > self._size:
                self._size *= 4
            self._keys = np.full(self._size, _EMPTY, np.int64)
            self._next = np.zeros(self._size, np.int32)
            self._emit = np.zeros(self._size, np.int16)
        left = np.arange(len(keys))
        while len(left):  # keys that want the same free place take turns
            slots, first = np.unique(self._slots(keys[left]), return_index=True)
            self._keys[slots] = keys[left[first]]
            self._next[slots] = states[left[first]]
            self._emit[slots] = counts[left[first]]
            left = np.delete(left, first)

    def _read(self, states: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Next states and emitted counts, compiling what is missing."""
        keys = states.astype(np.int64) * len(self._chars) + symbols
        slots = self._slots(keys)
        missing = self._keys[slots] != keys
        if missing.any():
            new = np.unique(keys[missing])
            rows = [self._compile(*divmod(key, len(self._chars))) for key in new.tolist()]
            self._add(new, *np.array(rows).T)
            slots = self._slots(keys)
        return self._next[slots], self._emit[slots]

    def count(self, texts: list[str]) -> np.ndarray:
        """Number of tokens of every text."""
        if len(self._states) > MOST_STATES:
            self._reset()
        filled = [i for i, t in enumerate(texts) if t]
        totals = np.zeros(len(texts), np.int64)
        if not filled:
            return totals
        joined = "".join(f"\n{SPACE}{texts[i]}" for i in filled)
        symbols = self._symbols[np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)]
        begins = np.cumsum([0, *[len(texts[i]) + 2 for i in filled]])[:-1]
        symbols[begins] = BREAK
        fresh = np.flatnonzero((symbols[1:] == FIRST) & (symbols[:-1] != FIRST)) + 1
        symbols[fresh] = WORD
        emitted = np.where(symbols < WORD, symbols, 0)  # so many bytes, or a break
        # Chunks begin at words, where the state before does not matter.
        cuts = fresh[np.unique(np.searchsorted(fresh, np.arange(0, len(symbols), CHUNK)))[:-1]] \
            if len(fresh) > 1 else fresh
        cuts = np.unique(np.append(fresh[0], cuts))
        lengths = np.diff(np.append(cuts, len(symbols)))
        order = np.argsort(-lengths, kind="stable")
        cuts, lengths = cuts[order], lengths[order]
        states = np.zeros(len(cuts), np.int32)
        for at in range(int(lengths[0])):
            live = int(np.searchsorted(-lengths, -at, side="left"))
            here = cuts[:live] + at
            read = symbols[here]
            states = states[:live]
            states[read <= WORD] = 0
            known = np.flatnonzero(read >= WORD)
            to = np.maximum(read[known], FIRST)
            to[read[known] == WORD] = FIRST
            states[known], emitted[here[known]] = self._read(states[known], to)
        totals[filled] = np.add.reduceat(emitted, begins)
        return totals


@lru_cache(maxsize=2)
def transducer(path: str) -> Transducer:
    """The transducer of the model file at ``path``, one per worker."""
    return Transducer(path)


def token_count(text: Column, path: str) -> Column:
    """Number of tokens of the whole text, as the library that owns the model file at ``path``
    gives them, without begin or end tokens; 0 for NULL and empty texts. Strings that look like
    special tokens are ordinary text. ``path`` names the file on every machine."""

    @F.arrow_udf("bigint")
    def run(texts: pa.Array) -> pa.Array:
        machine = transducer(path)
        counts: list[np.ndarray] = []
        group: list[str] = []
        size = 0
        for value in texts:
            group.append(value.as_py() or "")
            size += len(group[-1])
            if size >= TOGETHER:
                counts.append(machine.count(group))
                group, size = [], 0
        counts.append(machine.count(group))
        return pa.array(np.concatenate(counts))

    return run(text)
