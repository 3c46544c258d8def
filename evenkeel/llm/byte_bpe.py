"""Byte-level BPE: encode texts to token ids with byte offsets, and decode ids to bytes.

A text is first cut into pieces (words with their leading space, numbers, punctuation, white
space, contractions). The cuts are found without a regular expression: every character becomes a
class, with what follows it already taken into account, and a small automaton over the classes
says where a piece begins. Each piece is then merged by the ranks of a vocabulary file; pieces
repeat a lot, so their ids are cached.

Texts are encoded where they are read; nothing is shuffled.
"""

from __future__ import annotations

import base64
import heapq
import sys
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from evenkeel.llm.scan import Automaton

#: Pieces whose ids a worker keeps; the cache starts anew beyond that.
CACHED_PIECES = 400_000

#: Bytes up to which pieces are merged many at once; longer ones are merged one by one.
SHORT_PIECE = 100

#: Rank of neighbours that make no token.
NEVER = 1 << 40

#: Characters of several texts that are cut into pieces together.
TOGETHER = 1 << 20

# Character classes. White space is split by what follows it in the text: a space that joins the
# next word, other white space before a word, and white space before more of it or the end.
LETTER, NUMBER, OTHER, JOINING, LAST_SPACE, SPACE, SHORT, LONG, BREAK = range(9)

# States: what the last character belongs to. ONE_MORE and TWO_MORE are inside a contraction,
# PENDING is a space that joins the next character, CLOSED ends a piece.
CLOSED, IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_SPACES, PENDING, ONE_MORE, TWO_MORE = range(8)

#: Letters that an apostrophe takes with it: one or two.
ONE_LETTER, TWO_LETTERS = "stmd", ("re", "ve", "ll")


def _machine() -> tuple[Automaton, np.ndarray]:
    """The automaton, and whether a character begins a piece, by state before it and class."""
    step = np.zeros((8, 9), int)
    begins = np.ones((8, 9), bool)
    runs = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHERS, SPACE: IN_SPACES}
    for kind, run in runs.items():
        step[:, kind] = run
        begins[run, kind] = False
        if kind != SPACE:
            begins[PENDING, kind] = False
    step[:, JOINING], step[:, LAST_SPACE], step[:, BREAK] = PENDING, CLOSED, CLOSED
    for kind, rest in ((SHORT, ONE_MORE), (LONG, TWO_MORE)):
        step[:, kind] = rest
        for state in (IN_OTHERS, PENDING):  # there an apostrophe is ordinary punctuation
            step[state, kind], begins[state, kind] = IN_OTHERS, False
    step[ONE_MORE, LETTER], step[TWO_MORE, LETTER] = CLOSED, ONE_MORE
    begins[[ONE_MORE, TWO_MORE], LETTER] = False
    return Automaton(step), begins


@lru_cache(maxsize=1)
def _tables() -> tuple[Automaton, np.ndarray, np.ndarray]:
    """The automaton, its beginnings, and the class of every code point."""
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for point in range(sys.maxunicode + 1):
        char = chr(point)
        major = unicodedata.category(char)[0]
        if major == "L":
            classes[point] = LETTER
        elif major == "N":
            classes[point] = NUMBER
        elif char.isspace() and not "\x1c" <= char <= "\x1f":
            classes[point] = SPACE
    return *_machine(), classes


def piece_starts(text: str, breaks: np.ndarray | None = None) -> np.ndarray:
    """Positions at which a piece of ``text`` begins. ``breaks`` are positions of line feeds that
    separate texts."""
    machine, begins, classes = _tables()
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    if not len(points):
        return np.zeros(0, np.int64)
    kinds = classes[points]
    before_word = np.zeros(len(kinds), bool)
    before_word[:-1] = (kinds[:-1] == SPACE) & (kinds[1:] != SPACE)
    is_blank = points == 0x20
    quotes = np.flatnonzero(points[:-1] == 0x27)
    kinds[before_word & is_blank] = JOINING
    kinds[before_word & ~is_blank] = LAST_SPACE
    for at in quotes.tolist():
        if text[at + 1] in ONE_LETTER:
            kinds[at] = SHORT
        elif text[at + 1 : at + 3] in TWO_LETTERS:
            kinds[at] = LONG
    if breaks is not None:
        kinds[breaks] = BREAK
    states = machine.states(kinds, CLOSED)
    before = np.empty_like(states)
    before[0], before[1:] = CLOSED, states[:-1]
    return np.flatnonzero(begins[before, kinds])


def merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece: again and again, join the neighbours whose union ranks lowest,
    kept in a queue, so that time grows little faster than the piece."""
    size = len(piece)
    end = list(range(1, size + 1))  # of the part that begins here; 0 when joined to another
    begin = list(range(-1, size))  # of the part before the one that begins here
    queue = [
        (rank, at, at + 2)
        for at in range(size - 1)
        if (rank := ranks.get(piece[at : at + 2])) is not None
    ]
    heapq.heapify(queue)
    while queue:
        _, left, stop = heapq.heappop(queue)
        middle = end[left]
        if not middle or middle >= stop or end[middle] != stop:
            continue
        end[left], end[middle] = stop, 0
        if stop < size:
            begin[stop] = left
            if (rank := ranks.get(piece[left : end[stop]])) is not None:
                heapq.heappush(queue, (rank, left, end[stop]))
        if left and (rank := ranks.get(piece[begin[left] : stop])) is not None:
            heapq.heappush(queue, (rank, begin[left], stop))
    ids, at = [], 0
    while at < size:
        ids.append(ranks[piece[at : end[at]]])
        at = end[at]
    return ids


class Vocabulary:
    """Token bytes and ranks of a vocabulary file (lines of base64 token and rank)."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            pairs = [line.split() for line in lines if line.strip()]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.lengths = np.zeros(max(self.tokens) + 1, np.int64)
        for rank, token in self.tokens.items():
            self.lengths[rank] = len(token)
        singles = [self.ranks[bytes([value])] for value in range(256)]
        self._singles = np.array(singles, np.int64)
        pairs = sorted(
            (self.ranks[token[:cut]] << 32 | self.ranks[token[cut:]], rank)
            for token, rank in self.ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in self.ranks and token[cut:] in self.ranks
        )
        self._pairs, self._unions = np.array([*pairs, (1 << 62, NEVER)], np.int64).T.copy()
        #: Ids by piece, as the bytes of an int32 array.
        self._cached: dict[str, bytes] = {}

    def _union(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that two neighbours make together, or NEVER."""
        keys = left << 32 | right
        at = np.searchsorted(self._pairs, keys)
        return np.where(self._pairs[at] == keys, self._unions[at], NEVER)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of many pieces at once, as the bytes of int32 arrays: in every round each piece
        joins its first pair of lowest rank, until no piece has a pair left."""
        out: list[bytes] = [b""] * len(pieces)
        sizes = np.array([len(p) for p in pieces], np.int64)
        ids = self._singles[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), sizes)
        union = np.full(len(ids), NEVER)
        inside = np.flatnonzero(owner[:-1] == owner[1:])
        union[inside] = self._union(ids[inside], ids[inside + 1])
        while len(ids):
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            counts = np.diff(np.append(first, len(ids)))
            lowest = np.minimum.reduceat(union, first)
            done = lowest == NEVER
            if done.any():
                flat = ids.astype(np.int32).tobytes()
                for piece, at, size in zip(
                    owner[first[done]].tolist(), (first[done] * 4).tolist(),
                    (counts[done] * 4).tolist(),
                ):
                    out[piece] = flat[at : at + size]
                keep = np.repeat(~done, counts)
                ids, owner, union = ids[keep], owner[keep], union[keep]
                lowest, counts = lowest[~done], counts[~done]
                if not len(ids):
                    break
            hits = np.flatnonzero(union == np.repeat(lowest, counts))
            hits = hits[np.append(True, owner[hits[1:]] != owner[hits[:-1]])]
            ids[hits] = union[hits]
            keep = np.ones(len(ids), bool)
            keep[hits + 1] = False
            joined = (np.cumsum(keep) - 1)[hits]
            ids, owner, union = ids[keep], owner[keep], union[keep]
            for at in (joined, joined - 1):
                at = at[at >= 0]
                pair = np.minimum(at + 1, len(ids) - 1)
                same = (pair > at) & (owner[at] == owner[pair])
                union[at] = NEVER
                union[at[same]] = self._union(ids[at[same]], ids[pair[same]])
        return out

    def _learn(self, pieces: list[str]) -> None:
        """Make sure that the ids of all ``pieces`` are cached."""
        new = set(pieces).difference(self._cached)
        if len(self._cached) + len(new) > CACHED_PIECES:
            self._cached.clear()
            new = set(pieces)
        data = [(piece, piece.encode("utf-8", "replace")) for piece in new]
        short = [x for x in data if len(x[1]) <= SHORT_PIECE]
        self._cached.update(zip([x[0] for x in short], self.merge([x[1] for x in short])))
        for piece, raw in data:
            if len(raw) > SHORT_PIECE:
                self._cached[piece] = np.array(merge_long(raw, self.ranks), np.int32).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of every text, all texts cut into pieces together."""
        joined = "\n".join(texts)
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        starts = piece_starts(joined, ends[:-1])
        bounds = [*starts.tolist(), len(joined)]
        pieces = [joined[a:b] for a, b in zip(bounds, bounds[1:])]
        self._learn(pieces)
        first, out = 0, []
        for last in np.searchsorted(starts, ends).tolist():
            ids = b"".join(map(self._cached.__getitem__, pieces[first:last]))
            out.append(np.frombuffer(ids, np.int32))
            first = last + 1  # skips the line feed between two texts
        return out

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary at ``path``, read once per worker."""
    return Vocabulary(path)


def _encoded(texts: pa.Array, words: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts, one after another, and where those of each text begin and end."""
    encoded: list[np.ndarray] = []
    group: list[str] = []
    size = 0
    for value in texts:
        group.append(value.as_py() or "")
        size += len(group[-1]) + 1
        if size >= TOGETHER:
            encoded += words.encode(group)
            group, size = [], 0
    if group:
        encoded += words.encode(group)
    ids = np.concatenate(encoded) if encoded else np.zeros(0, np.int32)
    return ids, np.cumsum([0, *map(len, encoded)])


def encode(text: Column, path: str) -> Column:
    """``ids`` of the whole text and ``ends``, the byte offset at which each token ends.

    ``path`` names the vocabulary file on every machine. Strings that look like special tokens
    are ordinary text. NULL and empty texts have no tokens.
    """

    @F.arrow_udf("ids array<int>, ends array<bigint>")
    def run(texts: pa.Array) -> pa.Array:
        words = vocabulary(path)
        ids, counts = _encoded(texts, words)
        ends = np.cumsum(words.lengths[ids])
        ends -= np.repeat(np.append(0, ends)[counts[:-1]], np.diff(counts))
        offsets = pa.array(counts, pa.int32())
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(offsets, x) for x in (ids, ends)], names=["ids", "ends"]
        )

    return run(text)


def encode_ids(text: Column, path: str) -> Column:
    """The ``ids`` of :func:`encode` alone, as an array."""

    @F.arrow_udf("array<int>")
    def run(texts: pa.Array) -> pa.Array:
        ids, counts = _encoded(texts, vocabulary(path))
        return pa.ListArray.from_arrays(pa.array(counts, pa.int32()), ids)

    return run(text)


def recode(text: Column, path: str) -> Column:
    """The ``ids`` of the text and ``decoded``, the bytes they stand for. Encoding and decoding
    share one Python step, and so one vocabulary per worker."""

    @F.arrow_udf("ids array<int>, decoded binary")
    def run(texts: pa.Array) -> pa.Array:
        words = vocabulary(path)
        ids, counts = _encoded(texts, words)
        decoded = [words.decode(ids[a:b].tolist()) for a, b in zip(counts, counts[1:])]
        lists = pa.ListArray.from_arrays(pa.array(counts, pa.int32()), ids)
        return pa.StructArray.from_arrays([lists, pa.array(decoded, pa.binary())], names=["ids", "decoded"])

    return run(text)


def decode(ids: Column, path: str) -> Column:
    """The bytes that token ids stand for; NULL for NULL. An unknown id fails the job."""

    @F.arrow_udf("binary")
    def run(lists: pa.Array) -> pa.Array:
        words = vocabulary(path)
        return pa.array([v if v is None else words.decode(v) for v in (x.as_py() for x in lists)], pa.binary())

    return run(ids)
