"""Language-model scores that sum over all ways to cut a word into subwords.

The model is learned from the words of the training texts. A word it has seen gets its relative
frequency; the share of probability that words seen once hold is left to new words, and spread
over them by a subword lattice: the entries of an existing vocabulary weight every segmentation of
a word, and a forward recursion in log space adds them all up. The entries' weights start from the
vocabulary's own scores and are re-estimated from the words seen once, which are what new words
look like.

Texts are read once and turned into chunks: a word list and, per text, which words it holds how
often. Only the chunks' word lists are shuffled: to count every word over the corpus, to score it
once, and to bring its scores back to the chunks that hold it.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from evenkeel.operators.joins import materialize

#: Tokens per chunk, about. A chunk holds whole texts, so a longer text is a chunk of its own.
CHUNK_TOKENS = 1 << 21

#: The token that ends every text. No word is empty.
END = b""


class Lattice:
    """Subword entries with log weights; any text can be cut into entries or single bytes."""

    def __init__(self, path: str) -> None:
        model = SentencePieceProcessor(model_file=path)
        self.entries: dict[str, int] = {}
        scores = []
        for i in range(model.piece_size()):
            if model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                continue
            piece = model.id_to_piece(i)
            self.entries[piece] = len(scores)
            # A merge vocabulary scores an entry by minus its rank; frequencies fall with rank.
            scores.append(-math.log(2.0 + min(-model.get_score(i), len(model)))
                          if not model.is_byte(i) else -math.log(2.0 + len(model)))
        self.bytes = [self.entries[f"<0x{value:02X}>"] for value in range(256)]
        self.longest = max(map(len, self.entries))
        self.weights = self.normal(np.exp(scores))

    @staticmethod
    def normal(shares: np.ndarray) -> list[float]:
        """Log weights that add up to one."""
        return np.log(shares / shares.sum()).tolist()

    def edges(self, text: str, at: int) -> list[tuple[int, int]]:
        """Entries that end at position ``at``, with the position where they begin."""
        found = []
        for begin in range(max(0, at - self.longest), at):
            entry = self.entries.get(text[begin:at])
            if entry is not None:
                found.append((begin, entry))
        return found

    def forward(self, text: str) -> tuple[list[float], list[list[tuple[int, int]]]]:
        """Log probability of every beginning of ``text`` over all its segmentations."""
        weights, reach, all_edges = self.weights, [0.0], []
        for at in range(1, len(text) + 1):
            edges = self.edges(text, at)
            terms = [reach[begin] + weights[entry] for begin, entry in edges]
            if not edges or edges[-1][0] != at - 1:  # the character is no entry: its bytes
                raw = text[at - 1].encode("utf-8", "replace")
                terms.append(reach[-1] + sum(weights[self.bytes[b]] for b in raw))
            most = max(terms)
            reach.append(most + math.log(sum([math.exp(t - most) for t in terms])))
            all_edges.append(edges)
        return reach, all_edges

    def log_probability(self, word: bytes) -> float:
        """Marginal log probability of a word, preceded by the mark that begins a word."""
        return self.forward("▁" + word.decode("utf-8", "replace"))[0][-1]

    def expected(self, word: bytes, counts: np.ndarray) -> None:
        """Add how often every entry is used in ``word``, over all its segmentations."""
        text = "▁" + word.decode("utf-8", "replace")
        reach, edges = self.forward(text)
        share = [0.0] * len(reach)
        share[-1] = 1.0
        for at in range(len(text), 0, -1):
            here = share[at]
            left = here
            if here > 0:
                for begin, entry in edges[at - 1]:
                    used = here * math.exp(reach[begin] + self.weights[entry] - reach[at])
                    counts[entry] += used
                    share[begin] += used
                    left -= used
                if not edges[at - 1] or edges[at - 1][-1][0] != at - 1:
                    for value in text[at - 1].encode("utf-8", "replace"):
                        counts[self.bytes[value]] += max(left, 0.0)
                    share[at - 1] += max(left, 0.0)


@lru_cache(maxsize=1)
def lattice(path: str) -> Lattice:
    """The lattice of the vocabulary at ``path``, read once per worker."""
    return Lattice(path)


def _chunks(rows: DataFrame) -> DataFrame:
    """Texts as chunks. Per chunk: ids, flags and token counts of its texts; its words with their
    counts in training texts; and which word (``word``) occurs how often (``times``) in which
    text (``text``)."""

    def pack(texts: list[tuple]) -> dict:
        numbers: dict[bytes, int] = {}
        parts = []
        for _, _, text in texts:
            words = Counter((text or "").encode("utf-8", "replace").lower().split())
            words[END] = 1
            at = [numbers.setdefault(word, len(numbers)) for word in words]
            parts.append((np.array(at, np.int32), np.fromiter(words.values(), np.int32)))
        word = np.concatenate([p[0] for p in parts])
        times = np.concatenate([p[1] for p in parts])
        learned = np.repeat([not held for _, held, _ in texts], [len(p[0]) for p in parts])
        seen = np.bincount(word, times * learned, len(numbers)).astype(np.int64)
        return {
            "doc_id": [t[0] for t in texts],
            "held_out": [t[1] for t in texts],
            "sizes": [len(p[0]) for p in parts],
            "word": word.tobytes(),
            "times": times.tobytes(),
            "words": list(numbers),
            "seen": seen,
        }

    schema = pa.schema([
        ("doc_id", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())),
        ("sizes", pa.list_(pa.int32())), ("word", pa.binary()), ("times", pa.binary()),
        ("words", pa.list_(pa.binary())), ("seen", pa.list_(pa.int64())),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, size = [], 0
        for batch in batches:
            for row in zip(*[batch.column(c) for c in ("doc_id", "held_out", "text")]):
                texts.append(tuple(value.as_py() for value in row))
                size += len(texts[-1][2] or "") // 6 + 1
                if size >= CHUNK_TOKENS:
                    yield pa.RecordBatch.from_pylist([pack(texts)], schema)
                    texts, size = [], 0
        if texts:
            yield pa.RecordBatch.from_pylist([pack(texts)], schema)

    return rows.mapInArrow(
        run,
        "doc_id array<bigint>, held_out array<boolean>, sizes array<int>, word binary, "
        "times binary, words array<binary>, seen array<bigint>",
    ).withColumn("chunk", F.expr("uuid()"))


def _refined(once: DataFrame, path: str) -> list[float]:
    """Entry weights from their expected use in the words of ``once``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = lattice(path)
        used = np.zeros(len(known.entries))
        for batch in batches:
            for word in batch.column("word"):
                known.expected(word.as_py(), used)
        at = np.flatnonzero(used)
        yield pa.RecordBatch.from_pydict({"entry": at, "used": used[at]})

    rows = (
        once.mapInArrow(count, "entry bigint, used double")
        .groupBy("entry").agg(F.sum("used").alias("used")).collect()
    )
    known = lattice(path)
    # One more use, dealt by the old weights, keeps every entry possible.
    shares = np.exp(known.weights)
    for row in rows:
        shares[row["entry"]] += round(row["used"], 3)
    return known.normal(shares)


def score_texts(
    documents: DataFrame, held_out: Column, path: str, *, id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Log10 probability of every whole text by a model learned from rows not ``held_out``.

    Words are runs without ASCII white space, A to Z lower-cased; a text's tokens are its words
    and one end. Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (each word by its count plus one) and ``score``.
    NULL and empty texts have the end only. ``path`` names the vocabulary file on every machine.
    Repeated rows count as often as they occur; other columns are ignored.
    """
    chunks = materialize(_chunks(documents.select(
        F.col(id_col).cast("bigint").alias("doc_id"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col(text_col).alias("text"),
    )))
    listed = chunks.select("chunk", F.posexplode(F.arrays_zip("words", "seen")).alias("at", "w"))
    words = materialize(
        listed.groupBy(F.col("w.words").alias("word")).agg(F.sum("w.seen").alias("count"))
    )
    total, distinct, once = words.where("count > 0").agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*"),
        F.coalesce(F.sum(F.when(F.col("count") == 1, 1)), F.lit(0)),
    ).first()
    weights = _refined(words.where((F.col("count") == 1) & (F.col("word") != END)), path)
    shared = documents.sparkSession.sparkContext.broadcast(weights)
    #: Probability left for new words: the share of tokens that were new when they came.
    new = (once + 1) / (total + 2)

    @F.arrow_udf("double")
    def scores(texts: pa.Array, counts: pa.Array) -> pa.Array:
        known = lattice(path)
        known.weights = shared.value
        out = []
        for word, count in zip(texts.to_pylist(), counts.to_pylist()):
            spread = 0.0 if word == END else known.log_probability(word)
            seen = (1 - new) * count / max(total, 1)
            if seen > 0 and spread < -600:  # too small to add
                out.append(math.log10(seen))
            elif seen > 0:
                out.append(math.log10(seen + new * math.exp(spread)))
            else:
                out.append(math.log10(new) + spread / math.log(10))
        return pa.array(out, pa.float64())

    scored = words.select("word", "count", scores("word", "count").alias("score"))
    replies = listed.select(
        F.col("chunk").alias("asked_by"), "at", F.col("w.words").alias("word")
    ).join(scored, "word")

    def add_up(key: tuple, held: pa.Table, found: pa.Table) -> pa.Table:
        ids, flags, sizes, word, times = (
            held.column(c)[0] for c in ("doc_id", "held_out", "sizes", "word", "times")
        )
        at = found.column("at").to_numpy()
        count, score = np.zeros(len(at), np.int64), np.zeros(len(at))
        count[at], score[at] = found.column("count").to_numpy(), found.column("score").to_numpy()
        base = np.log10((count + 1) / (total + distinct + 1))
        word = np.frombuffer(word.as_py(), np.int32)
        times = np.frombuffer(times.as_py(), np.int32)
        sizes = np.array(sizes.as_py())
        first = np.cumsum(sizes) - sizes

        def per_text(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, first)

        return pa.table({
            "doc_id": ids.values, "held_out": flags.values,
            "n_tokens": per_text(times.astype(np.int64)),
            "n_known": per_text(times * (count[word] > 0).astype(np.int64)),
            "train_tokens": np.full(len(sizes), total, np.int64),
            "base_score": per_text(times * base[word]),
            "score": per_text(times * score[word]),
        })

    return chunks.drop("words", "seen").groupBy("chunk").cogroup(
        replies.select("asked_by", "at", "count", "score").groupBy("asked_by")
    ).applyInArrow(
        add_up,
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
        "base_score double, score double",
    )
