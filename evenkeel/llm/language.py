"""Language identification by error-correcting output codes.

Every language gets a codeword of bits, and one binary n-gram classifier per bit learns to tell
the languages whose bit is 1 from those whose bit is 0. A text is decoded to the language whose
codeword fits the classifiers' margins with the least loss, each bit weighted by how well it
separates the training languages; a runner-up that fits almost as well flags the text as
ambiguous.

Training is one aggregation over all labelled texts: n-gram shares per language, summed by Spark.
The model has a fixed size per language and is broadcast; prediction reads whole texts, one at a
time, and shuffles nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hash buckets of byte n-grams (a power of two).
FEATURES = 1 << 14

#: Bytes turned into n-grams at a time, so that a very long text needs no more memory.
SLICE = 1 << 20

#: Language returned for texts without a letter.
UNDETERMINED = "und"


def ngram_counts(text: str) -> np.ndarray:
    """Counts of hashed byte trigrams of the whole text, ASCII letters lower-cased."""
    data = np.frombuffer(b" " + text.encode("utf-8", "replace").lower() + b" ", np.uint8)
    counts = np.zeros(FEATURES, np.int64)
    for start in range(0, len(data) - 2, SLICE):
        part = data[start : start + SLICE + 2].astype(np.uint32)
        grams = (part[:-2] * 7919 + part[1:-1] * 263 + part[2:]) & (FEATURES - 1)
        counts += np.bincount(grams, minlength=FEATURES)
    return counts


def has_letter(text: str | None) -> bool:
    """Whether any character is a letter of some script."""
    return text is not None and any(map(str.isalpha, text))


def codewords(languages: int) -> np.ndarray:
    """One codeword of +1 and -1 per language, with a column per classifier, all different.

    Up to seven languages get every way to split them in two, so that any two codewords differ in
    more than half of their bits. More languages get rows of a Hadamard matrix, which differ in
    half of theirs.
    """
    if languages <= 7:
        splits = np.arange(1, 1 << max(languages - 1, 0))  # the first language is always +1
        return 1 - 2 * (splits >> np.arange(languages - 1, -1, -1)[:, None] & 1)
    matrix = np.ones((1, 1), int)
    while len(matrix) < languages:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    words = matrix[:languages]
    return words[:, np.abs(words.sum(axis=0)) < languages]


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` has a column per classifier, ``reliability`` the weight of its bit."""

    languages: tuple[str, ...]
    words: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    @classmethod
    def fit(cls, languages: list[str], shares: np.ndarray) -> LanguageModel:
        """From the mean n-gram shares of every language (rows of ``shares``)."""
        if not languages:
            return cls((), *(np.zeros((0, 0)),) * 2, np.zeros(0))
        words = codewords(len(languages))
        smooth = (shares + 1e-6) / (shares + 1e-6).sum(axis=1, keepdims=True)
        weights = np.zeros((FEATURES, words.shape[1]))
        for bit, column in enumerate(words.T):
            weights[:, bit] = np.log(smooth[column > 0].mean(axis=0)) - np.log(
                smooth[column < 0].mean(axis=0)
            )
        margins = smooth @ weights
        scale = np.abs(margins).mean(axis=0)
        weights = weights / np.maximum(scale, 1e-9)
        reliability = np.clip((margins * words).min(axis=0) / np.maximum(scale, 1e-9), 0.05, None)
        return cls(
            tuple(languages), words, weights.astype(np.float32),
            reliability / max(reliability.sum(), 1e-9),
        )

    def decode(self, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best language (index) and the probability of every language for rows of shares."""
        margins = shares @ self.weights
        losses = np.logaddexp(0, -4.0 * margins[:, None, :] * self.words[None]) @ self.reliability
        fit = np.exp(4.0 * (losses.min(axis=1, keepdims=True) - losses))
        return losses.argmin(axis=1), fit / fit.sum(axis=1, keepdims=True)


def train(labelled: DataFrame, *, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from every row of ``labelled`` that has a language and a text with a letter.

    Each text counts the same, whatever its length, and each language too. Without any such row
    the model knows no language and calls every text undetermined.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where(
        "lang is not null and text is not null"
    )

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang"), batch.column("text")):
                text = text.as_py()
                if has_letter(text):
                    counts = ngram_counts(text)
                    total = totals.setdefault(lang.as_py(), np.zeros(FEATURES + 1))
                    total[:-1] += counts / counts.sum()
                    total[-1] += 1
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(list(totals), pa.string()),
                pa.array([t.tolist() for t in totals.values()], pa.list_(pa.float64())),
            ],
            names=["lang", "sums"],
        )

    summed = (
        rows.mapInArrow(sums, "lang string, sums array<double>")
        .select("lang", F.posexplode("sums").alias("feature", "total"))
        .groupBy("lang", "feature")
        .agg(F.sum("total").alias("total"))
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("feature", "total"))).alias("totals"))
        .select("lang", F.col("totals.total").alias("totals"))
        .orderBy("lang")
        .collect()
    )
    totals = np.array([r["totals"] for r in summed]).reshape(len(summed), FEATURES + 1)
    # Rounded, so that the order in which partial sums arrive cannot change the model.
    shares = np.round(totals[:, :-1] / np.maximum(totals[:, -1:], 1), 12)
    return LanguageModel.fit([r["lang"] for r in summed], shares)


def predict(df: DataFrame, model: LanguageModel, text: Column) -> Column:
    """A struct column for ``df``: ``lang``, ``score`` (0 to 1) and ``ambiguous``.

    NULL texts and texts without a letter are ``und`` with score 0, not ambiguous. A text is
    ambiguous when its best language has a score below 0.5.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double, ambiguous boolean")
    def classify(texts: pa.Array) -> pa.Array:
        known = shared.value
        langs, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        for start in range(0, len(texts), 256):
            values = texts[start : start + 256].to_pylist()
            at = [i for i, v in enumerate(values) if known.languages and has_letter(v)]
            if at:
                shares = np.empty((len(at), FEATURES), np.float32)
                for row, i in zip(shares, at):  # in place, since each copy takes 16 MB
                    row[:] = ngram_counts(values[i])
                shares /= shares.sum(axis=1, keepdims=True)
                best, fit = known.decode(shares)
                for i, lang, row in zip(at, best, fit):
                    langs[start + i] = known.languages[lang]
                    scores[start + i] = row[lang]
        unsure = [lang != UNDETERMINED and s < 0.5 for lang, s in zip(langs, scores)]
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(scores), pa.array(unsure, pa.bool_())],
            names=["lang", "score", "ambiguous"],
        )

    return classify(text)
