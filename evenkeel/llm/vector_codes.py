"""Product-quantized codes for vectors, with codebooks learned in exact integers.

Vectors become integers and are cut into equal parts; every part position has a codebook, and a
part is written as the number of its nearest entry. Nearest entries are found with a geometric
near-neighbour access tree (GNAT): split points among the entries know the range of distances to
the entries under every other split point, so the distances from a part to the split points rule
out whole subtrees. Ranges are compared with room for rounding, and a subtree goes only when it is
strictly too far; what is left is compared by integer distances, so ties are seen as ties.

Learning reads the vectors once per round. Tasks send sums per entry, never vectors, and only the
codebooks reach Spark's driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from evenkeel.llm.vectors import usable

#: Parts of a vector, entries of a codebook (a code takes one byte per part), rounds of learning.
PARTS = 4
ENTRIES = 256
ROUNDS = 4

#: Components are multiplied by this and rounded down.
SCALE = 1024.0

#: Split points of a tree node, and entries up to which a node compares all of them.
SPLITS = 16

#: Room for rounding in a distance, as a share of it.
SLACK = 1e-9

FARTHEST = np.iinfo(np.int64).max


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances between integer rows, as 64-bit integers."""
    largest = int(max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0)))
    most = points.shape[1] * (2 * largest) ** 2
    if most < 1 << 53:  # doubles hold every sum exactly
        left, right = points.astype(np.float64), entries.astype(np.float64)
        both = (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1)
        return (both - 2 * (left @ right.T)).astype(np.int64)
    if most >= 1 << 63:
        raise OverflowError(f"components up to {largest}: squared distances do not fit 64 bits")
    return np.stack([((points - entry) ** 2).sum(axis=1) for entry in entries], axis=1)


class Gnat:
    """A tree over the rows of ``entries``; ``numbers`` are their places in the codebook."""

    def __init__(self, entries: np.ndarray, numbers: np.ndarray | None = None) -> None:
        numbers = np.arange(len(entries)) if numbers is None else numbers
        self._children: list[Gnat | None] = []
        if len(entries) <= SPLITS:
            self._points, self._numbers = entries, numbers
            return
        # Split points lie far apart: each is the entry farthest from those before it.
        picked = [0]
        away = squared_distances(entries, entries[:1])[:, 0]
        while len(picked) < SPLITS:
            picked.append(int(away.argmax()))
            away = np.minimum(away, squared_distances(entries, entries[picked[-1:]])[:, 0])
            away[picked] = -1
        picked = sorted(picked)
        self._points, self._numbers = entries[picked], numbers[picked]
        rest = np.setdiff1d(np.arange(len(entries)), picked)
        far = np.sqrt(squared_distances(entries[rest], self._points))
        owner = far.argmin(axis=1)
        self._low = np.zeros((SPLITS, SPLITS))
        self._high = np.zeros((SPLITS, SPLITS))
        for child in range(SPLITS):
            mine = owner == child
            if not mine.any():
                self._children.append(None)
                continue
            self._low[child] = far[mine].min(axis=0) * (1 - SLACK)
            self._high[child] = far[mine].max(axis=0) * (1 + SLACK)
            self._children.append(Gnat(entries[rest[mine]], numbers[rest[mine]]))

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry of every point, the smaller of equally near ones, and the
        squared distance to it."""
        number = np.full(len(points), FARTHEST)
        away = np.full(len(points), FARTHEST)
        self._search(points, np.arange(len(points)), number, away)
        return number, away

    def _search(
        self, points: np.ndarray, rows: np.ndarray, number: np.ndarray, away: np.ndarray
    ) -> None:
        found = squared_distances(points[rows], self._points)
        own = found.argmin(axis=1)  # the first of equal ones: numbers ascend
        near, named = found[np.arange(len(rows)), own], self._numbers[own]
        better = (near < away[rows]) | ((near == away[rows]) & (named < number[rows]))
        away[rows[better]], number[rows[better]] = near[better], named[better]
        if not self._children:
            return
        far = np.sqrt(found)
        # The subtree of the nearest split point comes first, to shorten the distance to beat.
        for nearest in (True, False):
            for child, node in enumerate(self._children):
                some = np.flatnonzero((own == child) == nearest)
                if node is None or not len(some):
                    continue
                reach = np.sqrt(away[rows[some]])[:, None] * (1 + SLACK)
                outer = far[some] * (1 + SLACK) + reach
                inner = far[some] * (1 - SLACK) - reach
                open_ = ((inner <= self._high[child]) & (outer >= self._low[child])).all(axis=1)
                if open_.any():
                    node._search(points, rows[some[open_]], number, away)


def whole_parts(column: pa.Array, parts: int, width: int, scale: float) -> np.ndarray:
    """Vectors as integers, floor(scale * x), by vector, part and position in the part."""
    if len(column) and set(column.value_lengths().unique().to_pylist()) != {parts * width}:
        raise ValueError(f"every vector must have {parts * width} components, as the first one")
    numbers = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    numbers = np.floor(numbers * scale)
    if np.abs(numbers).max(initial=0) >= 2.0**31:
        raise OverflowError("scaled components of 2^31 or more: squared distances may not fit 64 bits")
    return numbers.astype(np.int64).reshape(len(column), parts, width)


def learn_codebooks(
    vectors: DataFrame,
    *,
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
    scale: float = SCALE,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> np.ndarray:
    """Codebooks by part, entry and position in the part, learned from all usable vectors.

    They start as the vectors of the smallest ids (fewer entries for fewer vectors). In each round
    every part goes to its nearest entry, the first of equal ones, and every entry becomes the
    mean of its parts, rounded down; an entry without parts stays. Vectors that are NULL, empty or
    hold NULL or non-finite components take no part. Vectors of a length that ``parts`` does not
    divide, or of different lengths, fail the job. No usable vector gives no entries.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    rows = vectors.where(usable(F.col(vector_col))).select(
        F.col(id_col).alias("id"), F.col(vector_col).alias("vector")
    )
    first = rows.orderBy("id", "vector").limit(entries).toArrow().column("vector").combine_chunks()
    dims = len(first[0]) if len(first) else 0
    if dims % parts:
        raise ValueError(f"vectors of {dims} components cannot be cut into {parts} equal parts")
    width = dims // parts
    books = np.ascontiguousarray(whole_parts(first, parts, width, scale).swapaxes(0, 1))
    if not len(first):
        return books
    for _ in range(rounds):
        shared = vectors.sparkSession.sparkContext.broadcast(books)

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Sums and numbers of the parts of every entry, once per task."""
            held = shared.value
            trees = [Gnat(book) for book in held]
            sums, counts = np.zeros_like(held), np.zeros(held.shape[:2], np.int64)
            for batch in batches:
                whole = whole_parts(batch.column(0), parts, width, scale)
                for part, tree in enumerate(trees):
                    number, _ = tree.nearest(whole[:, part])
                    np.add.at(sums[part], number, whole[:, part])
                    counts[part] += np.bincount(number, minlength=len(held[part]))
            part, entry = np.nonzero(counts)
            yield pa.RecordBatch.from_pydict({
                "part": part.astype(np.int32), "entry": entry.astype(np.int32),
                "count": counts[part, entry], "sums": list(sums[part, entry]),
            })

        totals = (
            rows.select("vector")
            .mapInArrow(add, "part int, entry int, count bigint, sums array<bigint>")
            .groupBy("part", "entry")
            .agg(F.sum("count"), F.array(*[F.sum(F.col("sums")[n]) for n in range(width)]))
        )
        books = books.copy()
        for part, entry, count, sums in totals.collect():  # at most one row per entry
            books[part, entry] = np.array(sums, np.int64) // count
    return books


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256, in lowercase hex, of all components in decimal, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def encode(
    vectors: DataFrame,
    books: np.ndarray,
    *,
    keep: Sequence[str] = (),
    scale: float = SCALE,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """``vec_id``, the columns named in ``keep``, ``code`` (two hex digits per part) and ``error``,
    the squared distance between the integer vector and what its code stands for.

    Vectors that :func:`learn_codebooks` leaves out have no row; repeated ids have a row each.
    """
    parts, _, width = books.shape
    kept = [vectors.schema[name] for name in keep]
    schema = StructType([
        StructField("vec_id", LongType()), *kept,
        StructField("code", StringType()), StructField("error", LongType()),
    ])
    rows = vectors.where(usable(F.col(vector_col))).select(
        F.col(vector_col).alias("_vector"), F.col(id_col).cast("bigint").alias("vec_id"), *keep
    )
    shared = vectors.sparkSession.sparkContext.broadcast(books)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [Gnat(book) for book in shared.value]
        for batch in batches:
            whole = whole_parts(batch.column(0), parts, width, scale)
            found = [tree.nearest(whole[:, part]) for part, tree in enumerate(trees)]
            digits = np.stack([number for number, _ in found], axis=1).astype(np.uint8)
            columns = [
                *batch.columns[1:],
                pa.array([row.tobytes().hex() for row in digits], pa.string()),
                pa.array(sum(away for _, away in found), pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return rows.mapInArrow(code, schema)
