"""Exact top-k search by inner product over integer vectors.

Within a shard the vectors are taken by descending length, rotated so that the first coordinates
carry most of their energy. A block of vectors is first scored on those coordinates alone; what
the others can add is bounded by the lengths of the two remainders (Cauchy-Schwarz), and only pairs
that can still reach a query's current k-th score are computed in full, in exact integers. A query
stops when even the full length of the next vectors is too short. Every shard starts from the k-th
score that a query has with the longest vectors of the whole table, so it can prune at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.llm import vectors as tiles

#: Vectors scored together.
STEP = 512

#: Share of the squared lengths that the first coordinates should carry.
ENERGY = 0.6

#: Longest vectors of the table that every task knows.
LONGEST = 1024

#: Share of a block's pairs from which one matrix product is faster than scoring them one by one.
MANY = 0.05

#: Sums of whole numbers are exact in doubles below this, in 64-bit integers below the other.
EXACT_DOUBLE, EXACT_LONG = 2.0**53, 2.0**63


def _scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of paired rows of whole numbers, as 64-bit integers."""
    largest = left.shape[1] * np.abs(left).max(initial=0) * np.abs(right).max(initial=0)
    if largest < EXACT_DOUBLE:
        return np.einsum("ij,ij->i", left, right).astype(np.int64)
    if largest < EXACT_LONG:
        return np.einsum("ij,ij->i", left.astype(np.int64), right.astype(np.int64))
    wide = [sum(int(a) * int(b) for a, b in zip(x, y)) for x, y in zip(left.tolist(), right.tolist())]
    if any(not -(1 << 63) <= score < 1 << 63 for score in wide):
        raise OverflowError("an inner product does not fit 64 bits")
    return np.array(wide, np.int64)


def _known_scores(
    longest: tuple[np.ndarray, np.ndarray] | None, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> np.ndarray:
    """About the k-th highest score of every query with the longest vectors; no bound for fewer."""
    if longest is None or len(longest[0]) <= k:
        return np.full(len(queries), -np.inf)
    ids, items = longest
    scores = queries @ items.T
    scores[query_ids[:, None] == ids] = -np.inf
    return np.partition(scores, -k, axis=1)[:, -k]


def search_shard(
    k: int, longest: dict[int, tuple[np.ndarray, np.ndarray]] | None = None
) -> tiles.Search:
    """The search of one tile for the ``k`` highest inner products of every query. ``longest`` has
    ids and vectors from the whole table, by length of the vector's list."""

    def search(ids, items, query_ids, queries):
        lengths = np.linalg.norm(items, axis=1)
        order = np.lexsort((ids, -lengths))
        ids, items, lengths = ids[order], items[order], lengths[order]
        _, turn = np.linalg.eigh(items.T @ items)
        turn = turn[:, ::-1]
        turned, asked = items @ turn, queries @ turn
        energy = np.cumsum((turned**2).sum(axis=0))
        head = 1 + int(np.searchsorted(energy, ENERGY * energy[-1])) if len(energy) else 0
        rest = np.linalg.norm(turned[:, head:], axis=1)
        asked_rest = np.linalg.norm(asked[:, head:], axis=1)
        asked_length = np.linalg.norm(queries, axis=1)
        whole = (
            queries.shape[1] * np.abs(queries).max(initial=0) * np.abs(items).max(initial=0) < EXACT_DOUBLE
        )
        known = (longest or {}).get(queries.shape[1])
        far = max(lengths.max(initial=0), 0 if known is None else np.linalg.norm(known[1], axis=1).max())
        # Room for rounding in the floating-point bounds.
        slack = 1e-9 * (asked_length * far + 1) * queries.shape[1]
        least = _known_scores(known, query_ids, queries, k) - slack
        kept = [np.zeros(0, np.int64)] * 3  # query position, id, score
        for start in range(0, len(items), STEP):
            live = np.flatnonzero(asked_length * lengths[start] + slack >= least)
            if not len(live):
                break
            part = slice(start, start + STEP)
            bound = asked[live, :head] @ turned[part, :head].T
            bound += asked_rest[live, None] * rest[None, part] + slack[live, None]
            needed = least[live]
            fresh = np.isneginf(needed)
            if fresh.any() and bound.shape[1] > k:
                # No k-th score yet: of the k + 1 best here, k are not the query itself.
                about = queries[live[fresh]] @ items[part].T
                needed[fresh] = np.partition(about, -k - 1, axis=1)[:, -k - 1] - slack[live[fresh]]
            near = bound >= needed[:, None]
            if whole and near.mean() > MANY:
                near = queries[live] @ items[part].T >= needed[:, None]
            row, column = np.nonzero(near)
            at, item = live[row], column + start
            other = ids[item] != query_ids[at]
            at, item = at[other], item[other]
            scores = np.empty(len(at), np.int64)
            for piece in range(0, len(at), 1 << 17):
                some = slice(piece, piece + (1 << 17))
                scores[some] = _scores(queries[at[some]], items[item[some]])
            new = (at, ids[item], scores)
            kept = [np.concatenate(pair) for pair in zip(kept, new)]
            best = tiles.best_per_query(kept[0], kept[1], -kept[2], k)
            kept = [values[best] for values in kept]
            count = np.bincount(kept[0], minlength=len(queries))
            last = np.cumsum(count) - 1
            full = count == k
            least[full] = np.maximum(least[full], kept[2][last[full]] - slack[full])
        return kept

    return search


def top_inner_products(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    *,
    scale: float = 64.0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """For every query row the ``k`` other rows of highest inner product, after each component x
    becomes the integer floor(scale * x): ``query_id``, ``rank``, ``vec_id``, ``score``.

    Vectors that are NULL, empty or hold NULL or non-finite components, and rows without an id,
    take no part; zero vectors do. Fewer than ``k`` candidates give fewer rows, an empty table
    none. A score that does not fit 64 bits fails the job. Other columns are ignored.
    """
    whole = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = vectors.where(tiles.usable(F.col(vector_col)) & F.col(id_col).isNotNull())
    rows = usable.select(
        F.col(id_col).cast("bigint").alias("id"), whole.alias("vector"), is_query.alias("asks")
    )
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    top = rows.select("id", "vector").orderBy(length.desc(), "id").limit(LONGEST).toArrow()
    sizes = pc.list_value_length(top.column("vector")).to_numpy()
    longest = {
        int(size): (top.column("id").to_numpy()[sizes == size],
                    tiles.matrix(top.column("vector").filter(pa.array(sizes == size))))
        for size in set(sizes.tolist())
    }
    return tiles.search_tiles(
        rows, F.col("asks"), search_shard(k, longest), k, score_type="bigint", nearest_first=False
    )
