"""Approximate nearest neighbours with a vantage-point tree per shard.

A node of the tree splits its vectors by their distance to a vantage point. By the triangle
inequality a side can be skipped when the query lies further from the border than its current
k-th distance. Dividing that distance by ``relax`` before the test skips more: a factor of one
gives exact results, a larger one trades recall for speed.

All queries of a tile walk the tree together: first each to its own leaf, for a first k-th
distance, then through all sides that the test leaves.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.llm import vectors as tiles

#: Vectors in a leaf, which are compared one by one.
LEAF = 128

#: Default of ``relax``.
RELAX = 1.25


@dataclass
class Node:
    """A vantage point with the sides within and beyond ``border``, or a leaf with its rows."""

    rows: np.ndarray | None = None
    point: np.ndarray | None = None
    border: float = 0.0
    near: Node | None = None
    far: Node | None = None


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Euclidean distances of paired rows."""
    return np.sqrt(((left - right) ** 2).sum(axis=-1))


def build(items: np.ndarray, rows: np.ndarray) -> Node:
    """The tree over ``rows`` of ``items``. The vantage point is the row furthest from the first
    one; rows that are all equally far from it become one leaf."""
    if len(rows) <= LEAF:
        return Node(rows=rows)
    point = items[rows[distances(items[rows], items[rows[0]]).argmax()]]
    away = distances(items[rows], point)
    border = float(np.median(away))
    near = away < border
    if not near.any():
        near = away <= border
        if near.all():
            return Node(rows=rows)
        border = float(away[~near].min())
    return Node(None, point, border, build(items, rows[near]), build(items, rows[~near]))


def search_shard(k: int, relax: float) -> tiles.Search:
    """The search of one tile for the ``k`` nearest vectors of every query."""

    def search(ids, items, query_ids, queries):
        best = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        reach = np.full(len(queries), np.inf)
        lengths, asked = (items**2).sum(axis=1), (queries**2).sum(axis=1)
        seen: dict[int, np.ndarray] = {}

        def scan(leaf: Node, at: np.ndarray) -> None:
            nonlocal best
            done = seen.setdefault(id(leaf), np.zeros(len(queries), bool))
            at = at[~done[at]]
            done[at] = True
            found = []
            for start in range(0, len(leaf.rows), 4 * LEAF):
                rows = leaf.rows[start : start + 4 * LEAF]
                about = asked[at, None] + lengths[None, rows] - 2 * queries[at] @ items[rows].T
                room = 1e-9 * (asked[at, None] + lengths[None, rows])
                one, other = np.nonzero(about - room <= reach[at, None] ** 2)
                one, other = at[one], rows[other]
                own = ids[other] == query_ids[one]
                one, other = one[~own], other[~own]
                found.append((one, ids[other], distances(queries[one], items[other])))
                if len(leaf.rows) > 4 * LEAF:
                    keep(found)
                    found = []
            keep(found)

        def keep(found: list) -> None:
            nonlocal best
            if not sum(len(f[0]) for f in found):
                return
            best = [np.concatenate(x) for x in zip(best, *found)]
            chosen = tiles.best_per_query(best[0], best[1], best[2], k)
            best = [x[chosen] for x in best]
            count = np.bincount(best[0], minlength=len(queries))
            full = count == k
            reach[full] = best[2][(np.cumsum(count) - 1)[full]]

        def walk(node: Node, at: np.ndarray, first: bool) -> None:
            if not len(at):
                return
            if node.rows is not None:
                scan(node, at)
                return
            away = distances(queries[at], node.point)
            allowed = 0.0 if first else reach[at] / relax
            walk(node.near, at[away - allowed < node.border], first)
            allowed = 0.0 if first else reach[at] / relax
            walk(node.far, at[away + allowed >= node.border], first)

        tree = build(items, np.arange(len(items)))
        everyone = np.arange(len(queries))
        with np.errstate(invalid="ignore"):
            walk(tree, everyone, True)
            walk(tree, everyone, False)
        return best

    return search


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    *,
    relax: float = RELAX,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """For every query row its ``k`` nearest other rows found, by Euclidean distance in double
    precision: ``query_id``, ``rank``, ``vec_id``, ``score`` (the distance).

    Vectors that are NULL, empty, zero or hold NULL or non-finite components, and rows without an
    id, take no part. Fewer than ``k`` candidates give fewer rows, an empty table none. Other
    columns are ignored. ``relax=1`` gives exact results.
    """
    vector = F.col(vector_col)
    some = F.exists(vector, lambda x: x != 0)
    usable = vectors.where(tiles.usable(vector) & some & F.col(id_col).isNotNull())
    rows = usable.select(
        F.col(id_col).cast("bigint").alias("id"),
        F.transform(vector, lambda x: x.cast("double")).alias("vector"),
        is_query.alias("asks"),
    )
    return tiles.search_tiles(
        rows, F.col("asks"), search_shard(k, relax), k, score_type="double", nearest_first=True
    )
