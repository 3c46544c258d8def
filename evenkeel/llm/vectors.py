"""Search tiles: bring blocks of queries together with shards of all vectors.

Every search here compares a stated set of queries with all vectors. The vectors are dealt into
shards and the queries into blocks, both of bounded size; a task searches one shard for one block
and returns the best few per query, and these are ranked once more over all shards.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Most vectors in a shard, and most queries in a block. A task holds one of each.
SHARD_ROWS = 65_536
BLOCK_ROWS = 16_384

#: ``search(ids, vectors, query_ids, queries)`` returns positions of queries, ids and scores.
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple]


def usable(vector: Column) -> Column:
    """Whether a vector has components and all of them are finite numbers."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))

    return F.coalesce(F.forall(vector, finite) & (F.size(vector) > 0), F.lit(False))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Equally long lists as the rows of a matrix of doubles."""
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


def search_tiles(
    vectors: DataFrame,
    is_query: Column,
    search: Search,
    k: int,
    *,
    score_type: str,
    nearest_first: bool,
) -> DataFrame:
    """The best ``k`` rows of ``vectors`` (``id`` and ``vector``, usable ones) for each query:
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id.

    Vectors of different lengths never meet. Ids should be unique: of repeated query ids the
    smallest vector asks, and repeated ids among the candidates are candidates of their own.
    """
    spark = vectors.sparkSession
    rows = vectors.count()
    shards = max(2 * spark.sparkContext.defaultParallelism, math.ceil(rows / SHARD_ROWS))
    asked = vectors.where(is_query)
    blocks = max(1, math.ceil(asked.count() / BLOCK_ROWS))
    size = F.size("vector").alias("dims")

    def everywhere(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    candidates = vectors.select(
        "id", "vector", F.lit(False).alias("asks"), size,
        F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"),
        everywhere(blocks).alias("block"),
    )
    queries = asked.groupBy("id").agg(F.min("vector").alias("vector")).select(
        "id", "vector", F.lit(True).alias("asks"), size,
        everywhere(shards).alias("shard"),
        F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"),
    ).select("id", "vector", "asks", "dims", "shard", "block")

    def tile(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy()
        ids = table.column("id").to_numpy()
        both = matrix(table.column("vector"))
        query_ids = ids[asks]
        at, found, scores = search(ids[~asks], both[~asks], query_ids, both[asks])
        return pa.table({"query_id": query_ids[at], "vec_id": found, "score": scores})

    found = candidates.unionByName(queries).groupBy("dims", "shard", "block").applyInArrow(
        tile, f"query_id bigint, vec_id bigint, score {score_type}"
    )
    best = F.col("score") if nearest_first else F.col("score").desc()
    ranked = Window.partitionBy("query_id").orderBy(best, "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def best_per_query(
    at: np.ndarray, ids: np.ndarray, order: np.ndarray, k: int
) -> np.ndarray:
    """Positions of the ``k`` smallest ``order`` values of every query ``at``, ties by id."""
    rows = np.lexsort((ids, order, at))
    first = np.flatnonzero(np.append(True, at[rows][1:] != at[rows][:-1])[: len(rows)])
    place = np.arange(len(rows)) - np.repeat(first, np.diff(np.append(first, len(rows))))
    return rows[place < k]
