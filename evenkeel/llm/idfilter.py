"""A filter of fixed size that tells most rows of a large table without a match from the rest.

Joining long texts with a short list of ids would shuffle every text. A bitmap of hashed ids, never
larger than ``BITS`` bits, is sent to all tasks instead; only rows that it lets through take part in
the join, which stays exact. With very many ids it lets more rows through, no more.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Size of the bitmap: 4 MB.
BITS = 1 << 25


def _bit(value: Column) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(BITS))


def may_hold(ids: DataFrame) -> Column:
    """A condition on ``doc_id`` that is true for every id of the one column of ``ids``, and for
    few others. NULL ids count as one more value."""
    bit = _bit(F.coalesce(ids[ids.columns[0]].cast("bigint"), F.lit(-1)))
    parts = (
        ids.select(bit.alias("bit"))
        .groupBy(F.bitmap_bucket_number("bit").alias("part"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
        .collect()  # at most 1025 rows of 4 KB
    )
    packed = np.zeros(((BITS >> 15) + 2, 4096), np.uint8)  # parts are counted from 1
    for row in parts:
        packed[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    shared = ids.sparkSession.sparkContext.broadcast(packed.reshape(-1))

    @F.arrow_udf("boolean")
    def held(parts: pa.Array, places: pa.Array) -> pa.Array:
        at = parts.to_numpy(zero_copy_only=False) * 32_768 + places.to_numpy(zero_copy_only=False)
        return pa.array((shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))

    own = _bit(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-1)))
    return held(F.bitmap_bucket_number(own), F.bitmap_bit_position(own))


def without(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """``documents`` without the rows whose ``doc_id`` is in ``ids`` (its one column)."""
    marked = documents.select(F.struct("*").alias("row"), may_hold(ids).alias("listed"))
    free = marked.where(~F.col("listed"))
    rest = marked.where("listed").join(ids.toDF("id"), F.col("row.doc_id") == F.col("id"), "left_anti")
    return free.unionByName(rest).select("row.*")
