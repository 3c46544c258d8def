"""Arrival order of hub messages: how far behind earlier arrivals a message was enqueued."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evenkeel.operators.joins import materialize

#: Messages per block of sequence numbers; the running maximum is computed block by block.
BLOCK = 1 << 16


def _latest_before(messages: DataFrame, position: list[str], block: int) -> DataFrame:
    """``_ahead`` per ``position`` (the hub partition's keys, then ``sequence_number``): the latest
    ``enqueuedTime`` at a smaller sequence number. The first of a partition has no row."""
    partition = position[:-1]
    per_seq = (
        messages.groupBy(*position)
        .agg(F.max("enqueuedTime").alias("_seq_max"))
        .withColumn("_block", F.floor(F.col("sequence_number") / F.lit(block)))
    )
    keys = [*partition, "_block"]
    earlier_blocks = Window.partitionBy(*partition).orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_max = (
        per_seq.groupBy(*keys)
        .agg(F.max("_seq_max").alias("_block_max"))
        .select(*keys, F.max("_block_max").over(earlier_blocks).alias("_before_block"))
    )
    earlier_in_block = Window.partitionBy(*keys).orderBy("sequence_number").rangeBetween(
        Window.unboundedPreceding, -1
    )
    within = per_seq.withColumn("_in_block", F.max("_seq_max").over(earlier_in_block))
    # computed once and written to the shared folder: Spark plans later joins by its size
    return materialize(
        within.join(block_max, keys).select(
            *position, F.greatest(F.col("_in_block"), F.col("_before_block")).alias("_ahead")
        ).filter(F.col("_ahead").isNotNull())
    )


def arrival_times(messages: DataFrame, block: int = BLOCK) -> DataFrame:
    """Add ``arrived``: the latest ``enqueuedTime`` up to a message in its hub partition, so a
    message that comes late has the time of those it comes with."""
    position = ["partition", "sequence_number"]
    return messages.join(_latest_before(messages, position, block), position, "left").select(
        *messages.columns, F.greatest("enqueuedTime", "_ahead").alias("arrived")
    )


def late_arrivals(
    hubs: Mapping[str, DataFrame], delay_seconds: float = 60.0, block: int = BLOCK
) -> DataFrame:
    """Messages enqueued more than ``delay_seconds`` before an earlier arrival in their partition.

    ``ahead`` is the latest ``enqueuedTime`` among messages of the same hub and partition with a
    smaller sequence number, so it depends on the sequence number only: copies sharing one are
    collapsed first (map-side), and ``ahead`` is computed per distinct sequence number. A hub
    partition can hold a large share of all messages, so the running maximum is not one window
    over the partition: sequence numbers are cut into blocks, each block's maximum is taken (a
    small table, one row per block), the maximum of all earlier blocks is a window over that
    small table, and only the part inside a block is a window, bounded by the block size.
    The result is joined back to every message, copies included.
    """
    frames = [
        df.select(
            F.lit(name).alias("hub"), "message_id", "partition", "sequence_number", "enqueuedTime"
        )
        for name, df in hubs.items()
    ]
    messages = frames[0]
    for f in frames[1:]:
        messages = messages.unionByName(f)

    position = ["hub", "partition", "sequence_number"]
    ahead = _latest_before(messages, position, block)
    joined = messages.join(ahead, position)
    lag = (F.unix_micros("_ahead") - F.unix_micros(F.col("enqueuedTime"))) / F.lit(1_000_000.0)
    return (
        joined.withColumn("lag_seconds", lag)
        .filter(F.col("lag_seconds") > F.lit(float(delay_seconds)))
        .select("hub", "message_id", "partition", "sequence_number", "enqueuedTime", "lag_seconds")
    )


def arrival_positions(messages: DataFrame, block: int = BLOCK) -> DataFrame:
    """Add ``position``: the 0-based arrival order of each message within its hub partition.

    Messages are ordered by sequence number (then time and message id). Exact copies are
    collapsed into one row with a count first (map-side), so a message copied many times is
    one row in the windows below; the copies are regenerated, with consecutive positions, at
    the end. As in :func:`late_arrivals`, the count of all earlier blocks comes from a small
    per-block table, and only the order inside a block is a window.
    """
    columns = messages.columns
    distinct = messages.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies")).withColumn(
        "_block", F.floor(F.col("sequence_number") / F.lit(block))
    )
    earlier_blocks = Window.partitionBy("partition").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        distinct.groupBy("partition", "_block")
        .agg(F.sum("_copies").alias("_n"))
        .select(
            "partition", "_block",
            F.coalesce(F.sum("_n").over(earlier_blocks), F.lit(0)).alias("_offset"),
        )
    )
    earlier_in_block = Window.partitionBy("partition", "_block").orderBy(
        "sequence_number", "enqueuedTime", "message_id"
    ).rowsBetween(Window.unboundedPreceding, -1)
    ranked = distinct.withColumn(
        "_before", F.coalesce(F.sum("_copies").over(earlier_in_block), F.lit(0))
    )
    located = ranked.join(offsets, ["partition", "_block"])
    return located.select(
        *columns,
        F.posexplode(F.array_repeat(F.lit(0), F.col("_copies").cast("int"))).alias("_copy", "_z"),
        "_offset", "_before",
    ).select(
        *columns, (F.col("_offset") + F.col("_before") + F.col("_copy")).cast("bigint").alias("position")
    )


def hub_redeliveries(hubs: Mapping[str, DataFrame]) -> DataFrame:
    """Messages delivered more than once, per hub and message id.

    ``deliveries`` counts the rows; ``positions`` the distinct (partition, sequence number)
    pairs, so exact copies add deliveries but not positions while producer retries add both.
    The count of distinct positions is planned as an aggregation on the full key first, so a
    message delivered very often is spread over its positions.
    """
    frames = [
        df.select(F.lit(name).alias("hub"), "message_id", "partition", "sequence_number",
                  "enqueuedTime")
        for name, df in hubs.items()
    ]
    messages = frames[0]
    for f in frames[1:]:
        messages = messages.unionByName(f)
    return (
        messages.groupBy("hub", "message_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.countDistinct("partition", "sequence_number").alias("positions"),
            F.min("enqueuedTime").alias("first_enqueued"),
            F.max("enqueuedTime").alias("last_enqueued"),
        )
        .filter(F.col("deliveries") > 1)
    )
