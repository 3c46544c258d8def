"""Micro-batch outputs that are safe to replay.

``foreachBatch`` is at-least-once: after a failure the last micro-batch runs again with the same
input. Each output is therefore written to its own folder per batch id, in overwrite mode, so a
replay replaces what the first attempt wrote instead of adding to it. Reading the output's root
folder gives every batch, with ``batch_id`` as a partition column.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def batch_folder(root: str, batch_id: int) -> str:
    """Folder of one micro-batch's output under ``root``."""
    return os.path.join(root, f"batch_id={batch_id}")


def start_batches(
    stream: DataFrame,
    each: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: Mapping[str, object],
) -> StreamingQuery:
    """Run ``each(batch, batch_id)`` on every micro-batch, checkpointed at ``checkpoint``."""
    return (
        stream.writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait until a query started with ``availableNow`` has processed all available input and
    stopped; its failure is raised here."""
    query.awaitTermination()
    return query
