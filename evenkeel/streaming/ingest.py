"""Landing streams: copy arriving messages, posts or events into a table, each exactly once.

The file sink keeps a log of the files each micro-batch committed, so a micro-batch replayed
after a failure, or a restart on the checkpoint, never adds a row twice.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from evenkeel.sources.hub import landed_messages

#: Landing runs as soon as input arrives, in small micro-batches.
TRIGGER = {"processingTime": "10 seconds"}


def land_stream(
    stream: DataFrame,
    table: str,
    checkpoint: str,
    *,
    trigger: Mapping[str, object] = TRIGGER,
) -> StreamingQuery:
    """Append every row of ``stream`` to the Parquet table at ``table``."""
    return (
        stream.writeStream.outputMode("append")
        .format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def land_hub_stream(
    messages: DataFrame,
    table: str,
    checkpoint: str,
    *,
    trigger: Mapping[str, object] = TRIGGER,
) -> StreamingQuery:
    """Land hub messages with their metadata and the body as text; nothing is filtered,
    reordered or deduplicated."""
    return land_stream(landed_messages(messages), table, checkpoint, trigger=trigger)
