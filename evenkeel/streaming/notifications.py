"""The notification handler as a stream over landed posts: each micro-batch writes the
per-post outcomes, handshakes, records and rejects to folders of its own batch id."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from evenkeel.plans.notifications import NotificationOutputs, handle_notifications
from evenkeel.streaming.batches import batch_folder, start_batches

TRIGGER = {"processingTime": "10 seconds"}


def run_notification_stream(
    posts: DataFrame,
    output: str,
    checkpoint: str,
    *,
    trigger: Mapping[str, object] = TRIGGER,
) -> StreamingQuery:
    """Handle posts as they land; outputs go to ``output/{outcomes,subscriptions,records,
    rejects}/batch_id=N``."""
    root = NotificationOutputs.under(output)

    def each(batch: DataFrame, batch_id: int) -> None:
        outputs = NotificationOutputs(*(batch_folder(p, batch_id) for p in (
            root.outcomes, root.subscriptions, root.records, root.rejects)))
        handle_notifications(batch, outputs)

    return start_batches(posts, each, checkpoint, trigger)
