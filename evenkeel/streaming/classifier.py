"""The classifier job as a stream over storage events.

The class label table is built and validated before the first micro-batch and written once.
Each micro-batch scores only the objects its events name (the batch's distinct locations are a
lookup side, so the object bytes are filtered where they are read), and writes one outcome per
event to a folder of its own batch id: a replay overwrites, a restart resumes.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from evenkeel.operators import classify
from evenkeel.operators.fetch import Fetcher
from evenkeel.sinks.messages import write_table
from evenkeel.streaming.batches import batch_folder, start_batches

TRIGGER = {"processingTime": "10 seconds"}


def run_caption_stream(
    spark: SparkSession,
    events: DataFrame,
    objects: DataFrame | None,
    label_table: DataFrame,
    output: str,
    checkpoint: str,
    *,
    trigger: Mapping[str, object] = TRIGGER,
    threshold: float = classify.THRESHOLD,
    load_model: classify.LoadModel | None = None,
    make_fetcher: Callable[[], Fetcher] | None = None,
) -> StreamingQuery:
    """Answer storage events as they land: ``output/labels`` once, then
    ``output/outcomes/batch_id=N`` and ``output/captions/batch_id=N`` per micro-batch.

    ``label_table`` is validated (it comes from :func:`classify.compose_labels`) and written
    before the stream starts; ``objects`` is read again by every micro-batch, so new objects
    are seen. ``load_model`` and ``make_fetcher`` take the place of the stand-in scores and of
    ``objects``.
    """
    labels_path = os.path.join(output, "labels")
    write_table(label_table, labels_path)
    labels = spark.read.parquet(labels_path)

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if make_fetcher is None:
                wanted = classify.referenced_objects(batch, objects)
            else:
                wanted = classify.fetched_objects(batch, make_fetcher)
            labelled = classify.label_object_predictions(
                classify.object_predictions(wanted, load_model=load_model), labels
            )
            preds = classify.event_predictions(batch, labelled, threshold=threshold)
            target = batch_folder(os.path.join(output, "outcomes"), batch_id)
            write_table(classify.event_outcomes(preds), target)
            written = batch.sparkSession.read.parquet(target)
            write_table(
                written.filter(F.col("outcome") == "ok").select("message_id", "caption"),
                batch_folder(os.path.join(output, "captions"), batch_id),
            )
        finally:
            batch.unpersist()

    return start_batches(events, each, checkpoint, trigger)
