"""Readings a hub stream drops behind its watermark, and means of single micro-batches.

Spark drops rows of closed windows inside stateful operators and only counts them
(``numRowsDroppedByWatermark``). To name them, a stream with the same window and watermark writes
every reading it counted (:func:`run_counted_readings`). What the hub holds beyond these in a closed
window is what Spark dropped (:func:`dropped_readings`).

Spark moves the watermark between micro-batches only, so a backlog that is read in a few large ones
loses hardly any reading. With the time of their arrival, messages are judged as they came instead:
the watermark then moves with every step of arrival time, however many steps a micro-batch holds.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from evenkeel.operators import fuel
from evenkeel.sinks.messages import write_table
from evenkeel.streaming.batches import batch_folder, start_batches
from evenkeel.streaming.fuel import WATERMARK_DELAY, with_event_time

TRIGGER = {"processingTime": "10 seconds"}

#: What :func:`run_counted_readings` writes.
COUNTED = "message_id BIGINT, enqueuedTime TIMESTAMP, window_end TIMESTAMP, counted BIGINT"


def run_counted_readings(
    messages: DataFrame,
    output: str,
    checkpoint: str,
    *,
    delay: str = WATERMARK_DELAY,
    window: str = fuel.WINDOW,
    trigger: Mapping[str, object] = TRIGGER,
    step_seconds: int | None = None,
) -> StreamingQuery:
    """Append every reading that a windowed stream with a ``delay`` watermark counts to
    ``output``, once its window closes. Its state holds the readings of open windows.

    With ``step_seconds``, ``messages`` have the time they ``arrived``, and the watermark moves after
    every so many seconds of it. Readings are then written with their micro-batch, and the state is
    the latest time of every step, under ``output/_steps``.
    """
    if step_seconds is not None:
        return start_batches(
            messages,
            lambda batch, batch_id: _count_in_steps(
                batch, batch_id, output, delay, window, step_seconds
            ),
            checkpoint, trigger,
        )
    readings = with_event_time(
        fuel.parse_enriched(messages).select("message_id", "enqueuedTime"), delay
    )
    # A stream may group by one event-time column: the window. The time itself is a plain copy.
    arrived = F.timestamp_micros(F.unix_micros("enqueuedTime"))
    counted = (
        readings.groupBy(
            F.window("enqueuedTime", window).alias("w"), "message_id", arrived.alias("arrived")
        )
        .agg(F.count(F.lit(1)).alias("counted"))
        .select(
            "message_id", F.col("arrived").alias("enqueuedTime"),
            F.col("w.end").alias("window_end"), "counted",
        )
    )
    return (
        counted.writeStream.outputMode("append").format("parquet")
        .option("path", output).option("checkpointLocation", checkpoint)
        .trigger(**trigger).start()
    )


def _count_in_steps(
    batch: DataFrame, batch_id: int, output: str, delay: str, window: str, step_seconds: int
) -> None:
    """Write the readings of a micro-batch that are not behind the watermark of their step: the
    latest time of all earlier steps, less ``delay``."""
    step = F.floor(F.unix_seconds("arrived") / step_seconds).alias("step")
    # Parsing keeps the id as it is, so the step travels with it.
    readings = fuel.parse_enriched(
        batch.withColumn("message_id", F.struct("message_id", step))
    ).select("message_id.*", "enqueuedTime", F.window("enqueuedTime", window)["end"].alias("window_end"))
    steps = os.path.join(output, "_steps")
    write_table(
        readings.groupBy("step").agg(F.max("enqueuedTime").alias("latest")),
        batch_folder(steps, batch_id),
    )
    earlier = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    watermarks = (
        batch.sparkSession.read.schema("step BIGINT, latest TIMESTAMP, batch_id BIGINT").parquet(steps)
        .where(F.col("batch_id") <= batch_id)
        .groupBy("step").agg(F.max("latest").alias("latest"))
        .select("step", (F.max("latest").over(earlier) - F.expr(f"INTERVAL {delay}")).alias("watermark"))
    )
    counted = (
        readings.join(watermarks, "step")
        .where(F.col("watermark").isNull() | (F.col("window_end") > F.col("watermark")))
        .groupBy("message_id", "enqueuedTime", "window_end")
        .agg(F.count(F.lit(1)).alias("counted"))
    )
    write_table(counted, batch_folder(output, batch_id))


def dropped_readings(
    messages: DataFrame, counted: DataFrame, *, window: str = fuel.WINDOW
) -> DataFrame:
    """Readings of ``messages`` that the stream behind ``counted`` dropped: ``message_id``,
    ``enqueuedTime``, ``window_end`` and ``dropped``, how many of its copies.

    Only windows that have closed are judged: those up to the last one in ``counted``.
    """
    closed = counted.agg(F.max("window_end")).first()[0]
    keys = ["message_id", "enqueuedTime", "window_end"]
    arrived = fuel.parse_enriched(messages).select(
        "message_id", "enqueuedTime", F.window("enqueuedTime", window)["end"].alias("window_end"),
        F.lit(1).cast("bigint").alias("copies"),
    )
    return (
        arrived.unionByName(counted.select(*keys, (-F.col("counted")).alias("copies")))
        .where(F.col("window_end") <= F.lit(closed).cast("timestamp"))
        .groupBy(*keys)
        .agg(F.sum("copies").alias("dropped"))
        .where("dropped > 0")
    )


def run_batch_fuel_mean(
    messages: DataFrame,
    output: str,
    checkpoint: str,
    *,
    trigger: Mapping[str, object] = TRIGGER,
) -> StreamingQuery:
    """Mean efficiency per weather condition of each micro-batch alone, written to
    ``output/batch_id=N``; no state is carried between batches."""

    def each(batch: DataFrame, batch_id: int) -> None:
        write_table(fuel.batch_fuel_mean(fuel.parse_enriched(batch)), batch_folder(output, batch_id))

    return start_batches(messages, each, checkpoint, trigger)
