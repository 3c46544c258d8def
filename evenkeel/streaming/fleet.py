"""The sensor handler as a stream over the car hub.

Weather and driver tables are static lookups, checked once before the first micro-batch. Each
micro-batch runs the batch handler on its messages and writes every output to a folder of its
own batch id, so a replay overwrites rather than duplicates. No watermark applies: late and
repeated messages are handled like any other.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from evenkeel.operators import telemetry
from evenkeel.plans.fleet import SensorOutputs, run_sensor_handler
from evenkeel.sinks.messages import publish_json, write_table
from evenkeel.streaming.batches import batch_folder, start_batches

TRIGGER = {"processingTime": "10 seconds"}


def run_fleet_sensor_stream(
    messages: DataFrame,
    weather: DataFrame,
    drivers: DataFrame,
    output: str,
    checkpoint: str,
    *,
    trigger: Mapping[str, object] = TRIGGER,
    threshold: float = telemetry.PRESSURE_THRESHOLD,
    topics: SensorOutputs | None = None,
) -> StreamingQuery:
    """Handle a stream of raw fleet messages; outputs go to ``output/{handled,alarms,enriched,
    rejects}/batch_id=N``. With ``topics``, alarms and enriched readings go to its broker, where
    a replayed micro-batch may repeat them."""
    telemetry.check_weather_cells(weather)
    root = SensorOutputs.under(output)

    def each(batch: DataFrame, batch_id: int) -> None:
        outputs = SensorOutputs(*(batch_folder(p, batch_id) for p in (
            root.handled, root.alarms, root.enriched, root.rejects)))
        if topics is not None:
            outputs = replace(
                outputs, alarms=topics.alarms, enriched=topics.enriched, broker=topics.broker
            )
        run_sensor_handler(batch, weather, drivers, outputs, threshold=threshold,
                           weather_checked=True)

    return start_batches(messages, each, checkpoint, trigger)


def run_low_pressure_alarm_stream(
    messages: DataFrame,
    output: str,
    checkpoint: str,
    *,
    trigger: Mapping[str, object] = TRIGGER,
    threshold: float = telemetry.PRESSURE_THRESHOLD,
) -> StreamingQuery:
    """Raise low pressure alarms continuously: alarm rows to ``output/alarms/batch_id=N``,
    keyless JSON messages to ``output/messages/batch_id=N``."""

    def each(batch: DataFrame, batch_id: int) -> None:
        target = batch_folder(os.path.join(output, "alarms"), batch_id)
        write_table(telemetry.low_pressure_alarms(telemetry.decode_telemetry(batch), threshold),
                    target)
        written = batch.sparkSession.read.parquet(target)
        publish_json(telemetry.alarm_messages(written),
                     batch_folder(os.path.join(output, "messages"), batch_id))

    return start_batches(messages, each, checkpoint, trigger)
