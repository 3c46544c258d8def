"""Low pressure alarms that are raised once per reading, however often the hub delivers it.

A hub delivers at least once. The stream remembers the hub position of every reading it has alarmed
on until the hub has moved an hour past it, so its state follows the number of recent alarms, not of
readings. Neighbouring positions share one entry of the state, since each entry is a call to Python.
Late readings are never dropped: the watermark only decides when positions are forgotten.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from evenkeel.operators import telemetry

TRIGGER = {"processingTime": "10 seconds"}

#: How far the hub moves past a reading before its alarm is forgotten.
REMEMBERED = timedelta(hours=1)

ALARM = "message_id BIGINT, partition INT, sequence_number BIGINT, ID STRING, Type STRING, tirePressure FLOAT"

#: The state store that timers need.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


#: Neighbouring positions of a hub partition that are remembered together.
BLOCK = 4096


class FirstDelivery(StatefulProcessor):
    """Passes on the first delivery of every hub position in a block, and forgets a position
    ``span_ms`` of the hub's time later."""

    def __init__(self, span_ms: int) -> None:
        self._span_ms = span_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        # Pairs of 64-bit numbers: a position and the time when it is forgotten.
        self._alarmed = handle.getValueState("alarmed", "positions BINARY")

    def _remembered(self, timerValues) -> dict[int, int]:
        if not self._alarmed.exists():
            return {}
        pairs = np.frombuffer(self._alarmed.get()[0], np.int64).reshape(-1, 2)
        return dict(pairs[pairs[:, 1] > timerValues.getCurrentWatermarkInMs()].tolist())

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        until = self._remembered(timerValues)
        known = len(until)
        for some in rows:
            new = some[~some["position"].isin(list(until))].drop_duplicates("position")
            until.update(zip(new["position"].tolist(), (new["at"].astype("int64") + self._span_ms).tolist()))
            if len(new):
                yield new.drop(columns=["block", "position", "at"])
        now = timerValues.getCurrentWatermarkInMs()
        kept = [pair for pair in until.items() if pair[1] > now]
        if len(until) > known and kept:
            self._alarmed.update((np.array(kept, np.int64).tobytes(),))
            self._handle.registerTimer(max(end for _, end in kept))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        if not self._remembered(timerValues):  # else a later timer is set
            self._alarmed.clear()
        return iter(())

    def close(self) -> None:
        pass


def alarms_once(
    messages: DataFrame,
    *,
    threshold: float = telemetry.PRESSURE_THRESHOLD,
    remembered: timedelta = REMEMBERED,
) -> DataFrame:
    """A stream of alarms with the position of their reading. A position alarms again only when it is
    delivered in a later micro-batch, after ``remembered`` has passed in the hub's own time. The
    session's state store must be RocksDB (see :func:`run_alarms_once`)."""
    timed = telemetry.decode_telemetry(messages.withWatermark("enqueuedTime", "0 seconds"))
    low = telemetry.accepted(timed).filter(telemetry.is_low_pressure(threshold)).select(
        "message_id", "partition", "sequence_number", F.col("id").alias("ID"),
        F.lit(telemetry.LOW_PRESSURE_TYPE).alias("Type"), "tirePressure",
        # A plain number: with the event time itself among the columns, late rows would be dropped.
        F.unix_millis("enqueuedTime").alias("at"),
        F.coalesce("sequence_number", F.lit(-1)).alias("position"),
    ).withColumn("block", F.floor(F.col("position") / BLOCK))
    return low.groupBy("partition", "block").transformWithStateInPandas(
        FirstDelivery(int(remembered.total_seconds() * 1000)), ALARM, "Append", "EventTime"
    )


def run_alarms_once(
    messages: DataFrame,
    output: str,
    checkpoint: str,
    *,
    trigger: Mapping[str, object] = TRIGGER,
    threshold: float = telemetry.PRESSURE_THRESHOLD,
    remembered: timedelta = REMEMBERED,
) -> StreamingQuery:
    """Append the alarms of :func:`alarms_once` to ``output`` as Parquet files. Files and state are
    committed together, so a restart on the checkpoint neither loses nor repeats an alarm.

    Timers need a RocksDB state store; the session's setting is changed to it while the query starts.
    """
    conf = messages.sparkSession.conf
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = conf.get(setting)
    conf.set(setting, STATE_STORE)
    try:
        return (
            alarms_once(messages, threshold=threshold, remembered=remembered)
            .writeStream.outputMode("append").format("parquet")
            .option("path", output).option("checkpointLocation", checkpoint)
            .trigger(**trigger).start()
        )
    finally:
        conf.set(setting, before)
