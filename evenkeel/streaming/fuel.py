"""The fuel analytics job as a stream: windowed means per weather, compared once windows close.

Readings are timed by hub arrival with a watermark (default 1 minute). The windowed mean is a
stateful aggregation that emits a (window, weather) row once the watermark passes the window's
end; a stream-stream join on (window, weather) holds each window's readings until that row
arrives, then compares them. State is evicted as the watermark moves, late rows behind it are
dropped, and a restart on the checkpoint resumes without repeating a window.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from evenkeel.operators import fuel
from evenkeel.operators.fuel import READING_OUT
from evenkeel.sinks.messages import write_json_stream

#: Lateness bound on arrival time.
WATERMARK_DELAY = "1 minute"

#: Micro-batch interval of the production job.
TRIGGER = {"processingTime": "10 seconds"}

#: Files written per micro-batch, at most.
OUTPUT_FILES = 8


def with_event_time(readings: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Bound lateness on ``enqueuedTime``: rows behind the watermark may be dropped by the
    stateful steps that follow (reported as ``numRowsDroppedByWatermark``)."""
    return readings.withWatermark("enqueuedTime", delay)


def stream_fuel_stats(readings: DataFrame, window: str = fuel.WINDOW) -> DataFrame:
    """Windowed mean and sample deviation per weather condition, one row per closed window."""
    return (
        readings.groupBy(F.window("enqueuedTime", window).alias("w"), "weatherCondition")
        .agg(
            F.avg("fuelEfficiencyPercentage").alias("fuel_avg"),
            F.stddev_samp("fuelEfficiencyPercentage").alias("fuel_stddev"),
        )
    )


#: Salts of the stream-stream join: the readings of one (window, weather) group - all readings
#: of the current window under the dominant condition - are spread over this many state tasks.
JOIN_SALTS = 8


def stream_fuel_comparison(
    readings: DataFrame, window: str = fuel.WINDOW, direction: str = "above",
    salts: int = JOIN_SALTS,
) -> DataFrame:
    """Readings strictly above (or below) the mean of their window and weather, emitted once
    the window closes. ``readings`` must carry a watermark on ``enqueuedTime``.

    The join key is (window, weather, salt): each reading gets a salt from its message id, and
    each group mean is replicated once per salt, so one hot group is held by ``salts`` tasks.
    """
    if direction not in ("above", "below"):
        raise ValueError("direction must be 'above' or 'below'")
    means = (
        stream_fuel_stats(readings, window)
        .filter(F.col("weatherCondition").isNotNull() & F.col("fuel_avg").isNotNull())
        .select(
            "w", F.col("weatherCondition").alias("_g_weather"), "fuel_avg",
            F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("_g_salt"),
        )
    )
    # A stream may carry one event-time column: the reading side keys on its window, and keeps
    # its arrival time as a plain copy.
    others = [c for c in readings.columns if c != "enqueuedTime"]
    facts = readings.filter(
        F.col("weatherCondition").isNotNull() & F.col("fuelEfficiencyPercentage").isNotNull()
    ).select(
        *others,
        F.timestamp_micros(F.unix_micros("enqueuedTime")).alias("_arrived"),
        F.window("enqueuedTime", window).alias("w"),
        F.pmod(F.xxhash64("message_id"), F.lit(salts)).cast("int").alias("_salt"),
    )
    joined = facts.join(
        means,
        (facts["w"] == means["w"])
        & (facts["weatherCondition"] == means["_g_weather"])
        & (facts["_salt"] == means["_g_salt"]),
    )
    e = F.col("fuelEfficiencyPercentage").cast("double")
    kept = joined.filter(e > F.col("fuel_avg") if direction == "above" else e < F.col("fuel_avg"))
    return kept.withColumn("window_start", facts["w"].start).withColumnRenamed(
        "_arrived", "enqueuedTime"
    )


def above_mean_rows(compared: DataFrame) -> DataFrame:
    return compared.select(*READING_OUT)


def below_mean_alarm_rows(compared: DataFrame) -> DataFrame:
    return compared.select(
        "message_id",
        F.col("id").cast("string").alias("ID"),
        F.lit(fuel.LOW_FUEL_TYPE).alias("Type"),
        "fuelEfficiencyPercentage",
        "fuel_avg",
        "window_start",
        "weatherCondition",
    )


def run_fleet_fuel_stream(
    messages: DataFrame,
    output: str,
    checkpoint: str,
    *,
    trigger: Mapping[str, object] = TRIGGER,
    delay: str = WATERMARK_DELAY,
    window: str = fuel.WINDOW,
) -> StreamingQuery:
    """Run the analytics job on a stream of enriched hub messages.

    Readings above their window's mean are appended as JSON files under ``output`` (at most
    ``OUTPUT_FILES`` per micro-batch). The checkpoint is kept: a restart on it resumes where the
    job stopped, and the file sink's log makes each micro-batch's files appear exactly once.
    """
    readings = with_event_time(fuel.parse_enriched(messages), delay)
    rows = above_mean_rows(stream_fuel_comparison(readings, window, "above"))
    return write_json_stream(rows, output, checkpoint, files=OUTPUT_FILES, trigger=trigger)


def run_stream_fuel_stats(
    messages: DataFrame,
    output: str,
    checkpoint: str,
    *,
    trigger: Mapping[str, object] = TRIGGER,
    delay: str = WATERMARK_DELAY,
    window: str = fuel.WINDOW,
) -> StreamingQuery:
    """Append each closed window's fuel mean and deviation per weather condition as Parquet."""
    readings = with_event_time(fuel.parse_enriched(messages), delay)
    rows = stream_fuel_stats(readings, window).select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "weatherCondition",
        "fuel_avg",
        "fuel_stddev",
    )
    return (
        rows.writeStream.outputMode("append")
        .format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def run_stream_fuel_below_mean_alarms(
    messages: DataFrame,
    output: str,
    checkpoint: str,
    *,
    trigger: Mapping[str, object] = TRIGGER,
    delay: str = WATERMARK_DELAY,
    window: str = fuel.WINDOW,
) -> StreamingQuery:
    """Raise low fuel efficiency alarms as windows close.

    Each micro-batch writes the alarm rows to ``output/alarms/batch_id=N`` and the alarm
    messages (``{"ID","Type"}`` JSON) to ``output/messages/batch_id=N``; a replayed micro-batch
    overwrites its own folders.
    """
    from evenkeel.operators.telemetry import alarm_messages
    from evenkeel.sinks.messages import publish_json, write_table
    from evenkeel.streaming.batches import batch_folder

    readings = with_event_time(fuel.parse_enriched(messages), delay)
    alarms = below_mean_alarm_rows(stream_fuel_comparison(readings, window, "below"))

    def each(batch: DataFrame, batch_id: int) -> None:
        target = batch_folder(f"{output}/alarms", batch_id)
        write_table(batch, target)
        written = batch.sparkSession.read.parquet(target)
        publish_json(alarm_messages(written), batch_folder(f"{output}/messages", batch_id))

    return (
        alarms.writeStream.outputMode("append")
        .foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
