"""Writers for message outputs and result tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.sources.hub import ID_HEADER, TIME_HEADER


def publish_json(
    messages: DataFrame,
    path: str | None = None,
    *,
    format: str = "text",
    options: Mapping[str, str] | None = None,
    mode: str = "overwrite",
) -> None:
    """Write the ``value`` column, one JSON message each, with no message key.

    ``format="text"`` writes newline-separated messages under ``path`` (each value is one line,
    as JSON escapes newlines); ``format="kafka"`` (with ``kafka.bootstrap.servers`` and
    ``topic`` in ``options``) publishes them to a topic, where a replay may repeat messages.
    """
    writer = messages.select("value").write.format(format).options(**(options or {}))
    if format == "kafka":
        writer.save()
    else:
        writer.mode(mode).save(path)


def publish_records(
    messages: DataFrame, hub: str, *, broker: Mapping[str, str] | None = None
) -> None:
    """Publish JSON messages (``value``) for another job to read as hub messages.

    Every record has headers with the ``message_id`` and ``enqueuedTime`` of the reading it comes
    from, so both survive the hub. With ``broker``, the options of a Kafka connection, ``hub`` is a
    topic; otherwise it is a new folder, whose records also keep the reading's ``partition`` and
    ``sequence_number``.
    """
    def header(name: str, value: Column) -> Column:
        return F.struct(F.lit(name).alias("key"), value.cast("string").cast("binary").alias("value"))

    headers = F.array(
        header(ID_HEADER, F.col("message_id")), header(TIME_HEADER, F.unix_micros("enqueuedTime"))
    ).alias("headers")
    value = F.col("value").cast("binary").alias("value")
    if broker is not None:
        options = {**broker, "topic": hub, "includeHeaders": "true"}
        messages.select(value, headers).write.format("kafka").options(**options).save()
        return
    messages.select(
        F.lit(hub.rstrip("/").rpartition("/")[2]).alias("topic"), "partition",
        F.col("sequence_number").alias("offset"), F.col("enqueuedTime").alias("timestamp"),
        F.lit(None).cast("binary").alias("key"), value, headers,
    ).write.parquet(hub)


def write_table(df: DataFrame, path: str, *, mode: str = "overwrite") -> None:
    """Write a result table as Parquet."""
    df.write.mode(mode).parquet(path)


def write_json_stream(
    df: DataFrame,
    path: str,
    checkpoint: str,
    *,
    files: int = 8,
    trigger: Mapping[str, object] | None = None,
):
    """Append a stream's rows as JSON files under ``path``, at most ``files`` per micro-batch.

    The file sink commits each micro-batch's files in its log, so replays and restarts on the
    checkpoint never repeat rows. Returns the started query.
    """
    writer = (
        df.repartition(files)
        .writeStream.outputMode("append")
        .format("json")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
