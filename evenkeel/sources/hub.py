"""Message hubs as streams.

A hub is a partitioned, ordered message log (``message_id, partition, sequence_number,
enqueuedTime, body``). In production it is read with a broker connector (``kafka`` with
``maxOffsetsPerTrigger``, or an Event Hubs connector with its per-partition rate). A stored hub
table is replayed through a *capture folder*: files that each hold at most ``per_partition``
messages of every hub partition, read one file per micro-batch, so no micro-batch takes more than
``per_partition`` messages from one partition.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.functions.json import body_text
from evenkeel.operators.arrivals import arrival_positions
from evenkeel.schemas import HUB_MESSAGE

#: Messages per hub partition per micro-batch (the source's ingest cap).
PER_PARTITION_CAP = 400

HUB_COLUMNS = ("message_id", "partition", "sequence_number", "enqueuedTime", "body")


def capture_slices(messages: DataFrame, per_partition: int = PER_PARTITION_CAP) -> DataFrame:
    """Add ``slice``: messages ``[k * cap, (k + 1) * cap)`` of each partition, in arrival order,
    form slice ``k``."""
    return arrival_positions(messages).withColumn(
        "slice", F.floor(F.col("position") / F.lit(per_partition))
    ).drop("position")


def write_hub_capture(
    messages: DataFrame,
    folder: str,
    *,
    per_partition: int | None = PER_PARTITION_CAP,
    slices: tuple[int, int | None] | None = None,
    mode: str = "append",
) -> None:
    """Write a hub table as a capture folder, one Parquet file per slice.

    ``slices=(first, stop)`` writes only slices ``first <= k < stop`` (``stop`` None for all
    remaining), so a table can land in several steps. ``per_partition=None`` sets no cap: every
    task writes its own rows, to be read as one micro-batch (``files_per_trigger=None``).
    """
    if per_partition is None:
        messages.select(*HUB_COLUMNS).write.mode(mode).parquet(folder)
        return
    sliced = capture_slices(messages.select(*HUB_COLUMNS), per_partition)
    if slices is not None:
        first, stop = slices
        cond = F.col("slice") >= first
        if stop is not None:
            cond = cond & (F.col("slice") < stop)
        sliced = sliced.filter(cond)
    write_slices(sliced, folder, mode=mode)


def write_slices(sliced: DataFrame, folder: str, *, mode: str = "append") -> None:
    """Write messages that have their ``slice``, one file per slice."""
    sliced.repartition("slice").write.mode(mode).partitionBy("slice").parquet(folder)


def read_hub_capture_stream(
    spark: SparkSession, folder: str, *, files_per_trigger: int | None = 1
) -> DataFrame:
    """Stream a capture folder with the hub schema; by default one slice per micro-batch."""
    reader = spark.readStream.schema(HUB_MESSAGE)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder).select(*HUB_COLUMNS)


#: What connectors call a record's partition, position, arrival time and content.
CONNECTOR_COLUMNS = {
    "kafka": ("partition", "offset", "timestamp", "value"),
    "eventhubs": ("partition", "sequenceNumber", "enqueuedTime", "body"),
}


#: Record headers that carry a message's own id and time from one hub to the next.
ID_HEADER, TIME_HEADER = "message_id", "enqueued_time"

#: Records as a ``kafka`` source delivers them with headers; a stored hub has the same columns.
RECORDS = (
    "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, key BINARY, value BINARY, "
    "headers ARRAY<STRUCT<key: STRING, value: BINARY>>"
)


def record_header(name: str) -> Column:
    """Text of a record's last header with this name, NULL without one."""
    named = F.filter("headers", lambda header: header["key"] == name)
    return F.try_element_at(named, F.lit(-1))["value"].cast("string")


def hub_messages(
    records: DataFrame, format: str = "kafka", *, with_hub: bool = False
) -> DataFrame:
    """Records of a connector as hub messages; ``with_hub`` puts their topic first, as ``hub``.

    A message that came with headers for its id or time keeps these. Otherwise the time is that of
    its arrival, and ``message_id`` is made of the partition and the position in it, so a record
    keeps its id when it is read again.
    """
    partition, position, arrived, body = map(F.col, CONNECTOR_COLUMNS[format])
    partition, position = partition.cast("int"), position.cast("bigint")
    message_id = F.shiftleft(partition.cast("bigint"), 48).bitwiseOR(position)
    arrived = arrived.cast("timestamp")
    if "headers" in records.columns:
        message_id = F.coalesce(record_header(ID_HEADER).try_cast("bigint"), message_id)
        sent = record_header(TIME_HEADER).try_cast("bigint")
        arrived = F.coalesce(F.timestamp_micros(sent), arrived)
    return records.select(
        *([F.col("topic").alias("hub")] if with_hub else []),
        message_id.alias("message_id"),
        partition.alias("partition"),
        position.alias("sequence_number"),
        arrived.alias("enqueuedTime"),
        body.cast("binary").alias("body"),
    )


#: Options without which a connector leaves record headers out.
_WITH_HEADERS = {"kafka": {"includeHeaders": "true"}}


def read_message_stream(
    spark: SparkSession, format: str, options: Mapping[str, str]
) -> DataFrame:
    """Stream a hub through a connector (``kafka`` or ``eventhubs``) with its options, including
    its rate cap."""
    options = {**_WITH_HEADERS.get(format, {}), **options}
    return hub_messages(spark.readStream.format(format).options(**options).load(), format)


def read_messages(spark: SparkSession, format: str, options: Mapping[str, str]) -> DataFrame:
    """What a hub holds now, read once through a connector."""
    options = {**_WITH_HEADERS.get(format, {}), **options}
    return hub_messages(spark.read.format(format).options(**options).load(), format)


def read_stored_hub(spark: SparkSession, path: str) -> DataFrame:
    """Messages of a hub that :func:`~evenkeel.sinks.messages.publish_records` wrote to a folder."""
    return hub_messages(spark.read.schema(RECORDS).parquet(path))


def landed_messages(messages: DataFrame) -> DataFrame:
    """Hub messages with the body as text (invalid UTF-8 replaced by U+FFFD)."""
    return messages.select(
        "message_id", "partition", "sequence_number", "enqueuedTime",
        body_text(F.col("body")).alias("body_text"),
    )
