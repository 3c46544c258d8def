"""Folders where posted bodies and events land as files, read as streams with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_landed_stream(
    spark: SparkSession,
    folder: str,
    schema: str,
    *,
    format: str = "parquet",
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the files landing in ``folder``; the schema is declared, never inferred."""
    reader = spark.readStream.schema(schema).format(format)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(folder)


def land_files(df: DataFrame, folder: str, *, format: str = "parquet") -> None:
    """Append the rows of ``df`` to a landing folder as new files."""
    df.write.mode("append").format(format).save(folder)


def read_notifications(
    spark: SparkSession, folder: str, *, streaming: bool = False, format: str = "parquet"
) -> DataFrame:
    """Posted notification bodies (``post_id, received_at, body``), as a table or a stream."""
    from evenkeel.schemas import SNS_POSTS

    if streaming:
        return read_landed_stream(spark, folder, SNS_POSTS, format=format)
    return spark.read.schema(SNS_POSTS).format(format).load(folder)


def read_cloud_events(
    spark: SparkSession, folder: str, *, streaming: bool = False, format: str = "parquet"
) -> DataFrame:
    """Storage CloudEvents (``message_id, ce_type, received_at, body``), as a table or a stream."""
    from evenkeel.schemas import CLOUD_EVENTS

    if streaming:
        return read_landed_stream(spark, folder, CLOUD_EVENTS, format=format)
    return spark.read.schema(CLOUD_EVENTS).format(format).load(folder)
