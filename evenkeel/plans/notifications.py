"""Notification jobs over a folder holding ``sns_posts``: each takes ``(spark, tables)``."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.operators import notifications as N
from evenkeel.operators.joins import materialize
from evenkeel.plans.workspace import run_folder
from evenkeel.sinks.messages import write_table
from evenkeel.sources.tables import read_table


def _envelopes(spark: SparkSession, tables: str, keep_body: bool = False) -> DataFrame:
    return N.decode_sns(read_table(spark, tables, "sns_posts"), keep_body=keep_body)


def decode_sns(spark: SparkSession, tables: str) -> DataFrame:
    """Envelope fields of every posted notification, or ``invalid_envelope``."""
    return _envelopes(spark, tables)


def pending_subscriptions(spark: SparkSession, tables: str) -> DataFrame:
    """Subscription handshakes with their confirmation URL (never requested)."""
    return N.pending_subscriptions(_envelopes(spark, tables))


def s3_object_events(spark: SparkSession, tables: str) -> DataFrame:
    """One row per object record; failed posts kept as rows with a reason."""
    return N.s3_object_events(_envelopes(spark, tables))


def s3_first_record(spark: SparkSession, tables: str) -> DataFrame:
    """Bucket, key and size of each notification's first record."""
    return N.s3_first_record(s3_object_events(spark, tables))


def s3_notification_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Posts the handler cannot process, with reason and body."""
    return N.s3_notification_rejects(N.notification_outcomes(_envelopes(spark, tables, True)))


def bucket_object_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Records, bytes and distinct keys per bucket and event name."""
    return N.bucket_object_totals(s3_object_events(spark, tables))


def current_bucket_objects(
    spark: SparkSession, tables: str, *, known: DataFrame | None = None, path: str | None = None
) -> DataFrame:
    """The objects each bucket holds now, whatever the order and number of deliveries.

    The last change of every object is written to ``path`` when given; as ``known``, it spares a
    later run the posts it was made from.
    """
    events = N.s3_object_events(_envelopes(spark, tables), fields=N.STATE_FIELDS)
    changes = N.object_changes(events)
    last = N.last_changes(changes if known is None else changes.unionByName(known))
    if path is not None:
        write_table(last, path, mode="errorifexists")
        last = spark.read.parquet(path)
    return N.current_objects(last)


def notification_redeliveries(spark: SparkSession, tables: str) -> DataFrame:
    """Posts delivered again with an identical body."""
    return N.notification_redeliveries(read_table(spark, tables, "sns_posts"))


@dataclass(frozen=True)
class NotificationOutputs:
    """Folders the notification handler writes."""

    outcomes: str
    subscriptions: str
    records: str
    rejects: str

    @classmethod
    def under(cls, folder: str) -> NotificationOutputs:
        names = ("outcomes", "subscriptions", "records", "rejects")
        return cls(*(os.path.join(folder, n) for n in names))


def handle_notifications(
    posts: DataFrame, outputs: NotificationOutputs, mode: str = "overwrite"
) -> None:
    """Decode posts once and write the per-post outcomes and the three side tables.

    Handshake URLs are recorded, never requested. The decoded posts are written first and read
    back for the four outputs, so a lost executor costs no decoding.
    """
    envelopes = materialize(N.decode_sns(posts, keep_body=True))
    outcomes = N.notification_outcomes(envelopes)
    write_table(outcomes.drop("body"), outputs.outcomes, mode=mode)
    write_table(N.pending_subscriptions(envelopes), outputs.subscriptions, mode=mode)
    records = N.s3_object_events(envelopes).filter(F.col("error").isNull())
    write_table(records, outputs.records, mode=mode)
    write_table(N.s3_notification_rejects(outcomes), outputs.rejects, mode=mode)


def notification_handler(spark: SparkSession, tables: str) -> DataFrame:
    outputs = NotificationOutputs.under(run_folder(spark, "notification_handler"))
    handle_notifications(read_table(spark, tables, "sns_posts"), outputs)
    return spark.read.parquet(outputs.outcomes)
