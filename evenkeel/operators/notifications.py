"""Object-store notifications posted to an HTTP hook inside notification envelopes.

An envelope is a JSON object with ``Type``, ``MessageId``, ``TopicArn``, ``Subject``,
``Message`` (JSON text inside a string), ``Timestamp`` and, for subscription handshakes,
``SubscribeURL``. A ``Notification``'s ``Message`` is an object-store event with a ``Records``
array. Everything here is per post and per record, with no shuffle: a post is decoded, its
message parsed and its records exploded within the task that read it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.functions import json as J
from evenkeel.operators.joins import materialize

SUBSCRIPTION = "SubscriptionConfirmation"

ENVELOPE_FIELDS = ("Type", "MessageId", "TopicArn", "Subject", "Message", "SubscribeURL")

RECORD_FIELDS = (
    ("eventName", "$.eventName", "string"),
    ("bucket", "$.s3.bucket.name", "string"),
    ("object_key", "$.s3.object.key", "string"),
    ("size", "$.s3.object.size", "bigint"),
)


def decode_sns(
    posts: DataFrame, *, keep_body: bool = False, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Decode each post's envelope; ``error`` is ``invalid_envelope`` when the body is not a JSON
    object, and every envelope field is then NULL. ``Message`` stays JSON text. ``keep_body``
    and ``keep`` carry the body and other post columns along."""
    parsed = J.with_variant(posts, F.col("body"))
    v = F.col("_v")
    ok = J.is_object(v, F.col("body"))
    fields = [F.when(ok, J.text_member(v, f"$.{f}")).alias(f) for f in ENVELOPE_FIELDS]
    timestamp = F.when(ok, J.text_member(v, "$.Timestamp").try_cast("timestamp")).alias(
        "Timestamp"
    )
    return J.evaluate_once(
        parsed,
        ["post_id", *(["body"] if keep_body else []), *keep],
        [*fields[:5], timestamp, fields[5], F.when(~ok, F.lit("invalid_envelope")).alias("error")],
    )


def pending_subscriptions(envelopes: DataFrame) -> DataFrame:
    """Subscription handshakes, with the URL that would confirm them (recorded, never fetched)."""
    return envelopes.filter(F.col("error").isNull() & (F.col("Type") == SUBSCRIPTION)).select(
        "post_id", "TopicArn", "Message", "SubscribeURL"
    )


def _is_subscription() -> Column:
    return F.coalesce(F.col("Type") == SUBSCRIPTION, F.lit(False))


def with_records(envelopes: DataFrame) -> DataFrame:
    """Parse ``Message`` of every valid non-handshake envelope.

    Adds ``_records`` (the ``Records`` array as variants) and ``message_error``:
    ``invalid_message`` when ``Message`` is not a JSON object, ``no_records`` when it has no
    (or an empty) ``Records`` array; both NULL for handshakes and invalid envelopes.
    """
    parsed = J.with_variant(envelopes, F.col("Message"), "_m")
    m = F.col("_m")
    candidate = F.col("error").isNull() & ~_is_subscription()
    obj = J.is_object(m, F.col("Message"))
    records = F.try_variant_get(m, "$.Records", "array<variant>")
    kept = [c for c in envelopes.columns]
    found = F.when(candidate & obj, records)
    return J.evaluate_once(parsed, kept, [
        found.alias("_records"),
        F.when(candidate & ~obj, F.lit("invalid_message"))
        .when(candidate & (F.coalesce(F.size(found), F.lit(0)) <= 0), F.lit("no_records"))
        .alias("message_error"),
    ])


#: A record field: its name, its path in the record, its type.
Field = tuple[str, str, str]


def _record_struct(r: Column, i: Column, fields: tuple[Field, ...]) -> Column:
    return F.struct(
        i.cast("int").alias("record_index"),
        *[F.try_variant_get(r, path, t).alias(name) for name, path, t in fields],
        F.lit(None).cast("string").alias("error"),
    )


def _failure_struct(error: Column, fields: tuple[Field, ...]) -> Column:
    return F.struct(
        F.lit(None).cast("int").alias("record_index"),
        *[F.lit(None).cast(t).alias(name) for name, _, t in fields],
        error.alias("error"),
    )


def s3_object_events(
    envelopes: DataFrame, first_only: bool = False, fields: tuple[Field, ...] = RECORD_FIELDS
) -> DataFrame:
    """One row per object record of every non-handshake notification, with these ``fields``.

    A post whose message is not a JSON object, or has no records, gives one row with the error
    and NULL record fields. ``first_only`` keeps only the first record of each post.
    """
    parsed = with_records(envelopes).filter(
        F.col("error").isNull() & ~_is_subscription()
    )
    records = F.col("_records")
    if first_only:
        records = F.slice(records, 1, 1)
    rows = F.when(
        F.col("message_error").isNull(),
        F.transform(records, lambda r, i: _record_struct(r, i, fields)),
    ).otherwise(F.array(_failure_struct(F.col("message_error"), fields)))
    return parsed.select("post_id", F.inline(rows))


def s3_first_record(events: DataFrame) -> DataFrame:
    """Bucket, key and size of the first record of each notification that has one."""
    return events.filter(F.col("error").isNull() & (F.col("record_index") == 0)).select(
        "post_id", "bucket", "object_key", "size"
    )


def notification_outcomes(envelopes_with_body: DataFrame) -> DataFrame:
    """Per post: ``outcome`` (``subscription``, ``rejected`` or ``objects``), the number of
    records extracted, the reject reason and the original body."""
    parsed = with_records(envelopes_with_body)
    reason = F.coalesce(F.col("error"), F.col("message_error"))
    outcome = (
        F.when(F.col("error").isNull() & _is_subscription(), F.lit("subscription"))
        .when(reason.isNotNull(), F.lit("rejected"))
        .otherwise(F.lit("objects"))
    )
    records = F.when(outcome == "objects", F.size("_records")).otherwise(F.lit(0)).cast("int")
    return parsed.select(
        "post_id",
        outcome.alias("outcome"),
        records.alias("records"),
        reason.alias("error"),
        "body",
    )


def s3_notification_rejects(outcomes: DataFrame) -> DataFrame:
    """Posts the handler cannot process, with the reason and the body for replay."""
    return outcomes.filter(F.col("outcome") == "rejected").select("post_id", "error", "body")


def bucket_object_totals(events: DataFrame) -> DataFrame:
    """Records, bytes and distinct keys per bucket and event name.

    The distinct count is planned as an aggregation on (bucket, eventName, key) first, so a
    bucket holding a large share of the records is spread over its keys.
    """
    return (
        events.filter(F.col("error").isNull())
        .groupBy("bucket", "eventName")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("total_size"),
            F.countDistinct("object_key").alias("keys"),
        )
    )


#: Record fields that tell what a bucket holds: the sequencer orders the events of one object.
STATE_FIELDS = (*RECORD_FIELDS, ("sequencer", "$.s3.object.sequencer", "string"))

CREATED, REMOVED = "ObjectCreated:", "ObjectRemoved:"


def object_changes(events: DataFrame) -> DataFrame:
    """Creations and removals among ``events`` (with ``STATE_FIELDS``) as states of their objects:
    ``bucket``, ``object_key``, ``place`` (what orders them) and ``state``.

    Sequencers are hexadecimal texts compared from the left, the shorter one padded with zeros:
    without its last zeros and in one case, such a text sorts as it should. An event without one
    comes first; equal ones are ordered by post and record.
    """
    order = F.regexp_replace(F.lower("sequencer"), "0+$", "")
    change = F.col("eventName").startswith(CREATED) | F.col("eventName").startswith(REMOVED)
    return events.where(
        F.col("error").isNull() & F.col("bucket").isNotNull() & F.col("object_key").isNotNull() & change
    ).select(
        "bucket", "object_key",
        F.struct(order.alias("sequencer"), "post_id", "record_index").alias("place"),
        F.struct("size", "eventName").alias("state"),
    )


def last_changes(changes: DataFrame) -> DataFrame:
    """The last change of every object, with the columns of ``changes``.

    The result does not depend on the order of the rows or on repeats, and can be united with later
    changes and reduced again, so a stored table is kept up to date without reading old posts.
    Removals stay in it, so that an older creation that arrives late changes nothing. Tasks reduce
    their rows before the shuffle; an object with very many events costs one row per task.
    """
    return changes.groupBy("bucket", "object_key").agg(
        F.max("place").alias("place"), F.max_by("state", "place").alias("state")
    )


def current_objects(last: DataFrame) -> DataFrame:
    """The objects that buckets hold after their :func:`last_changes`, with the post that said so."""
    return last.where(F.col("state.eventName").startswith(CREATED)).select(
        "bucket", "object_key", "state.size", "state.eventName", "place.post_id"
    )


def notification_redeliveries(posts: DataFrame) -> DataFrame:
    """Posts delivered again with an identical body: one row per repeated body with its
    envelope's ``MessageId`` (NULL for a body that is not an envelope), the number of
    deliveries and the first and last post ids and arrival times.

    Bodies are told apart by their digest; only one of every repeated body is moved and parsed.
    """
    marked = posts.withColumn("digest", F.coalesce(F.sha2("body", 256), F.lit("")))
    repeated = materialize(
        marked.groupBy("digest")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("post_id").alias("first_post_id"),
            F.max("post_id").alias("last_post_id"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .filter(F.col("deliveries") > 1)
    )
    bodies = marked.join(repeated.select("digest"), "digest", "left_semi").dropDuplicates(["digest"])
    envelopes = decode_sns(bodies, keep=("digest",)).select("digest", "MessageId")
    return repeated.join(envelopes, "digest").select(
        "MessageId", *[c for c in repeated.columns if c != "digest"]
    )
