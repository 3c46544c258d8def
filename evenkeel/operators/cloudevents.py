"""Storage CloudEvents: one shape for both deliveries, and the URL of each created object.

A CloudEvent arrives in structured mode (type in ``ce_type``, payload in the body) or as an
envelope ``{"eventType", "data", ...}`` in the body. Both become ``event_type`` plus the payload
fields the classifier needs. All of it is per row, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.functions import json as J
from evenkeel.functions.text import strip_whitespace
from evenkeel.operators.joins import materialize

S3_CREATED = "aws.s3.object.created"
BLOB_CREATED = "Microsoft.Storage.BlobCreated"

#: URL prefix of bucket objects, and the location scheme the object table uses for them.
S3_URL_PREFIX = "https://s3.amazonaws.com/"
S3_LOCATION_PREFIX = "s3://"


def normalize_cloudevents(events: DataFrame) -> DataFrame:
    """``event_type``, ``bucket``, ``object_key`` and ``url`` of each event.

    ``error`` is ``malformed`` when the body does not parse, or when an envelope lacks
    ``eventType`` or ``data``; the other fields are then NULL. Payload text is kept exactly.
    """
    structured = F.col("ce_type").isNotNull()
    text = F.when(structured, F.col("body")).otherwise(strip_whitespace(F.col("body")))
    parsed = J.with_variant(events.withColumn("_text", text), F.col("_text"))
    v = F.col("_v")
    envelope_ok = (
        J.is_object(v, F.col("_text"))
        & F.coalesce(J.member_type(v, "$.eventType") != "VOID", F.lit(False))
        & F.coalesce(J.member_type(v, "$.data") != "VOID", F.lit(False))
    )
    ok = F.when(structured, J.is_single(v, F.col("_text"))).otherwise(envelope_ok)
    payload = F.when(structured, v).otherwise(F.variant_get(v, "$.data", "variant"))
    event_type = F.when(structured, F.col("ce_type")).otherwise(
        J.text_member(v, "$.eventType")
    )
    p = F.when(ok, payload)
    return J.evaluate_once(parsed, ["message_id"], [
        F.when(ok, event_type).alias("event_type"),
        J.text_member(p, "$.bucket.name").alias("bucket"),
        J.text_member(p, "$.object.key").alias("object_key"),
        J.text_member(p, "$.url").alias("url"),
        F.when(~ok, F.lit("malformed")).alias("error"),
    ])


def is_supported_type():
    return F.col("event_type").isin(S3_CREATED, BLOB_CREATED)


def with_object_urls(normalized: DataFrame) -> DataFrame:
    """Add the object URL of every creation event (``https://s3.amazonaws.com/<bucket>/<key>``
    or the blob URL), stripped of surrounding white space, and ``url_error`` when a field the
    type needs is missing."""
    s3_url = F.concat(F.lit(S3_URL_PREFIX), F.col("bucket"), F.lit("/"), F.col("object_key"))
    raw = F.when(F.col("event_type") == S3_CREATED, s3_url).when(
        F.col("event_type") == BLOB_CREATED, F.col("url")
    )
    url = strip_whitespace(raw)
    return normalized.withColumn("url", F.when(is_supported_type(), url)).withColumn(
        "url_error",
        F.when(is_supported_type() & F.col("url").isNull(), F.lit("malformed")),
    )


def resolve_object_urls(normalized: DataFrame) -> DataFrame:
    """URL of each well-formed creation event; other event types are left out."""
    return (
        with_object_urls(normalized.filter(F.col("error").isNull()))
        .filter(is_supported_type())
        .select("message_id", "event_type", "url", F.col("url_error").alias("error"))
    )


def object_location():
    """Location in the object table named by ``url``: ``s3://<bucket>/<key>`` for bucket URLs,
    the URL itself otherwise."""
    url = F.col("url")
    return F.when(
        url.startswith(S3_URL_PREFIX),
        F.concat(F.lit(S3_LOCATION_PREFIX), F.substring(url, len(S3_URL_PREFIX) + 1, 1 << 30)),
    ).otherwise(url)


def cloud_event_resends(events: DataFrame) -> DataFrame:
    """Storage events delivered more than once with the same type and body: one row per
    repeated delivery content with its event type, the number of deliveries and the first and
    last message ids.

    Bodies are told apart by their digest; only the first of every repeated one is parsed.
    """
    repeated = materialize(
        events.groupBy("ce_type", F.sha2("body", 256).alias("digest"))
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("message_id").alias("first_message_id"),
            F.max("message_id").alias("last_message_id"),
        )
        .filter(F.col("deliveries") > 1)
    )
    firsts = repeated.select(F.col("first_message_id").alias("message_id"))
    types = normalize_cloudevents(events.join(firsts, "message_id", "left_semi")).select(
        F.col("message_id").alias("first_message_id"), "event_type"
    )
    return repeated.join(types, "first_message_id").select(
        "first_message_id", "last_message_id", "event_type", "deliveries"
    )
