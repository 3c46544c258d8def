"""Notification envelopes, object records and the handler's outcomes, on made-up posts."""

from __future__ import annotations

import datetime
import json

from pyspark.sql import functions as F

from evenkeel.operators import notifications as N
from evenkeel.plans.notifications import NotificationOutputs, handle_notifications

T0 = datetime.datetime(2026, 5, 4)


def record(bucket, key, size=None, name="ObjectCreated:Put"):
    obj = {"key": key} if size is None else {"key": key, "size": size}
    return {"eventName": name, "s3": {"bucket": {"name": bucket}, "object": obj}}


def envelope(message, type_="Notification", **extra):
    return json.dumps({"Type": type_, "MessageId": "m", "Message": message,
                       "Timestamp": "2026-05-04T00:00:01.814Z", **extra})


def posts(spark, bodies):
    return spark.createDataFrame([(i, T0, b) for i, b in enumerate(bodies)],
                                 "post_id BIGINT, received_at TIMESTAMP, body STRING")


# made up for the test, including a truncated envelope and a non-JSON message
BODIES = [
    envelope(json.dumps({"Records": [record("b1", "a+b.jpg", 10), record("b1", "c.jpg", 5)]})),
    "\n  " + envelope(json.dumps({"Records": [record("b2", "x", None, "ObjectRemoved:Delete")]})) + "\n",
    envelope("confirm", "SubscriptionConfirmation", SubscribeURL="https://example.invalid/c"),
    envelope("plain text", "UnsubscribeConfirmation"),
    envelope(json.dumps({"Records": []})),
    envelope(json.dumps({"Event": "s3:TestEvent"})),
    '{"Type":',
]


def test_decode_and_split(spark):
    env = N.decode_sns(posts(spark, BODIES))
    decoded = {r["post_id"]: r for r in env.collect()}
    assert decoded[6]["error"] == "invalid_envelope" and decoded[6]["Type"] is None
    assert decoded[0]["Timestamp"] == datetime.datetime(2026, 5, 4, 0, 0, 1, 814000)
    subs = N.pending_subscriptions(env).collect()
    assert [(r["post_id"], r["SubscribeURL"]) for r in subs] == [(2, "https://example.invalid/c")]
    events = N.s3_object_events(env).collect()
    got = sorted((r["post_id"], r["record_index"], r["bucket"], r["object_key"], r["size"], r["error"]) for r in events)
    assert got == [
        (0, 0, "b1", "a+b.jpg", 10, None), (0, 1, "b1", "c.jpg", 5, None),
        (1, 0, "b2", "x", None, None),
        (3, None, None, None, None, "invalid_message"),
        (4, None, None, None, None, "no_records"),
        (5, None, None, None, None, "no_records"),
    ]
    first = N.s3_object_events(env, first_only=True).filter(F.col("error").isNull()).count()
    assert first == 2


def test_outcomes_and_totals(spark, tmp_path):
    outputs = NotificationOutputs.under(str(tmp_path / "out"))
    handle_notifications(posts(spark, BODIES), outputs)
    outcomes = {r["post_id"]: (r["outcome"], r["records"], r["error"])
                for r in spark.read.parquet(outputs.outcomes).collect()}
    assert outcomes == {
        0: ("objects", 2, None), 1: ("objects", 1, None), 2: ("subscription", 0, None),
        3: ("rejected", 0, "invalid_message"), 4: ("rejected", 0, "no_records"),
        5: ("rejected", 0, "no_records"), 6: ("rejected", 0, "invalid_envelope"),
    }
    rejects = spark.read.parquet(outputs.rejects).collect()
    assert {r["post_id"]: r["body"] for r in rejects}[6] == '{"Type":'
    assert spark.read.parquet(outputs.records).count() == 3
    totals = N.bucket_object_totals(N.s3_object_events(N.decode_sns(posts(spark, BODIES + BODIES[:1]))))
    got = {(r["bucket"], r["eventName"]): (r["records"], r["total_size"], r["keys"]) for r in totals.collect()}
    assert got == {("b1", "ObjectCreated:Put"): (4, 30, 2), ("b2", "ObjectRemoved:Delete"): (1, 0, 1)}


def test_redeliveries_name_the_repeated_body(spark):
    bodies = [envelope("{}"), "no json", envelope("{}"), None, "no json", envelope("{ }"), None]
    got = {r["first_post_id"]: (r["MessageId"], r["deliveries"], r["last_post_id"])
           for r in N.notification_redeliveries(posts(spark, bodies)).collect()}
    assert got == {0: ("m", 2, 2), 1: (None, 2, 4), 3: (None, 2, 6)}
