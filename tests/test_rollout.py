"""Hub records, bucket states, model comparisons and fetches, over rows made up for the tests."""

from __future__ import annotations

import itertools
import json
from datetime import datetime

import pytest

from evenkeel.operators import cloudevents, fuel, notifications, rollout, telemetry
from evenkeel.operators.fetch import fetch_in_frames
from evenkeel.schemas import CLOUD_EVENTS, HUB_MESSAGE, SNS_POSTS
from evenkeel.sources.hub import RECORDS, hub_messages

NOW = datetime(2026, 5, 4, 1, 2, 3, 456000)


def test_records_keep_the_ids_in_their_headers(spark):
    rows = [("h", 1, 5, NOW, None, b"\xff", [("other", b"1"), ("message_id", b"42")]),
            ("h", 1, 6, NOW, None, b"", [("message_id", b"x")]), ("h", 0, 7, NOW, None, b"", None)]
    got = hub_messages(spark.createDataFrame(rows, RECORDS), with_hub=True).collect()
    assert tuple(got[0]) == ("h", 42, 1, 5, NOW, b"\xff")
    assert [r["message_id"] for r in got[1:]] == [(1 << 48) + 6, 7]


def post(post_id, *records):
    """A made-up notification of (name, key, sequencer) records."""
    listed = [{"eventName": name, "s3": {"bucket": {"name": "b"}, "object": {
        "key": key, "size": post_id, **({} if seq is None else {"sequencer": seq})}}} for name, key, seq in records]
    return post_id, NOW, json.dumps({"Type": "Notification", "Message": json.dumps({"Records": listed})})


def test_buckets_end_in_one_state_however_posts_arrive(spark):
    made, gone = "ObjectCreated:Put", "ObjectRemoved:Delete"
    posts = [post(1, (made, "a", "1A")), post(2, (gone, "a", "1a5")), post(3, (made, "a", "1A4FF")),
             post(4, (made, "b", "0B"), (made, "b", "0b00")), post(5, (gone, "c", None)),
             post(6, (made, "c", None)), post(7, (gone, "d", "9")), post(8, (made, "d", None)),
             post(9, ("ObjectRestore:Post", "e", "1"))]

    def changes(some):
        df = spark.createDataFrame(some, SNS_POSTS)
        return notifications.object_changes(notifications.s3_object_events(
            notifications.decode_sns(df), fields=notifications.STATE_FIELDS))

    def state(last):
        return {(r["object_key"], r["size"], r["eventName"], r["post_id"])
                for r in notifications.current_objects(last).collect()}

    expected = {("b", 4, made, 4), ("c", 6, made, 6)}
    for order in (posts, posts[::-1], posts + posts[:4]):
        assert state(notifications.last_changes(changes(order))) == expected
    stored = notifications.last_changes(changes(posts[1::2]))  # an earlier run's result, then the rest
    assert state(notifications.last_changes(stored.unionByName(changes(posts[::2])))) == expected


def counted(path, answer):
    """A function that logs each call to ``path`` before it answers."""
    def make():
        def call(value):
            with open(path, "a") as log:
                log.write(f"{answer.__name__}\n")
            return answer(value)
        return call
    return make


def test_two_models_share_one_fetch_and_fail_alone(spark, tmp_path):
    def fetch(url):
        if url.endswith("gone"):
            raise OSError(url)
        return url[-1].encode()

    def present(content):
        return [0.1, 0.9, 0.2]

    def candidate(content):
        if content == b"x":
            raise ValueError("cannot read it")
        return [0.9, 0.1] if content == b"y" else [-1.0, 0.0]

    names = ["h://x", "h://y", "h://z", "h://gone", "h://y"]
    events = spark.createDataFrame(
        [(n, cloudevents.BLOB_CREATED, NOW, json.dumps({"url": u})) for n, u in enumerate(names)], CLOUD_EVENTS)
    labels = spark.createDataFrame([(0, "cat"), (1, "dog"), (2, "owl")], "class_id int, label string")
    log = str(tmp_path / "calls")
    report = rollout.compare_models(
        events, rollout.fetch_each(counted(log, fetch)), counted(log, present), counted(log, candidate), labels)
    assert sorted(tuple(r) for r in report.collect()) == [
        ("h://gone", "fetch_failed", None, "fetch_failed", None, False),
        ("h://x", "ok", "dog", "inference_failed", None, True),
        ("h://y", "ok", "dog", "ok", "cat", True),
        ("h://z", "ok", "dog", "no_confident_prediction", None, True)]
    with open(log) as calls:
        made = calls.read().split()
    assert (made.count("fetch"), made.count("present"), made.count("candidate")) == (4, 3, 3)


def test_fetched_bytes_are_passed_on_by_size():
    held = []

    def fetch(url):
        held.append(1)
        return b"x" * 400

    frames = fetch_in_frames(map(str, itertools.count()), fetch, held_bytes=1000)
    assert len(next(frames)) == 3 == len(held)


BAD = ['12 x', '"a" b', "[1] [2]", "[1] x]", "", "{} {}"]


@pytest.mark.parametrize("text", [*BAD, "12", '"a"', "[1]", " {} "])
def test_payloads_are_one_value_and_nothing_else(spark, text):
    events = spark.createDataFrame([(1, "some.type", NOW, text)], CLOUD_EVENTS)
    error = cloudevents.normalize_cloudevents(events).first()["error"]
    assert error == ("malformed" if text in BAD else None)


def test_the_last_of_repeated_members_counts(spark):
    reading = '{"id":"1","id":"2","fuelEfficiencyPercentage":1.0,"fuelEfficiencyPercentage":2.0}'
    hub = spark.createDataFrame([(1, 0, 0, NOW, reading.encode())], HUB_MESSAGE)
    decoded = telemetry.decode_telemetry(hub).first()
    assert (decoded["id"], decoded["fuelEfficiencyPercentage"], decoded["error"]) == ("2", 2.0, None)
    assert fuel.parse_enriched(hub).first()["id"] == 2
    record = '{"Records":[],"Records":[{"eventName":"x","eventName":"y"}]}'
    posts = spark.createDataFrame([(1, NOW, f'{{"Type":"a","Type":"b","Message":{json.dumps(record)}}}')], SNS_POSTS)
    envelopes = notifications.decode_sns(posts)
    assert envelopes.first()["Type"] == "b"
    assert [r["eventName"] for r in notifications.s3_object_events(envelopes).collect()] == ["y"]
    event = '\x0b{"eventType":"a","eventType":"b","data":{"url":"u","url":"v"}}\n'
    found = cloudevents.normalize_cloudevents(spark.createDataFrame([(1, None, NOW, event)], CLOUD_EVENTS)).first()
    assert (found["event_type"], found["url"], found["error"]) == ("b", "v", None)
