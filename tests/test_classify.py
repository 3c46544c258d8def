"""CloudEvents, label files, scores, top-k, captions and outcomes, on made-up inputs."""

from __future__ import annotations

import datetime
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from evenkeel.operators import classify as C
from evenkeel.operators import cloudevents as CE

T0 = datetime.datetime(2026, 5, 4)


def events(spark, rows):
    return spark.createDataFrame([(i, t, T0, b) for i, (t, b) in enumerate(rows)],
                                 "message_id BIGINT, ce_type STRING, received_at TIMESTAMP, body STRING")


def test_normalize_and_resolve(spark):
    # made up for the test, including a truncated body and a padded URL
    rows = [
        (None, json.dumps({"eventType": "aws.s3.object.created",
                           "data": {"bucket": {"name": "b"}, "object": {"key": "dir/a b.jpg"}}})),
        ("aws.s3.object.created", json.dumps({"bucket": {"name": "b2"}, "object": {"key": "señal.jpg"}})),
        (None, "\n" + json.dumps({"eventType": "Microsoft.Storage.BlobCreated",
                                  "data": {"url": " https://blob.example.invalid/x.jpg\n"}}) + "\n"),
        (None, json.dumps({"eventType": "object.deleted", "data": {}})),
        (None, json.dumps({"eventType": "aws.s3.object.created"})),        # no data
        (None, '{"eventType":'),                                             # truncated
        (None, json.dumps({"eventType": "Microsoft.Storage.BlobCreated", "data": {}})),
    ]
    norm = CE.normalize_cloudevents(events(spark, rows))
    errors = {r["message_id"]: r["error"] for r in norm.collect()}
    assert errors == {0: None, 1: None, 2: None, 3: None, 4: "malformed", 5: "malformed", 6: None}
    urls = {r["message_id"]: (r["url"], r["error"]) for r in CE.resolve_object_urls(norm).collect()}
    assert urls == {
        0: ("https://s3.amazonaws.com/b/dir/a b.jpg", None),
        1: ("https://s3.amazonaws.com/b2/señal.jpg", None),
        2: ("https://blob.example.invalid/x.jpg", None),
        6: (None, "malformed"),
    }


def test_label_map_last_line_wins_and_bad_lines_fail(spark):
    lines = spark.createDataFrame(
        [(1, "n001\tOwl, night bird"), (2, ""), (3, "n002 kite  \r"), (4, "   "), (5, "n001  Barn owl")],
        "line_no BIGINT, line STRING")
    labels = {r["uid"]: r["label"] for r in C.read_label_map(lines).collect()}
    assert labels == {"n001": "Barn owl", "n002": "kite  "}
    bad = spark.createDataFrame([(1, "n001 a"), (7, "no uid here")], "line_no BIGINT, line STRING")
    with pytest.raises(C.LabelError, match=r"\[7\]"):
        C.read_label_map(bad)


def test_class_map_and_composition(spark):
    text = ['# header', '', 'entry {', '  target_class: 1', '  target_class_string: "n001"', '}',
            'entry {', '  target_class: 2', '  target_class_string: "n002"', '}',
            'entry {', '  target_class: 1', '  target_class_string: "n003"', '}']
    lines = spark.createDataFrame(list(enumerate(text, start=1)), "line_no BIGINT, line STRING")
    classes = {r["class_id"]: r["uid"] for r in C.read_class_map(lines).collect()}
    assert classes == {1: "n003", 2: "n002"}
    labels = spark.createDataFrame([("n003", "owl"), ("n002", "kite"), ("n009", "unused")], "uid STRING, label STRING")
    composed = sorted(tuple(r) for r in C.compose_labels(C.read_class_map(lines), labels).collect())
    assert composed == [(1, "n003", "owl"), (2, "n002", "kite")]
    with pytest.raises(C.LabelError, match="n002"):
        C.compose_labels(C.read_class_map(lines), labels.filter(F.col("uid") != "n002"))
    bad = spark.createDataFrame([(1, "  target_class: one"), (2, '  x: "n1"')], "line_no BIGINT, line STRING")
    with pytest.raises(C.LabelError, match=r"\[1\]"):
        C.read_class_map(bad)


def test_top_k_orders_ties_by_class_id_descending(spark):
    df = spark.createDataFrame([([0.5, 0.1, 0.5],)], "scores array<float>")
    top = df.select(F.inline(C.top_k(F.col("scores"), 2))).collect()
    assert [(r["rank"], r["class_id"], r["score"]) for r in top] == [(1, 2, 0.5), (2, 0, 0.5)]
    with pytest.raises(ValueError):
        C.top_k(F.col("scores"), 0)


def test_three_scorers_agree(spark):
    rng = np.random.default_rng(7)
    blobs = [bytes(rng.integers(0, 256, n, dtype=np.uint8)) for n in (1, 5, 17, 18, 300, 2000)]
    blobs.append(bytes(50))  # all zero bytes
    df = spark.createDataFrame([(f"s3://b/{i}", b) for i, b in enumerate(blobs)], "location STRING, content BINARY")
    expr = df.select("location", C.stand_in_scores(F.col("content")).alias("s")).collect()
    batched = df.select("location", C.stand_in_scores_batched(F.col("content")).alias("s")).collect()
    model = C.byte_model()
    for (loc, a), (_, b), blob in zip(sorted(expr), sorted(batched), [blobs[int(r[0].split("/")[-1])] for r in sorted(expr)]):
        assert a == b
        np.testing.assert_array_equal(np.array(a, dtype=np.float32), model(blob))


def test_model_failures_stay_on_their_rows(spark):
    df = spark.createDataFrame([("a", b"\x01\x02"), ("b", b""), ("c", b"\x05" * 40)], "location STRING, content BINARY")
    out = {r["location"]: r for r in C.classify_objects(df, C.byte_model).collect()}
    assert out["b"]["scores"] is None and "empty content" in out["b"]["error"]
    assert out["a"]["error"] is None and len(out["a"]["scores"]) == C.CLASSES
    assert out["c"]["size_bytes"] == 40


def test_captions(spark):
    best = spark.createDataFrame(
        [(0, "Owl, night bird", 0.999), (1, "boots", 0.5), (2, "kite", 0.29), (3, "Glass", 0.1),
         (4, "cactus", 0.07), (5, "Umbrellas, brollies", 0.5)],
        "message_id BIGINT, label STRING, score FLOAT")
    got = {r["message_id"]: (r["noun"], r["article"], r["percent"], r["caption"])
           for r in C.caption_predictions(best).collect()}
    assert got[0][:3] == ("owl", "an ", 99) and "an owl" in got[0][3] and "99%" in got[0][3]
    assert got[1][:3] == ("boots", "", 50) and "boots" in got[1][3]
    assert got[2][:3] == ("kite", "a ", 28)
    assert got[3][:3] == ("glass", "a ", 10)
    assert got[4][:3] == ("cactus", "a ", 7)
    assert got[5][:3] == ("umbrellas", "", 50)
    again = {r["message_id"]: r["caption"] for r in C.caption_predictions(best).collect()}
    assert again == {k: v[3] for k, v in got.items()}


def test_outcomes_one_per_event(spark):
    # made up for the test: one event per outcome, the last one truncated
    rows = [
        (None, json.dumps({"eventType": "aws.s3.object.created", "data": {"bucket": {"name": "b"}, "object": {"key": "k1"}}})),
        (None, json.dumps({"eventType": "aws.s3.object.created", "data": {"bucket": {"name": "b"}, "object": {"key": "zero"}}})),
        (None, json.dumps({"eventType": "aws.s3.object.created", "data": {"bucket": {"name": "b"}, "object": {"key": "gone"}}})),
        (None, json.dumps({"eventType": "aws.s3.object.created", "data": {"bucket": {"name": "b"}, "object": {"key": "empty"}}})),
        (None, json.dumps({"eventType": "tag.added", "data": {}})),
        (None, "{"),
    ]
    objects = spark.createDataFrame(
        [("s3://b/k1", bytes(range(1, 200))), ("s3://b/zero", bytes(64)), ("s3://b/empty", b"")],
        "location STRING, content BINARY")
    labels = spark.createDataFrame([(c, f"n{c}", f"thing{c}") for c in range(0, 1001)],
                                   "class_id INT, uid STRING, label STRING")
    labelled = C.label_object_predictions(C.object_predictions(objects), labels)
    preds = C.event_predictions(events(spark, rows), labelled)
    out = {r["message_id"]: (r["outcome"], r["status"]) for r in C.event_outcomes(preds).collect()}
    assert out == {0: ("ok", 200), 1: ("no_confident_prediction", 503), 2: ("fetch_failed", 503),
                   3: ("inference_failed", 500), 4: ("unsupported_type", None), 5: ("malformed", 500)}
    # a top class without a label fails the event
    partial = labels.filter(F.col("class_id") != 1000)
    preds2 = C.event_predictions(events(spark, rows[1:2]), C.label_object_predictions(C.object_predictions(objects), partial))
    assert C.event_outcomes(preds2).first()["outcome"] == "inference_failed"


def test_batched_top_k_equals_spark_top_k(spark):
    rng = np.random.default_rng(3)
    blobs = [bytes(rng.integers(0, 256, n, dtype=np.uint8)) for n in (1, 3, 20, 600)] + [bytes(30)]
    df = spark.createDataFrame([(f"o{i}", b) for i, b in enumerate(blobs)], "location STRING, content BINARY")
    spark_top = df.select("location", C.top_k(C.stand_in_scores(F.col("content"))).alias("t")).collect()
    numpy_top = df.select("location", C.stand_in_top_k_batched(F.col("content")).alias("t")).collect()
    assert sorted(spark_top) == sorted(numpy_top)


def test_text_files_become_numbered_lines(spark, tmp_path):
    from evenkeel.sources.text import read_text_lines

    path = tmp_path / "labels.txt"
    path.write_text("n001\tOwl, night bird\n\nn002 kite\n")  # made up for the test
    lines = read_text_lines(spark, str(path)).collect()
    assert [(r["line_no"], r["line"]) for r in lines] == [(1, "n001\tOwl, night bird"), (2, ""), (3, "n002 kite")]
    labels = {r["uid"]: r["label"] for r in C.read_label_map(read_text_lines(spark, str(path))).collect()}
    assert labels == {"n001": "Owl, night bird", "n002": "kite"}


def test_model_scores_give_the_same_top_k(spark):
    rng = np.random.default_rng(11)
    blobs = [bytes(rng.integers(0, 256, n, dtype=np.uint8)) for n in (2, 40, 900)]
    objects = spark.createDataFrame([(f"s3://b/{i}", b) for i, b in enumerate(blobs)],
                                    "location STRING, content BINARY")
    via_model = C.scored_object_predictions(C.classify_objects(objects, C.byte_model))
    direct = C.object_predictions(objects)
    assert sorted(via_model.collect()) == sorted(direct.collect())


def test_fetch_with_a_caller_fetcher(spark):
    from evenkeel.operators.fetch import fetch_with

    # defined here so that it is shipped to the Python workers by value
    def made_up_store():
        # made up for the test: an in-memory object store that fails for one URL
        store = {"https://blob.example.invalid/a.jpg": b"\x01\x02\x03",
                 "https://blob.example.invalid/e.jpg": b""}

        def fetch(url):
            if url.endswith("broken.jpg"):
                raise ConnectionError("reset")
            return store[url]

        return fetch

    urls = spark.createDataFrame(
        [(1, "https://blob.example.invalid/a.jpg"), (2, "https://blob.example.invalid/a.jpg"),
         (3, "https://blob.example.invalid/broken.jpg"), (4, "https://blob.example.invalid/missing.jpg"),
         (5, "https://blob.example.invalid/e.jpg")],
        "message_id BIGINT, url STRING")
    got = {r["message_id"]: (r["size_bytes"], (r["error"] or "").split(":")[0]) for r in fetch_with(urls, made_up_store).collect()}
    assert got == {1: (3, ""), 2: (3, ""), 3: (None, "fetch_failed"), 4: (None, "fetch_failed"), 5: (0, "")}
