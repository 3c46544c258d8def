"""Functions that callers pass in: the right one is called, and once per key."""

import json

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from evenkeel.functions import json as J
from evenkeel.operators import classify
from evenkeel.operators.fetch import fetch_with
from evenkeel.operators.lookup import client_service, enrich_via_lookup
from evenkeel.plans.classifier import ClassifierOutputs, run_classifier


def constant_model(score):
    def load():
        return lambda content: [score] * 3

    return load


def test_models_of_one_factory_keep_their_scores(spark):
    objects = spark.createDataFrame([(1, "u", bytearray(b"x"), None)],
                                    "message_id long, url string, content binary, error string")
    objects = objects.withColumn("location", F.col("url"))
    for score in (1.0, 2.0):
        row = classify.classify_objects(objects, constant_model(score)).first()
        assert list(row["scores"]) == [score] * 3


def test_scores_leave_a_worker_in_small_parts():
    batch = pa.RecordBatch.from_pydict({"location": [str(n) for n in range(1000)], "content": [b"x"] * 1000})
    parts = list(classify.score_in_parts(iter([batch]), lambda content: [1.0] * 3))
    assert max(p.num_rows for p in parts) <= classify.HELD_SCORES
    assert [x for p in parts for x in p.column("location").to_pylist()] == [str(n) for n in range(1000)]


def test_each_key_and_url_is_asked_for_once(spark, tmp_path):
    calls = str(tmp_path / "calls")

    def make():
        def ask(key):
            with open(calls, "a") as log:
                log.write(f"{key}\n")
            return '{"t": 5}' if isinstance(key, dict) else b"bytes"

        return ask

    keys = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "k string")
    rows = enrich_via_lookup(keys, ["k"], client_service(make), {"t": "bigint"}).collect()
    assert sorted((r["k"] or "", r["t"]) for r in rows) == [("", None), ("a", 5), ("a", 5), ("b", 5)]
    urls = spark.createDataFrame([(1, "u"), (2, "u"), (3, "v")], "message_id long, url string")
    assert {bytes(r["content"]) for r in fetch_with(urls, make).collect()} == {b"bytes"}
    with open(calls) as log:
        assert len(log.readlines()) == 4


@pytest.mark.parametrize("text, single", [
    ('{"id":"1"}', True), (' {"id":"1"} \n', True), ('{"id":"1"}{"id":"2"}', False),
    ('{"id":"1"}}', False), ('{"id":"1"} x }', False), ('{"a":1},{"b":2}', False), ("[1]", False),
])
def test_only_a_single_object_is_one(spark, text, single):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(J.is_object(J.parse(F.col("t")), F.col("t"))).first()[0] is single


def test_every_bad_line_and_uid_is_named_and_nothing_written(spark, tmp_path):
    lines = spark.createDataFrame([(n, "no label") for n in range(1, 39)], "line_no long, line string")
    with pytest.raises(classify.LabelError, match="38"):
        classify.read_label_map(lines)
    classes = spark.createDataFrame([(n, f"n{n}") for n in range(38)], "class_id int, uid string")
    labels = spark.createDataFrame([("n37", "cat")], "uid string, label string")
    with pytest.raises(classify.LabelError) as failed:
        classify.compose_labels(classes, labels, path=str(tmp_path / "labels"))
    assert all(f"'n{n}'" in str(failed.value) for n in range(37))
    assert not (tmp_path / "labels").exists()


def test_long_labels_are_read(spark):
    line = "n00000001\t" + "x" * 20_000
    rows = classify.read_label_map(spark.createDataFrame([(1, line)], "line_no long, line string"))
    assert len(rows.first()["label"]) == 20_000


def test_classifier_job_uses_the_callers_model_and_fetcher(spark, tmp_path):
    # made up for the test: three blobs, of which one is missing and one cannot be scored
    def make_fetcher():
        return {"https://a.invalid/cat": b"cat", "https://a.invalid/odd": b"odd"}.__getitem__

    def load_model():
        return lambda content: {b"cat": [0.25, 0.75]}[content]

    bodies = [
        json.dumps({"eventType": "Microsoft.Storage.BlobCreated",
                    "data": {"url": f"https://a.invalid/{name}"}})
        for name in ("cat", "odd", "gone", "cat")
    ]
    events = spark.createDataFrame(
        [(n, None, None, body) for n, body in enumerate(bodies)],
        "message_id long, ce_type string, received_at timestamp, body string",
    )
    files = {
        "label_lines": ["n1\tdog", "n2\tcat"],
        "class_map_lines": ["  target_class: 0", '  uid: "n1"', "  target_class: 1", '  uid: "n2"'],
    }
    for name, lines in files.items():
        spark.createDataFrame(list(enumerate(lines, 1)), "line_no long, line string").write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    rows = run_classifier(
        spark, events, str(tmp_path), ClassifierOutputs.under(str(tmp_path / "out")),
        load_model=load_model, make_fetcher=make_fetcher,
    ).collect()
    assert {r["message_id"]: (r["outcome"], r["noun"], r["percent"]) for r in rows} == {
        0: ("ok", "cat", 75), 1: ("inference_failed", None, None), 2: ("fetch_failed", None, None),
        3: ("ok", "cat", 75),
    }
