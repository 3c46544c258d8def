"""Strict decoding of readings, alarms and lookups, on made-up messages."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from evenkeel.operators import telemetry as T
from evenkeel.operators.lookup import enrich_via_lookup, stored_replies

T0 = datetime.datetime(2026, 5, 4, 0, 0, 0)


def messages(spark, bodies):
    rows = [
        (i, 0, i, T0 + datetime.timedelta(seconds=i), b if isinstance(b, bytes) else b.encode())
        for i, b in enumerate(bodies)
    ]
    return spark.createDataFrame(
        rows, "message_id BIGINT, partition INT, sequence_number BIGINT, enqueuedTime TIMESTAMP, body BINARY"
    )


def decoded(spark, bodies):
    return {r["message_id"]: r for r in T.decode_telemetry(messages(spark, bodies)).collect()}


def test_rejects_bodies_that_are_not_objects_or_mistyped(spark):
    # made up for the test: broken and mistyped bodies
    bodies = [
        '{"id":',                      # truncated
        "",                            # empty
        "null",
        '{"tirePressure":NaN}',
        '{"id":"1"} trailing',
        "[1, 2]",
        '{"id":7}',                    # number where a string belongs
        '{"tirePressure":"1.5"}',      # quoted number
        '{"tirePressure":"low"}',
        '{"tirePressure":1e60}',       # does not fit a 32-bit float
        '{"latitude":true}',
    ]
    rows = decoded(spark, bodies)
    errors = [rows[i]["error"] for i in range(len(bodies))]
    assert errors == ["invalid_json"] * 6 + ["wrong_type"] * 5
    for r in rows.values():
        assert r["id"] is None and r["tirePressure"] is None


def test_absent_and_null_members_decode_to_zero_values(spark):
    rows = decoded(spark, ['{"id":"4"}', '{"id":null,"tirePressure":null}', '{"ID":"9"}'])
    assert rows[0]["error"] is None and rows[0]["id"] == "4"
    assert rows[0]["tirePressure"] == 0.0 and rows[0]["latitude"] == ""
    assert rows[1]["error"] is None and rows[1]["id"] == "" and rows[1]["tirePressure"] == 0.0
    # member names are case-sensitive: "ID" is an unknown member
    assert rows[2]["error"] is None and rows[2]["id"] == ""


def test_strings_are_kept_exactly_and_extra_members_ignored(spark):
    body = '{"id":" 01000012 ","latitude":"45.100","longitude":"","diag":"x","tirePressure":2}'
    r = decoded(spark, [body])[0]
    assert (r["id"], r["latitude"], r["longitude"], r["tirePressure"]) == (" 01000012 ", "45.100", "", 2.0)


def test_invalid_utf8_is_replaced_not_rejected(spark):
    # made up for the test: a body with an invalid UTF-8 byte
    r = decoded(spark, [b'{"id":"a\xffb","tirePressure":1}'])[0]
    assert r["error"] is None and r["id"] == "a�b"


def test_alarm_threshold_is_strict_in_float32(spark):
    bodies = [f'{{"id":"c{i}","tirePressure":{p}}}' for i, p in enumerate(["1.75", "2.0", "1.99999999"])]
    bodies.append('{"id":"nop"}')  # no pressure decodes to 0.0 and alarms
    alarms = T.low_pressure_alarms(T.decode_telemetry(messages(spark, bodies))).collect()
    assert sorted(r["ID"] for r in alarms) == ["c0", "nop"]
    assert {r["Type"] for r in alarms} == {"LowTirePressue"}


def test_alarm_messages_have_exactly_two_members(spark):
    alarms = spark.createDataFrame([(1, 'car "7"', "LowTirePressue", 1.0)],
                                   "message_id BIGINT, ID STRING, Type STRING, tirePressure FLOAT")
    value = T.alarm_messages(alarms).first()["value"]
    assert value == '{"ID":"car \\"7\\"","Type":"LowTirePressue"}'


def weather_table(spark, rows):
    return spark.createDataFrame(
        rows, "cell_id BIGINT, latitude STRING, longitude STRING, temperature BIGINT, weatherCondition STRING"
    )


def test_weather_matches_position_text_exactly(spark):
    weather = weather_table(spark, [(1, "45.10", "7.00", 12, "rain")])
    bodies = [
        '{"id":"a","latitude":"45.10","longitude":"7.00","tirePressure":1}',
        '{"id":"b","latitude":"45.1","longitude":"7.00","tirePressure":3}',
        '{"id":"c","latitude":" 45.10","longitude":"7.00","tirePressure":3}',
        '{"id":"d","tirePressure":3}',
    ]
    readings = T.decode_telemetry(messages(spark, bodies))
    enriched = T.enrich_weather(readings, weather).collect()
    rejects = T.weather_lookup_rejects(readings, weather).collect()
    assert [(r["id"], r["temperature"], r["weatherCondition"]) for r in enriched] == [("a", 12, "rain")]
    assert sorted(r["id"] for r in rejects) == ["b", "c", "d"]
    assert {r["error"] for r in rejects} == {"no_weather"}


def test_repeated_weather_position_fails(spark):
    weather = weather_table(spark, [(1, "1.00", "2.00", 3, "rain"), (2, "1.00", "2.00", 4, "snow")])
    with pytest.raises(ValueError, match="more than one row"):
        T.check_weather_cells(weather)


def drivers_table(spark, rows):
    return spark.createDataFrame(rows, "car_id STRING, driver_id STRING, driver_name STRING, assigned_at TIMESTAMP")


def test_driver_lookup_is_exact_and_never_drops(spark):
    drivers = drivers_table(spark, [("1000012", "D1", " Ann", T0), ("7", "D7", "Bo", T0)])
    bodies = [f'{{"id":"{i}","tirePressure":1}}' for i in ["1000012", "01000012", " 1000012 ", "7", "7"]]
    alarms = T.low_pressure_alarms(T.decode_telemetry(messages(spark, bodies)))
    got = sorted((r["ID"], r["driver_id"] or "") for r in T.alarms_with_driver(alarms, drivers).collect())
    assert got == [(" 1000012 ", ""), ("01000012", ""), ("1000012", "D1"), ("7", "D7"), ("7", "D7")]


def test_hot_car_gets_its_driver_with_and_without_broadcast(spark):
    # one car sends most readings, some cars have no driver
    readings = spark.createDataFrame(
        [(i, "hot" if i % 4 else f"k{i % 7}") for i in range(400)], "n BIGINT, id STRING"
    )
    drivers = drivers_table(spark, [("hot", "D1", "N", T0), ("k0", "D2", "N", T0)])
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    found = []
    try:
        for threshold in (usual, "-1"):
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
            found.append({r["n"]: r["driver_id"] for r in T.with_driver(readings, drivers).collect()})
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    names = {"hot": "D1", "k0": "D2"}
    assert found == [{i: names.get("hot" if i % 4 else f"k{i % 7}") for i in range(400)}] * 2


def test_counts_per_exact_id_text(spark):
    bodies = ['{"id":"1","tirePressure":1}', '{"id":"1","tirePressure":3}', '{"id":"01","tirePressure":1}',
              '{"tirePressure":3}', '{"id":']
    counts = {r["id"]: (r["readings"], r["alarms"])
              for r in T.car_alarm_counts(T.decode_telemetry(messages(spark, bodies))).collect()}
    assert counts == {"1": (2, 1), "01": (1, 1), "": (1, 0)}
    drivers = drivers_table(spark, [("1", "D", "N", T0)])
    missing = T.cars_without_driver(T.decode_telemetry(messages(spark, bodies)), drivers).collect()
    assert sorted((r["id"], r["readings"]) for r in missing) == [("", 1), ("01", 1)]


def test_enriched_messages_round_trip(spark):
    weather = weather_table(spark, [(1, "1.00", "2.00", -3, "snow")])
    drivers = drivers_table(spark, [("x", "D", "N", T0)])
    bodies = ['{"id":"x","latitude":"1.00","longitude":"2.00","tirePressure":2.28,"fuelEfficiencyPercentage":70.75}',
              '{"id":"y","latitude":"1.00","longitude":"2.00","tirePressure":1.5,"fuelEfficiencyPercentage":3}']
    enriched = T.enrich_driver(T.enrich_weather(T.decode_telemetry(messages(spark, bodies)), weather), drivers)
    values = T.enriched_reading_messages(enriched)
    schema = ("id STRING, latitude STRING, longitude STRING, tirePressure FLOAT, "
              "fuelEfficiencyPercentage FLOAT, temperature BIGINT, weatherCondition STRING, driver_id STRING")
    back = values.select(F.from_json("value", schema).alias("m")).select("m.*")
    assert sorted(back.collect()) == sorted(enriched.select(*back.columns).collect())
    assert '"driver_id"' not in values.filter(F.col("message_id") == 1).first()["value"]


def test_lookup_failures_and_bad_replies_stay_on_their_rows(spark):
    # made up for the test: what a service replied per key
    replies = [
        ("ok", 200, '{"temperature": 7, "weatherCondition": "rain", "wind": 3}', (7, "rain", None)),
        ("absent", 200, '{"weatherCondition": null}', (0, "", None)),
        ("busy", 503, '{"temperature": 7}', (None, None, "lookup_failed")),
        ("fraction", 200, '{"temperature": 21.5}', (None, None, "bad_reply")),
        ("text", 200, '{"temperature": "21"}', (None, None, "bad_reply")),
        ("number", 200, '{"weatherCondition": 1}', (None, None, "bad_reply")),
        ("page", 200, "<html>", (None, None, "bad_reply")),
        ("two", 200, "{}{}", (None, None, "bad_reply")),
        ("nothing", 200, None, (None, None, "bad_reply")),
    ]
    table = spark.createDataFrame([r[:3] for r in replies], "position STRING, status INT, body STRING")
    expected = {r[0]: r[3] for r in replies} | {"unknown": (None, None, "lookup_failed")}
    keys = [(k,) for k in expected for _ in range(2)]
    rows = enrich_via_lookup(
        spark.createDataFrame(keys, "position STRING"), ["position"], stored_replies(table),
        {"temperature": "bigint", "weatherCondition": "string"},
    ).collect()
    assert len(rows) == len(keys)
    for r in rows:
        assert (r["temperature"], r["weatherCondition"], r["error"]) == expected[r["position"]], r


def test_handler_alarms_even_when_weather_lookup_fails(spark, tmp_path):
    from evenkeel.plans.fleet import SensorOutputs, run_sensor_handler

    weather = weather_table(spark, [(1, "1.00", "2.00", 5, "rain")])
    drivers = drivers_table(spark, [("a", "D", "N", T0)])
    # made up for the test: one reading off the weather grid, one on it, one broken
    bodies = ['{"id":"a","latitude":"9.99","longitude":"9.99","tirePressure":1.2}',
              '{"id":"b","latitude":"1.00","longitude":"2.00","tirePressure":3.1}',
              '{"id":']
    outputs = SensorOutputs.under(str(tmp_path / "out"))
    result = {r["message_id"]: (r["outcome"], r["alarm"], r["error"])
              for r in run_sensor_handler(messages(spark, bodies), weather, drivers, outputs).collect()}
    assert result == {0: ("no_weather", True, "no_weather"), 1: ("enriched", False, None),
                      2: ("rejected", False, "invalid_json")}
    assert [r["value"] for r in spark.read.text(outputs.alarms).collect()] == ['{"ID":"a","Type":"LowTirePressue"}']
    assert [r["message_id"] for r in spark.read.parquet(outputs.rejects).collect()] == [0]
    assert spark.read.text(outputs.enriched).count() == 1
