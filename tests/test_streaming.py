"""Streaming jobs on made-up landings: lateness, restarts and replays."""

from __future__ import annotations

import datetime
import json
import os

from pyspark.sql import functions as F

from evenkeel.operators import fuel as fuel_ops
from evenkeel.plans.fleet import SensorOutputs, run_sensor_handler
from evenkeel.sources.hub import hub_messages, read_hub_capture_stream, write_hub_capture
from evenkeel.streaming import drops, fleet, fuel
from evenkeel.streaming.batches import run_to_end

T0 = datetime.datetime(2026, 5, 4, 0, 0, 0)
ONCE = {"availableNow": True}
HUB = "message_id BIGINT, partition INT, sequence_number BIGINT, enqueuedTime TIMESTAMP, body BINARY"


def land_batch(spark, folder, first_id, seconds, weather="clear"):
    """Land one file of enriched readings arriving at the given seconds."""
    rows = [
        (first_id + i, 0, first_id + i, T0 + datetime.timedelta(seconds=s),
         json.dumps({"id": "1", "fuelEfficiencyPercentage": float(s % 7), "weatherCondition": weather}).encode())
        for i, s in enumerate(seconds)
    ]
    spark.createDataFrame(rows, HUB).coalesce(1).write.mode("append").parquet(folder)
    return first_id + len(rows)


def test_late_rows_are_dropped_and_open_windows_held(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / n) for n in ("in", "out", "ckpt"))
    next_id = 0
    spark_dropped = 0
    for batch in ([1, 2, 11, 12], [200], [201], [3, 140], [400]):
        next_id = land_batch(spark, landing, next_id, batch)
        stream = read_hub_capture_stream(spark, landing)
        query = run_to_end(fuel.run_stream_fuel_stats(stream, out, ckpt, trigger=ONCE))
        spark_dropped += sum(op.get("numRowsDroppedByWatermark", 0)
                             for p in query.recentProgress for op in p["stateOperators"])
    windows = sorted((r["window_start"] - T0).total_seconds() for r in spark.read.parquet(out).collect())
    # The row at second 3 came too late; 140 is behind the watermark (141), but its window was open.
    assert windows == [0, 10, 140, 200]
    counts = {(r["window_start"] - T0).total_seconds(): r for r in spark.read.parquet(out).collect()}
    assert counts[0]["fuel_avg"] == 1.5  # seconds 1 and 2 only

    counted, counted_ckpt = str(tmp_path / "counted"), str(tmp_path / "counted_ckpt")
    run_to_end(drops.run_counted_readings(read_hub_capture_stream(spark, landing), counted, counted_ckpt, trigger=ONCE))
    dropped = drops.dropped_readings(spark.read.parquet(landing), spark.read.schema(drops.COUNTED).parquet(counted)).collect()
    # the file order is the landing order, so exactly the row at second 3 is dropped
    assert [((r["enqueuedTime"] - T0).total_seconds(), r["dropped"]) for r in dropped] == [(3.0, 1)]
    assert spark_dropped == len(dropped)  # the same rows Spark's own watermark dropped


def test_a_backlog_is_judged_as_it_arrived(spark, tmp_path):
    landing, counted, ckpt = (str(tmp_path / n) for n in ("in", "counted", "ckpt"))
    # Made-up seconds of messages, with those of their arrival; each landing is one micro-batch.
    backlog = [(1, 1), (200, 200), (3, 201), (20, 330), (140, 340), (400, 400)]
    for first, batch in ((0, backlog), (6, [(310, 450), (330, 510)])):
        rows = [(first + n, 0, first + n, T0 + datetime.timedelta(seconds=at), b"{}", T0 + datetime.timedelta(seconds=came))
                for n, (at, came) in enumerate(batch)]
        spark.createDataFrame(rows, "message_id long, partition int, sequence_number long, enqueuedTime timestamp, "
                              "body binary, arrived timestamp").coalesce(1).write.mode("append").parquet(landing)
        messages = spark.readStream.schema(spark.read.parquet(landing).schema).parquet(landing)
        run_to_end(drops.run_counted_readings(messages, counted, ckpt, trigger=ONCE, step_seconds=100))
    dropped = drops.dropped_readings(spark.read.parquet(landing), spark.read.schema(drops.COUNTED).parquet(counted))
    # Second 3 shares the step of 200, and 310 that of 400; the window of 140 was open.
    assert sorted((r["enqueuedTime"] - T0).total_seconds() for r in dropped.collect()) == [20, 330]


def test_fuel_stream_equals_batch_for_closed_windows(spark, tmp_path, small_tables):
    from evenkeel.sources.tables import read_table

    messages = read_table(spark, small_tables, "enriched_messages")
    landing, out, ckpt = (str(tmp_path / n) for n in ("in", "out", "ckpt"))
    write_hub_capture(messages, landing, per_partition=None)
    run_to_end(fuel.run_fleet_fuel_stream(read_hub_capture_stream(spark, landing, files_per_trigger=None),
                                          out, ckpt, trigger=ONCE))
    schema = ("message_id BIGINT, window_start TIMESTAMP, enqueuedTime TIMESTAMP, id INT, latitude FLOAT, "
              "longitude FLOAT, tirePressure FLOAT, fuelEfficiencyPercentage FLOAT, weatherCondition STRING, "
              "fuel_avg DOUBLE")
    streamed = spark.read.schema(schema).json(out)
    readings = fuel_ops.parse_enriched(messages)
    watermark = readings.agg(F.max("enqueuedTime")).first()[0] - datetime.timedelta(minutes=1)
    batch = fuel_ops.fuel_above_mean(readings).filter(
        F.col("window_start") + F.expr("INTERVAL 10 SECONDS") <= F.lit(watermark))
    assert sorted(streamed.collect()) == sorted(batch.select(*streamed.columns).collect())
    assert streamed.count() > 0


def test_sensor_stream_restart_equals_batch_handler(spark, tmp_path, small_tables):
    from evenkeel.sources.tables import read_table

    messages = read_table(spark, small_tables, "fleet_messages")
    weather = read_table(spark, small_tables, "weather_cells")
    drivers = read_table(spark, small_tables, "car_drivers")
    landing, out, ckpt = (str(tmp_path / n) for n in ("in", "out", "ckpt"))
    for part in ((0, 1), (1, None)):
        write_hub_capture(messages, landing, per_partition=100, slices=part)
        run_to_end(fleet.run_fleet_sensor_stream(read_hub_capture_stream(spark, landing), weather,
                                                 drivers, out, ckpt, trigger=ONCE))
    batch_out = SensorOutputs.under(str(tmp_path / "batch"))
    expected = run_sensor_handler(messages, weather, drivers, batch_out)
    streamed = spark.read.parquet(os.path.join(out, "handled"))
    assert sorted(streamed.select(*expected.columns).collect()) == sorted(expected.collect())
    # a micro-batch never took more than 100 messages of one partition
    per_batch = streamed.groupBy("batch_id", "partition").count().agg(F.max("count")).first()[0]
    assert per_batch <= 100
    alarms = spark.read.text(os.path.join(out, "alarms")).count()
    assert alarms == expected.filter("alarm").count()


def test_replayed_micro_batch_overwrites_its_output(spark, tmp_path, small_tables):
    from evenkeel.sources.tables import read_table

    messages = read_table(spark, small_tables, "fleet_messages")
    weather = read_table(spark, small_tables, "weather_cells")
    drivers = read_table(spark, small_tables, "car_drivers")
    landing, out, ckpt = (str(tmp_path / n) for n in ("in", "out", "ckpt"))
    write_hub_capture(messages, landing, per_partition=None)

    def run():
        return run_to_end(fleet.run_fleet_sensor_stream(
            read_hub_capture_stream(spark, landing, files_per_trigger=None), weather, drivers,
            out, ckpt, trigger=ONCE))

    run()
    first = sorted(spark.read.parquet(os.path.join(out, "handled")).collect())
    # forget that the last micro-batch committed, as after a crash between its writes and its
    # commit: the restart runs it again with the same input
    commits = os.path.join(ckpt, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    replay = run()
    assert sum(p["numInputRows"] for p in replay.recentProgress) == messages.count()  # it ran again
    again = sorted(spark.read.parquet(os.path.join(out, "handled")).collect())
    assert again == first and len(first) == messages.count()
    alarms = spark.read.text(os.path.join(out, "alarms")).count()
    assert alarms == sum(1 for r in first if r["alarm"])


def test_connector_records_become_hub_messages(spark):
    kafka = spark.createDataFrame([(None, b"{}", "cars", 3, 7, T0)],
                                  "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP")
    events = spark.createDataFrame([(b"{}", "3", "900", 7, T0)],
                                   "body BINARY, partition STRING, offset STRING, sequenceNumber BIGINT, enqueuedTime TIMESTAMP")
    expected = [((3 << 48) + 7, 3, 7, T0, b"{}")]
    assert [tuple(r) for r in hub_messages(kafka, "kafka").collect()] == expected
    assert [tuple(r) for r in hub_messages(events, "eventhubs").collect()] == expected


def test_sensor_handler_publishes_to_topics(spark, tmp_path, monkeypatch):
    from evenkeel.plans import fleet as plans

    sent = {}
    monkeypatch.setattr(plans, "publish_json", lambda messages, path=None, *, format="text", options=None: sent.update(
        {options["topic"]: (format, options["servers"], [r["value"] for r in messages.collect()])}))
    # made up for the test: one car with low pressure at a position with weather
    body = json.dumps({"id": "7", "latitude": "1", "longitude": "2", "tirePressure": 1.5,
                       "fuelEfficiencyPercentage": 50, "temperature": 20}).encode()
    handled = plans.run_sensor_handler(
        spark.createDataFrame([(1, 0, 1, T0, body)], HUB),
        spark.createDataFrame([(1, "1", "2", 9, "clear")], plans_schema("WEATHER_CELLS")),
        spark.createDataFrame([("7", "d", "n", T0)], plans_schema("CAR_DRIVERS")),
        SensorOutputs(str(tmp_path / "handled"), "low", "enriched", str(tmp_path / "rejects"), {"servers": "b:1"}))
    assert [r["outcome"] for r in handled.collect()] == ["enriched"]
    assert sent["low"][:2] == sent["enriched"][:2] == ("kafka", "b:1")
    assert json.loads(sent["low"][2][0])["ID"] == "7" and len(sent["enriched"][2]) == 1


def plans_schema(name):
    from evenkeel import schemas

    return getattr(schemas, name)
