"""Low pressure incidents, rolling reports and alarms of the whole fleet scenario."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql import functions as F

from evenkeel.operators import fuel, summaries
from evenkeel.operators.incidents import low_pressure_incidents
from evenkeel.plans import fleet
from evenkeel.schemas import CAR_DRIVERS, HUB_MESSAGE, WEATHER_CELLS
from evenkeel.streaming.batches import run_to_end
from evenkeel.streaming.once import FirstDelivery, run_alarms_once

START = datetime(2026, 5, 4)
READINGS = ("id string, enqueuedTime timestamp, partition int, sequence_number long, "
            "tirePressure float, error string")


def incidents(spark, rows, block):
    df = spark.createDataFrame(rows, READINGS)
    return sorted(tuple(r) for r in low_pressure_incidents(df, block=block).collect())


@pytest.mark.parametrize("block", ["3 seconds", "10 minutes"])
def test_a_leak_is_one_incident_across_blocks(spark, block):
    def reading(second, pressure, position=None, error=None):
        return "car", START + timedelta(seconds=second), 0, position or second, pressure, error

    rows = [reading(s, p) for s, p in enumerate([1.5, 1.0, 2.5, 1.5, 1.5, 1.5, 1.5, 2.0, 2.0, 1.9])]
    rows += [reading(1, 1.0), reading(5, 1.2, position=70), reading(8, None, 71, "wrong_type")]
    random.Random(1).shuffle(rows)
    at = [START + timedelta(seconds=s) for s in range(10)]
    got = incidents(spark, rows, block)
    assert [(*r[:5], round(r[5], 3), r[6]) for r in got] == [
        ("car", 1, at[0], at[1], 2, 1.0, at[2]), ("car", 2, at[3], at[6], 5, 1.2, at[7]),
        ("car", 3, at[9], at[9], 1, 1.9, None)]


def test_incidents_of_a_busy_car_equal_a_plain_walk(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["busy", "busy", "busy", "other", ""]), START + timedelta(seconds=rng.randrange(900)),
             rng.randrange(3), n, rng.choice([1.0, 1.5, 2.5]), None) for n in range(1500)]
    expected = []
    for car in {r[0] for r in rows}:
        run, count = [], 0
        for row in [*sorted(r for r in rows if r[0] == car), None]:
            if row is not None and row[4] < 2:
                run.append(row)
            elif run:
                count += 1
                expected.append((car, count, run[0][1], run[-1][1], len(run), min(r[4] for r in run),
                                 row and row[1]))
                run = []
    assert incidents(spark, rows, "20 seconds") == sorted(expected)


def test_summaries_answer_any_span_and_take_late_readings(spark):
    rng = random.Random(3)
    rows = [(rng.randrange(300), START + timedelta(hours=rng.choice([0, 1, 5])), "rain", rng.randrange(400) / 4)
            for _ in range(5000)] + [(1, START, None, 1.0), (None, START, "rain", 1.0)]
    df = spark.createDataFrame(
        rows, "id int, enqueuedTime timestamp, weatherCondition string, fuelEfficiencyPercentage float")
    late = F.col("id") % 7 == 0
    stored = summaries.hourly_summaries(df.where(~late)).unionByName(summaries.hourly_summaries(df.where(late)))
    got = {r["hour_start"]: r for r in summaries.rolling_fuel_report(stored, hours=5).collect()}
    assert set(got) == {START + timedelta(hours=h) for h in (0, 1, 5)}
    for hour, row in got.items():
        span = [r for r in rows[:5000] if hour - timedelta(hours=4) <= r[1] <= hour]
        values = sorted(r[3] for r in span)
        assert row["readings"] == len(span)
        assert row["active_cars"] == pytest.approx(len({r[0] for r in span}), rel=0.05)
        for quantile, found in ((0.5, row["fuel_p50"]), (0.9, row["fuel_p90"])):
            low, high = (int(len(span) * (quantile + d)) for d in (-0.01, 0.01))
            assert values[low - 1] <= found <= values[high] and found in values


def body(car, pressure, efficiency, latitude="1"):
    return json.dumps({"id": car, "latitude": latitude, "longitude": "2", "tirePressure": pressure,
                       "fuelEfficiencyPercentage": efficiency}).encode()


def test_both_kinds_of_alarm_from_raw_messages(spark, tmp_path):
    at = START + timedelta(seconds=3, milliseconds=400)
    bodies = [body("7", 1.5, 40.0), body("8", 2.5, 60.0), body("x9", 2.5, 20.0), body("7", 1.0, 1.0, "9"), b"{"]
    messages = spark.createDataFrame([(n, 0, 10 + n, at, b) for n, b in enumerate(bodies)], HUB_MESSAGE)
    weather = spark.createDataFrame([(1, "1", "2", 20, "rain")], WEATHER_CELLS)
    outputs = fleet.DetectionOutputs.under(str(tmp_path))
    alarms = fleet.detect_alarms(messages, weather, spark.createDataFrame([], CAR_DRIVERS), outputs)
    second = at.replace(microsecond=0)
    assert sorted(tuple(r) for r in alarms.collect()) == [
        (0, "LowTirePressue", "7", second, 1.5, 2.0), (2, "LowFuelEfficiency", None, second, 20.0, 40.0),
        (3, "LowTirePressue", "7", second, 1.0, 2.0)]
    rejects = {(r["message_id"], r["error"]) for r in spark.read.parquet(outputs.rejects).collect()}
    assert rejects == {(3, "no_weather"), (4, "invalid_json")}
    published = [json.loads(r[0]) for r in spark.read.text(outputs.messages).collect()]
    assert sorted(p["Type"] for p in published) == ["LowFuelEfficiency", "LowTirePressue", "LowTirePressue"]


def test_a_driver_is_compared_with_all_cars(spark):
    rows = [(1, START, 7, 40.0), (2, START, 8, 60.0), (3, START, 9, 20.0), (4, START, 7, 80.0)]
    readings = spark.createDataFrame(
        rows, "message_id long, enqueuedTime timestamp, id int, fuelEfficiencyPercentage float"
    ).withColumn("weatherCondition", F.lit("clear"))
    drivers = spark.createDataFrame([("7", "d", "", START), ("8", "d", "", START), ("09", "e", "", START)], CAR_DRIVERS)
    assert [tuple(r) for r in fuel.driver_fuel_report(readings, drivers).collect()] == [("d", 3, 60.0, 50.0, 2)]


def test_alarms_are_raised_once_and_forgotten_in_time(spark, tmp_path):
    landing, output, checkpoint = (str(tmp_path / n) for n in ("in", "out", "checkpoint"))

    def deliver(*rows):
        """Land (position, minutes) readings and run the stream on its checkpoint."""
        spark.createDataFrame(
            [(p, 0, p, START + timedelta(minutes=m), body("7", 1.0, 1.0)) for p, m in rows], HUB_MESSAGE
        ).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(HUB_MESSAGE).parquet(landing)
        run_to_end(run_alarms_once(stream, output, checkpoint, trigger={"availableNow": True}))
        return sorted(r["sequence_number"] for r in spark.read.parquet(output).collect())

    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        assert deliver((1, 0), (1, 0), (2, 50)) == [1, 2]
        assert deliver((1, 0), (2, 50), (3, 1)) == [1, 2, 3]  # again after a restart, and a late one
        assert deliver((4, 65), (4, 65)) == [1, 2, 3, 4]
        assert deliver((1, 0), (2, 50)) == [1, 1, 2, 3, 4]  # the first is over an hour old by now
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_positions_of_a_block_are_handled_in_one_call():
    class Handle:
        value = None

        def getValueState(self, name, schema):
            return SimpleNamespace(exists=lambda: self.value is not None, get=lambda: self.value,
                                   update=lambda v: setattr(self, "value", v))

        def registerTimer(self, at):
            pass

    first = FirstDelivery(1000)
    first.init(Handle())

    def deliver(positions, now):
        rows = pd.DataFrame({"ID": positions, "position": positions, "block": 0, "at": 5000})
        times = SimpleNamespace(getCurrentWatermarkInMs=lambda: now)
        return [n for some in first.handleInputRows((0, 0), iter([rows, rows]), times) for n in some["ID"]]

    assert deliver([3, 1, 3], 0) == [3, 1]
    assert deliver([1, 2], 5000) == [2]
    assert deliver([1], 6000) == [1]
