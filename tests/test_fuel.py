"""Lenient parsing of enriched readings and the windowed fuel comparisons."""

from __future__ import annotations

import datetime
import json

import numpy as np
from pyspark.sql import functions as F

from evenkeel.operators import fuel
from evenkeel.operators.arrivals import arrival_positions, late_arrivals
from evenkeel.plans import fleet

T0 = datetime.datetime(2026, 5, 4, 0, 0, 0)


def hub(spark, rows):
    """rows: (seconds, body dict or text)."""
    data = [
        (i, 0, i, T0 + datetime.timedelta(seconds=s),
         (b if isinstance(b, str) else json.dumps(b)).encode())
        for i, (s, b) in enumerate(rows)
    ]
    return spark.createDataFrame(
        data, "message_id BIGINT, partition INT, sequence_number BIGINT, enqueuedTime TIMESTAMP, body BINARY"
    )


def reading(fuel_value, weather="clear", **extra):
    return {"id": "1", "fuelEfficiencyPercentage": fuel_value, "weatherCondition": weather, **extra}


def test_parse_is_lenient_per_member(spark):
    rows = [
        (0.4, {"id": "01000012", "latitude": " 45.10 ", "longitude": "", "tirePressure": "1.5",
               "fuelEfficiencyPercentage": 70.75, "weatherCondition": "rain", "temperature": 9}),
        (1, {"id": "car-1", "latitude": "45.1.2", "tirePressure": 2, "weatherCondition": 3}),
        (2, {"id": "1.5"}),
        (3, {"id": " +12 "}),
        (4, "not json"),
        (5, {"id": "99999999999"}),
    ]
    got = {r["message_id"]: r for r in fuel.parse_enriched(hub(spark, rows)).collect()}
    r0 = got[0]
    assert r0["enqueuedTime"] == T0  # truncated to the second
    assert (r0["id"], r0["latitude"], r0["longitude"], r0["tirePressure"]) == (1000012, np.float32(45.1), None, None)
    assert (r0["fuelEfficiencyPercentage"], r0["weatherCondition"]) == (70.75, "rain")
    assert (got[1]["id"], got[1]["latitude"], got[1]["tirePressure"], got[1]["weatherCondition"]) == (None, None, 2.0, None)
    assert got[2]["id"] is None and got[3]["id"] == 12 and got[5]["id"] is None
    assert all(got[4][c] is None for c in ("id", "tirePressure", "weatherCondition"))


def test_above_below_equal_in_one_group(spark):
    readings = fuel.parse_enriched(hub(spark, [(1, reading(10)), (2, reading(20)), (3, reading(30)),
                                               (4, reading(None)), (5, {"id": "2"})]))
    above = [r["fuelEfficiencyPercentage"] for r in fuel.fuel_above_mean(readings).collect()]
    below = [r["fuelEfficiencyPercentage"] for r in fuel.fuel_below_mean_alarms(readings).collect()]
    counts = fuel.fuel_comparison_counts(readings).collect()
    assert above == [30.0] and below == [10.0]
    assert [(r["above"], r["below"], r["equal"]) for r in counts] == [(1, 1, 1)]
    alarm = fuel.fuel_below_mean_alarms(readings).first()
    assert (alarm["ID"], alarm["Type"], alarm["fuel_avg"]) == ("1", "LowFuelEfficiency", 20.0)


def test_stats_groups_and_single_reading(spark):
    readings = fuel.parse_enriched(hub(spark, [(1, reading(10)), (12, reading(7)), (13, {"id": "x"})]))
    stats = {(r["window_start"], r["weatherCondition"]): r for r in fuel.fuel_stats_by_weather(readings).collect()}
    one = stats[(T0, "clear")]
    assert one["fuel_avg"] == 10.0 and one["fuel_stddev"] is None
    assert one["window_end"] == T0 + datetime.timedelta(seconds=10)
    assert stats[(T0 + datetime.timedelta(seconds=10), None)]["fuel_avg"] is None


def test_all_windows_compares_with_every_window_of_the_weather(spark):
    readings = fuel.parse_enriched(hub(spark, [(1, reading(1)), (2, reading(3)), (11, reading(10)), (12, reading(30))]))
    own = sorted(r["fuelEfficiencyPercentage"] for r in fuel.fuel_above_mean(readings).collect())
    every = sorted(r["fuelEfficiencyPercentage"] for r in fuel.fuel_above_mean_all_windows(readings).collect())
    assert own == [3.0, 30.0]
    assert every == [3.0, 10.0, 30.0, 30.0]


def test_all_windows_of_one_weather_are_compared_in_several_tasks(spark):
    readings = fuel.parse_enriched(hub(spark, [(600 * i, reading(i)) for i in range(40)]))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with more means than fit a broadcast
    try:
        rows = fuel.fuel_above_mean_all_windows(readings).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sorted((r["fuelEfficiencyPercentage"], r["fuel_avg"]) for r in rows) == [
        (i, j) for i in range(40) for j in range(i)]
    assert all(r["window_start"] == T0 + datetime.timedelta(seconds=600 * r["fuel_avg"]) for r in rows)
    assert len({r["task"] for r in rows}) > 1


def test_quantiles_and_distinct_cars_against_exact_values(spark, small_tables):
    readings = fleet.parse_enriched(spark, small_tables)
    rows = readings.filter(F.col("weatherCondition").isNotNull() & F.col("fuelEfficiencyPercentage").isNotNull())
    values = {}
    for r in rows.select("weatherCondition", "fuelEfficiencyPercentage").collect():
        values.setdefault(r[0], []).append(r[1])
    for q in fuel.fuel_quantiles_by_weather(readings).collect():
        v = np.sort(np.array(values[q["weatherCondition"]], dtype=np.float32))
        n = len(v)
        assert q["readings"] == n
        for p, got in ((0.5, q["fuel_p50"]), (0.9, q["fuel_p90"])):
            ranks = np.nonzero(v == np.float32(got))[0] + 1
            assert ranks.size and np.min(np.abs(ranks - p * n)) <= max(1, 0.01 * n)
    exact = (readings.filter(F.col("id").isNotNull() & F.col("weatherCondition").isNotNull())
             .groupBy(F.date_trunc("hour", "enqueuedTime").alias("h"), "weatherCondition")
             .agg(F.countDistinct("id").alias("n")).collect())
    exact = {(r["h"], r["weatherCondition"]): r["n"] for r in exact}
    approx = fuel.hourly_active_cars(readings).collect()
    assert len(approx) == len(exact)
    for r in approx:
        assert abs(r["active_cars"] - exact[(r["hour_start"], r["weatherCondition"])]) <= 0.05 * exact[(r["hour_start"], r["weatherCondition"])] + 1


def test_late_arrivals_and_positions_against_brute_force(spark):
    # made-up arrival log: copies, late rows and two partitions
    seconds = [0, 5, 200, 30, 31, 31, 400, 250, 10, 420]
    rows = []
    for p in (0, 1):
        for seq, s in enumerate(seconds):
            rows.append((100 * p + seq, p, seq, T0 + datetime.timedelta(seconds=s + p)))
    rows.append(rows[4])  # an exact copy
    df = spark.createDataFrame(rows, "message_id BIGINT, partition INT, sequence_number BIGINT, enqueuedTime TIMESTAMP")
    got = sorted((r["message_id"], round(r["lag_seconds"], 3)) for r in
                 late_arrivals({"fleet": df}, block=3).collect())
    expected = []
    for mid, p, seq, t in rows:
        earlier = [t2 for _, p2, s2, t2 in rows if p2 == p and s2 < seq]
        if earlier and (max(earlier) - t).total_seconds() > 60:
            expected.append((mid, round((max(earlier) - t).total_seconds(), 3)))
    assert got == sorted(expected)
    positions = arrival_positions(df, block=4).collect()
    assert len(positions) == len(rows)  # copies are kept
    for p in (0, 1):
        mine = sorted(r["position"] for r in positions if r["partition"] == p)
        assert mine == list(range(len(mine)))
        by_seq = sorted((r["sequence_number"], r["position"]) for r in positions if r["partition"] == p)
        assert [s for s, _ in by_seq] == sorted(s for s, _ in by_seq)  # arrival order follows sequence
