"""Runs of low pressure readings as incidents, one per leak instead of one alarm per reading.

A car's readings are ordered in time, but one car can send a large share of all readings, so no
task takes a whole car. Readings are cut into blocks of time; runs are found inside each block, and
a summary of every block - how it begins, how it ends, how many runs it has - tells which runs go on
in the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evenkeel.operators.telemetry import PRESSURE_THRESHOLD, accepted, is_low_pressure

#: Time span of a block. A task sorts one car's readings of one span at a time.
BLOCK = "10 minutes"


def low_pressure_incidents(
    readings: DataFrame, threshold: float = PRESSURE_THRESHOLD, *, block: str = BLOCK
) -> DataFrame:
    """One row per longest unbroken run of a car's accepted readings under ``threshold``: ``id``,
    ``incident`` (numbered from 1), ``started_at``, ``last_low_at``, ``readings``,
    ``lowest_pressure`` and ``recovered_at``, the time of the car's next reading, NULL while there
    is none.

    Readings are ordered by arrival time, then hub position, so late ones take their place in time.
    Copies of one hub position count once; producer retries have positions of their own.
    """
    cars = accepted(readings).select(
        "id", F.window("enqueuedTime", block)["start"].alias("block"), "enqueuedTime", "partition",
        "sequence_number", "tirePressure", is_low_pressure(threshold).alias("low"),
    )
    inside = Window.partitionBy("id", "block").orderBy("enqueuedTime", "partition", "sequence_number")

    def before(column: str):
        return F.lag(column).over(inside)

    copy = (before("partition") == F.col("partition")) & (
        before("sequence_number") == F.col("sequence_number"))
    single = cars.withColumn("copy", F.coalesce(copy, F.lit(False))).where(~F.col("copy"))
    starts = F.col("low") & ~F.coalesce(before("low"), F.lit(False))
    ordered = single.withColumns({
        "starts": starts, "next_low": F.lead("low").over(inside), "next_time": F.lead("enqueuedTime").over(inside),
    }).withColumn("run", F.count_if("starts").over(inside))

    # Run 0 is what comes before the first low reading. A run ends where the next reading is not low.
    runs = ordered.where("low").groupBy("id", "block", "run").agg(
        F.min("enqueuedTime").alias("first_low"), F.max("enqueuedTime").alias("last_low"),
        F.count(F.lit(1)).alias("readings"), F.min("tirePressure").alias("lowest_pressure"),
        F.max(F.when(~F.col("next_low"), F.col("next_time"))).alias("recovered"),
    )
    position = F.struct("enqueuedTime", "partition", "sequence_number")
    blocks = ordered.groupBy("id", "block").agg(
        F.min("enqueuedTime").alias("begins"), F.min_by("low", position).alias("begins_low"),
        F.max_by("low", position).alias("ends_low"), F.count_if("starts").alias("runs"),
    )
    # One short row per car and block: a car has at most one for every span of time.
    over_time = Window.partitionBy("id").orderBy("block")
    earlier = over_time.rowsBetween(Window.unboundedPreceding, -1)
    goes_on = F.col("begins_low") & F.coalesce(F.lag("ends_low").over(over_time), F.lit(False))
    linked = blocks.withColumns({
        "goes_on": goes_on.cast("int"), "next_begins": F.lead("begins").over(over_time),
        "next_begins_low": F.lead("begins_low").over(over_time),
    }).withColumn("earlier", F.coalesce(F.sum(F.col("runs") - F.col("goes_on")).over(earlier), F.lit(0)))
    after = F.when(~F.col("next_begins_low"), F.col("next_begins"))
    last = F.col("run") == F.col("runs")
    return (
        runs.join(linked, ["id", "block"])
        .withColumn("incident", F.col("earlier") + F.col("run") - F.col("goes_on"))
        .withColumn("recovered", F.coalesce("recovered", F.when(last & F.col("ends_low"), after)))
        .groupBy("id", "incident")
        .agg(
            F.min("first_low").alias("started_at"), F.max("last_low").alias("last_low_at"),
            F.sum("readings").alias("readings"), F.min("lowest_pressure").alias("lowest_pressure"),
            F.max("recovered").alias("recovered_at"),
        )
    )
