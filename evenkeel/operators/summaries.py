"""Hourly summaries of the enriched hub, small enough to keep, from which any span is answered.

A summary holds a count and two sketches per hour and weather condition: one of the distinct cars
(HyperLogLog) and one of the efficiencies (KLL). Sketches merge: a car seen in several hours counts
once, and quantiles of a day come from its hours. The hub is read once, when an hour is summarised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sizes of the sketches: about 1.6% standard error for cars, 0.3% of the rank for quantiles.
CARS_LOG_SIZE = 12
FUEL_SIZE = 1000

SUMMARY = "hour_start TIMESTAMP, weatherCondition STRING, readings BIGINT, cars BINARY, fuel BINARY"


def hourly_summaries(readings: DataFrame) -> DataFrame:
    """One summary per UTC hour of arrival and weather condition of the readings that have an id,
    weather and efficiency.

    Readings that arrive late are summarised the same way and added to the stored table: rows of the
    same hour are merged whenever the table is read.
    """
    return (
        readings.dropna(subset=["id", "weatherCondition", "fuelEfficiencyPercentage"])
        .groupBy(F.date_trunc("hour", "enqueuedTime").alias("hour_start"), "weatherCondition")
        .agg(
            F.count(F.lit(1)).alias("readings"), F.hll_sketch_agg("id", CARS_LOG_SIZE).alias("cars"),
            F.kll_sketch_agg_float("fuelEfficiencyPercentage", FUEL_SIZE).alias("fuel"),
        )
    )


def merge_summaries(summaries: DataFrame, *by: str) -> DataFrame:
    """Summaries united by the columns ``by``: as if all their readings were summarised at once."""
    return summaries.groupBy(*by).agg(
        F.sum("readings").alias("readings"), F.hll_union_agg("cars").alias("cars"),
        F.kll_merge_agg_float("fuel", FUEL_SIZE).alias("fuel"),
    )


def rolling_fuel_report(summaries: DataFrame, hours: int = 24) -> DataFrame:
    """For every hour with readings, over that hour and the ones before it, ``hours`` in all, per
    weather condition: ``readings``, about how many distinct ``active_cars``, and about the median
    and the 90th percentile of efficiency, each an efficiency that occurs.

    Only summaries are read. Each counts in the spans of the next ``hours`` hours that exist.
    """
    merged = merge_summaries(summaries, "hour_start", "weatherCondition")
    ends = summaries.select("hour_start").distinct()
    later = F.explode(F.sequence(F.lit(0), F.lit(hours - 1)))
    spans = merged.select("*", later.alias("later")).withColumn(
        "hour_start", F.timestamp_add("HOUR", F.col("later"), F.col("hour_start")))
    return merge_summaries(spans.join(ends, "hour_start"), "hour_start", "weatherCondition").select(
        "hour_start", "weatherCondition", "readings",
        F.hll_sketch_estimate("cars").alias("active_cars"),
        F.kll_sketch_get_quantile_float("fuel", F.lit(0.5)).alias("fuel_p50"),
        F.kll_sketch_get_quantile_float("fuel", F.lit(0.9)).alias("fuel_p90"),
    )
