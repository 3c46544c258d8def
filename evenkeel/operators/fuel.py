"""Fuel efficiency analytics on enriched readings.

Enriched hub messages are parsed leniently (a bad member nulls only itself), timed by their hub
arrival in whole seconds, and grouped into 10-second tumbling windows per weather condition.

The comparisons join each reading to the statistics of its group. The statistics table has one
row per (window, weather) - far fewer rows than readings - and is written first, so Spark knows its
size and broadcasts it while it is small; the readings are read twice then and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.functions import json as J
from evenkeel.operators.joins import materialize

#: Tumbling window of the fuel comparison.
WINDOW = "10 seconds"

#: Alarm type of a reading below its group's mean efficiency.
LOW_FUEL_TYPE = "LowFuelEfficiency"

_INT_TEXT = r"^[+-]?[0-9]+$"
_DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def _int_from_text(text: Column) -> Column:
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_INT_TEXT), trimmed.try_cast("int"))


def _float_from_text(text: Column) -> Column:
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_DECIMAL_TEXT), trimmed.try_cast("float"))


def parse_enriched(messages: DataFrame) -> DataFrame:
    """Typed readings from enriched hub messages; no row is rejected.

    ``id`` is an INT when its text (spaces trimmed) is an optional sign and digits in range;
    positions are FLOATs when their text is a decimal number; pressure and efficiency are FLOATs
    when they are JSON numbers; ``weatherCondition`` is the string. Anything else is NULL, and a
    body that is not a JSON object nulls every field. ``temperature`` is not read.
    """
    texts = messages.select(
        "message_id",
        F.date_trunc("second", F.col("enqueuedTime")).alias("enqueuedTime"),
        J.body_text(F.col("body")).alias("_text"),
    )
    parsed = J.with_variant(texts, F.col("_text"))
    strings = {"id": "$.id", "latitude": "$.latitude", "longitude": "$.longitude",
               "weatherCondition": "$.weatherCondition"}
    numbers = {"tirePressure": "$.tirePressure",
               "fuelEfficiencyPercentage": "$.fuelEfficiencyPercentage"}
    typed = J.with_member_types(parsed, "_v", "_text", {**strings, **numbers})
    v = F.col("_v")
    obj = F.col("_obj")

    def string(m: str) -> Column:
        return F.when(obj & (F.col(f"_t_{m}") == "STRING"), F.variant_get(v, strings[m], "string"))

    def number(m: str) -> Column:
        return F.when(
            obj & J.is_number_type(F.col(f"_t_{m}")), F.try_variant_get(v, numbers[m], "float")
        )

    return J.evaluate_once(typed, ["message_id", "enqueuedTime"], [
        _int_from_text(string("id")).alias("id"),
        _float_from_text(string("latitude")).alias("latitude"),
        _float_from_text(string("longitude")).alias("longitude"),
        number("tirePressure").cast("float").alias("tirePressure"),
        number("fuelEfficiencyPercentage").cast("float").alias("fuelEfficiencyPercentage"),
        string("weatherCondition").alias("weatherCondition"),
    ])


def with_window(readings: DataFrame, window: str = WINDOW) -> DataFrame:
    """Add ``window_start`` of the epoch-aligned tumbling window of ``enqueuedTime``."""
    return readings.withColumn("window_start", F.window("enqueuedTime", window).start)


def fuel_stats_by_weather(readings: DataFrame, window: str = WINDOW) -> DataFrame:
    """Mean and sample standard deviation of efficiency per window and weather condition.

    NULL weather forms its own group; the deviation is NULL for fewer than two values.
    """
    return (
        readings.groupBy(F.window("enqueuedTime", window).alias("w"), "weatherCondition")
        .agg(
            F.avg("fuelEfficiencyPercentage").alias("fuel_avg"),
            F.stddev_samp("fuelEfficiencyPercentage").alias("fuel_stddev"),
        )
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "weatherCondition",
            "fuel_avg",
            "fuel_stddev",
        )
    )


def _known_means(readings: DataFrame, window: str) -> DataFrame:
    """Group means with non-NULL weather and mean."""
    return (
        fuel_stats_by_weather(readings, window)
        .filter(F.col("weatherCondition").isNotNull() & F.col("fuel_avg").isNotNull())
        .select(
            F.col("window_start").alias("_g_start"),
            F.col("weatherCondition").alias("_g_weather"),
            "fuel_avg",
        )
    )


def _group_means(readings: DataFrame, window: str) -> DataFrame:
    """Group means with non-NULL weather and mean, computed once."""
    return materialize(_known_means(readings, window))


def _join_own_group(
    readings: DataFrame, window: str, *, means_of: DataFrame | None = None
) -> DataFrame:
    """Each reading with weather and efficiency, joined to the mean of its own group: that of
    ``readings``, or of ``means_of`` when given."""
    stats = _group_means(readings if means_of is None else means_of, window)
    facts = with_window(readings, window).filter(
        F.col("weatherCondition").isNotNull() & F.col("fuelEfficiencyPercentage").isNotNull()
    )
    cond = (facts["window_start"] == stats["_g_start"]) & (
        facts["weatherCondition"] == stats["_g_weather"]
    )
    return facts.join(stats, cond)


def _efficiency() -> Column:
    return F.col("fuelEfficiencyPercentage").cast("double")


READING_OUT = (
    "message_id", "window_start", "enqueuedTime", "id", "latitude", "longitude",
    "tirePressure", "fuelEfficiencyPercentage", "weatherCondition", "fuel_avg",
)


def fuel_above_mean(readings: DataFrame, window: str = WINDOW, scope: str = "window") -> DataFrame:
    """Readings whose efficiency is strictly above the mean of their own window and weather.

    ``scope="all_windows"`` compares each reading with every window of its weather instead
    (see :func:`fuel_above_mean_all_windows`).
    """
    if scope == "all_windows":
        return fuel_above_mean_all_windows(readings, window)
    if scope != "window":
        raise ValueError("scope must be 'window' or 'all_windows'")
    return _join_own_group(readings, window).filter(_efficiency() > F.col("fuel_avg")).select(
        *READING_OUT
    )


def readings_below_mean(readings: DataFrame, window: str = WINDOW) -> DataFrame:
    """Readings strictly below the mean of their own window and weather, with ``window_start`` and
    that mean as ``fuel_avg``."""
    return _join_own_group(readings, window).filter(_efficiency() < F.col("fuel_avg"))


def fuel_below_mean_alarms(
    readings: DataFrame, window: str = WINDOW, alarm_type: str = LOW_FUEL_TYPE
) -> DataFrame:
    """An alarm for each reading strictly below the mean of its own window and weather."""
    return readings_below_mean(readings, window).select(
        "message_id",
        F.col("id").cast("string").alias("ID"),
        F.lit(alarm_type).alias("Type"),
        "fuelEfficiencyPercentage",
        "fuel_avg",
        "window_start",
        "weatherCondition",
    )


def driver_fuel_report(
    readings: DataFrame, drivers: DataFrame, window: str = WINDOW
) -> DataFrame:
    """Per driver, over the readings of all their cars: ``readings``, the mean efficiency
    ``fuel_avg``, the mean ``expected_avg`` of what all cars reached in the same window and weather,
    and how many readings were ``above`` that.

    Readings are summed per car before cars meet their drivers, so a car that sends a large share
    of them adds one row per task.
    """
    cars = (
        _join_own_group(readings.filter(F.col("id").isNotNull()), window, means_of=readings)
        .groupBy(F.col("id").cast("string").alias("car_id"))
        .agg(
            F.count(F.lit(1)).alias("_n"), F.sum(_efficiency()).alias("_fuel"),
            F.sum("fuel_avg").alias("_expected"),
            F.count_if(_efficiency() > F.col("fuel_avg")).alias("_above"),
        )
    )
    return (
        cars.join(drivers.select("car_id", "driver_id"), "car_id")
        .groupBy("driver_id")
        .agg(
            F.sum("_n").alias("readings"), (F.sum("_fuel") / F.sum("_n")).alias("fuel_avg"),
            (F.sum("_expected") / F.sum("_n")).alias("expected_avg"), F.sum("_above").alias("above"),
        )
    )


def fuel_comparison_counts(readings: DataFrame, window: str = WINDOW) -> DataFrame:
    """Per window and weather, readings above, below and equal to the group's mean."""
    e, m = _efficiency(), F.col("fuel_avg")
    return (
        _join_own_group(readings, window)
        .groupBy("window_start", "weatherCondition")
        .agg(
            F.count(F.when(e > m, True)).alias("above"),
            F.count(F.when(e < m, True)).alias("below"),
            F.count(F.when(e == m, True)).alias("equal"),
        )
    )


def fuel_above_mean_all_windows(readings: DataFrame, window: str = WINDOW) -> DataFrame:
    """Each reading against the mean of every window sharing its weather, kept when above.

    The output grows with readings times windows. There are few weathers, so a join dealt by
    weather would leave most of the work to a few tasks. Instead every part of the readings meets
    every part of the means, both read from files written once: the number of tasks grows with the
    data, and neither side is shuffled for the join or held whole in memory. The means of an hour's
    windows travel as one row, so that only few rows of other weathers are compared in vain.
    """
    facts = materialize(
        readings.filter(
            F.col("weatherCondition").isNotNull() & F.col("fuelEfficiencyPercentage").isNotNull()
        ).select(
            "message_id", "enqueuedTime", "id", "fuelEfficiencyPercentage", "weatherCondition"
        )
    )
    hours = materialize(
        _known_means(facts, window)
        .groupBy("_g_weather", F.date_trunc("hour", "_g_start").alias("_g_hour"))
        .agg(F.collect_list(F.struct("_g_start", "fuel_avg")).alias("_g_means"))
    )
    return (
        facts.join(
            hours.hint("shuffle_replicate_nl"), facts["weatherCondition"] == hours["_g_weather"]
        )
        .select(*facts.columns, F.inline("_g_means").alias("window_start", "fuel_avg"))
        .filter(_efficiency() > F.col("fuel_avg"))
    )


def batch_fuel_mean(batch: DataFrame) -> DataFrame:
    """Mean efficiency per weather condition over one batch only, with its reading count."""
    return batch.groupBy("weatherCondition").agg(
        F.count("fuelEfficiencyPercentage").alias("readings"),
        F.avg("fuelEfficiencyPercentage").alias("fuel_avg"),
    )


def fuel_quantiles_by_weather(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of efficiency per weather condition.

    ``percentile_approx`` merges fixed-size sketches, so a dominant condition costs no more
    memory than a rare one; the rank error is at most ``1 / accuracy`` of the group.
    """
    q = F.percentile_approx("fuelEfficiencyPercentage", [0.5, 0.9], accuracy)
    return (
        readings.filter(
            F.col("weatherCondition").isNotNull() & F.col("fuelEfficiencyPercentage").isNotNull()
        )
        .groupBy("weatherCondition")
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
        .select(
            "weatherCondition",
            "readings",
            F.col("_q")[0].cast("float").alias("fuel_p50"),
            F.col("_q")[1].cast("float").alias("fuel_p90"),
        )
    )


def hourly_active_cars(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Readings and approximate distinct cars per UTC hour and weather condition.

    HyperLogLog++ sketches (relative standard deviation ``rsd``) merge across tasks, so no
    car id list is ever gathered in one place.
    """
    return (
        readings.filter(F.col("id").isNotNull() & F.col("weatherCondition").isNotNull())
        .groupBy(F.date_trunc("hour", "enqueuedTime").alias("hour_start"), "weatherCondition")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.approx_count_distinct("id", rsd).alias("active_cars"),
        )
    )
