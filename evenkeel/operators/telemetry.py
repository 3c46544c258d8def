"""Car telemetry: strict decoding, low pressure alarms, weather and driver lookups.

Each reading is one hub message whose body is a JSON object
``{"id", "latitude", "longitude", "tirePressure", "fuelEfficiencyPercentage"}``. Decoding is
strict, like a typed struct: a body that is not a JSON object, or a member of the wrong type,
rejects the reading, which stays in the output with a reason. Absent or null members decode to
``""`` and ``0.0``, so a reading without a pressure raises an alarm.

Alarms never depend on the lookups; weather and driver lookups never drop or repeat a reading.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.functions import json as J
from evenkeel.operators.joins import ensure_unique

#: Alarm type of a low tire pressure reading, spelt as consumers of the alarm hub expect it.
LOW_PRESSURE_TYPE = "LowTirePressue"

#: Pressure (bar) under which a reading raises an alarm.
PRESSURE_THRESHOLD = 2.0

STRING_MEMBERS = ("id", "latitude", "longitude")
NUMBER_MEMBERS = ("tirePressure", "fuelEfficiencyPercentage")

HUB_COLUMNS = ("message_id", "partition", "sequence_number", "enqueuedTime")
READING_COLUMNS = ("id", "latitude", "longitude", "tirePressure", "fuelEfficiencyPercentage")


def accepted(readings: DataFrame) -> DataFrame:
    """Readings that decoded without error."""
    return readings.filter(F.col("error").isNull())


def decode_telemetry(messages: DataFrame, *, missing: str = "zero") -> DataFrame:
    """Strictly decode hub messages into typed readings, one row per message.

    ``error`` is ``invalid_json`` when the body is not a JSON object, ``wrong_type`` when a
    member has the wrong type (or a number does not fit a 32-bit float); the decoded fields are
    then NULL. ``missing="null"`` keeps absent members NULL instead of ``""``/``0.0``.
    """
    if missing not in ("zero", "null"):
        raise ValueError("missing must be 'zero' or 'null'")
    texts = messages.select(*HUB_COLUMNS, J.body_text(F.col("body")).alias("_text"))
    parsed = J.with_variant(texts, F.col("_text"))
    members = {m: f"$.{m}" for m in (*STRING_MEMBERS, *NUMBER_MEMBERS)}
    typed = J.with_member_types(parsed, "_v", "_text", members)
    v = F.col("_v")

    def t(m: str) -> Column:
        return F.col(f"_t_{m}")

    numbers = {
        m: F.when(J.is_number_type(t(m)), F.try_variant_get(v, f"$.{m}", "float"))
        for m in NUMBER_MEMBERS
    }
    strings = {
        m: F.when(t(m) == "STRING", F.variant_get(v, f"$.{m}", "string")) for m in STRING_MEMBERS
    }
    valued = typed.select(
        *HUB_COLUMNS, "_obj", *[f"_t_{m}" for m in members],
        *[c.alias(f"_x_{m}") for m, c in {**strings, **numbers}.items()],
    )

    def absent(m: str) -> Column:
        return t(m).isNull() | (t(m) == "VOID")

    def x(m: str) -> Column:
        return F.col(f"_x_{m}")

    types_ok = F.lit(True)
    for m in STRING_MEMBERS:
        types_ok = types_ok & (absent(m) | (t(m) == "STRING"))
    for m in NUMBER_MEMBERS:
        finite = x(m).isNotNull() & ~F.isnan(x(m)) & (F.abs(x(m)) < float("inf"))
        types_ok = types_ok & (absent(m) | finite)
    checked = valued.withColumn(
        "error",
        F.when(~F.col("_obj"), F.lit("invalid_json")).when(~types_ok, F.lit("wrong_type")),
    )
    ok = F.col("error").isNull()

    def field(m: str, default: Column) -> Column:
        value = F.coalesce(x(m), default) if missing == "zero" else x(m)
        return F.when(ok, value)

    return J.evaluate_once(
        checked,
        HUB_COLUMNS,
        [
            *[field(m, F.lit("")).alias(m) for m in STRING_MEMBERS],
            *[field(m, F.lit(0.0).cast("float")).cast("float").alias(m) for m in NUMBER_MEMBERS],
            F.col("error"),
        ],
    )


def is_low_pressure(threshold: float = PRESSURE_THRESHOLD) -> Column:
    """Pressure strictly under ``threshold``, compared as 32-bit floats."""
    return F.col("tirePressure") < F.lit(threshold).cast("float")


def low_pressure_alarms(
    readings: DataFrame,
    threshold: float = PRESSURE_THRESHOLD,
    alarm_type: str = LOW_PRESSURE_TYPE,
) -> DataFrame:
    """One alarm per accepted reading under the threshold; repeats are not suppressed."""
    return accepted(readings).filter(is_low_pressure(threshold)).select(
        "message_id",
        F.col("id").alias("ID"),
        F.lit(alarm_type).alias("Type"),
        "tirePressure",
    )


def alarm_messages(alarms: DataFrame) -> DataFrame:
    """Each alarm as a compact JSON message ``{"ID":...,"Type":...}`` with no key."""
    return alarms.select(
        "message_id",
        F.to_json(F.struct(F.col("ID").alias("ID"), F.col("Type").alias("Type"))).alias("value"),
    )


def check_weather_cells(weather: DataFrame) -> None:
    """Fail when a position has more than one weather row."""
    ensure_unique(weather, ["latitude", "longitude"], "weather cells")


def _weather_lookup(weather: DataFrame) -> DataFrame:
    return weather.select(
        F.col("latitude").alias("_w_lat"),
        F.col("longitude").alias("_w_lon"),
        "temperature",
        "weatherCondition",
    )


def _weather_condition(readings: DataFrame, lookup: DataFrame) -> Column:
    return (readings["latitude"] == lookup["_w_lat"]) & (readings["longitude"] == lookup["_w_lon"])


def with_weather(
    readings: DataFrame, weather: DataFrame, *, checked: bool = False
) -> DataFrame:
    """Left-join every reading to the weather of its exact position text.

    Adds ``temperature``, ``weatherCondition`` and ``has_weather``; checks first that the weather
    table has one row per position, unless the caller has ``checked`` that already.
    """
    if not checked:
        check_weather_cells(weather)
    lookup = _weather_lookup(weather).withColumn("_w_hit", F.lit(True))
    base = readings.drop("temperature", "weatherCondition")
    joined = base.join(lookup, _weather_condition(base, lookup), "left")
    return joined.withColumn("has_weather", F.coalesce(F.col("_w_hit"), F.lit(False))).drop(
        "_w_lat", "_w_lon", "_w_hit"
    )


ENRICHED_COLUMNS = (*HUB_COLUMNS, *READING_COLUMNS, "temperature", "weatherCondition")


def enrich_weather(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Accepted readings whose position has weather, with its temperature and condition."""
    return (
        with_weather(accepted(readings), weather)
        .filter(F.col("has_weather"))
        .select(*ENRICHED_COLUMNS)
    )


def weather_lookup_rejects(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Accepted readings whose position has no weather: the failed lookups."""
    return (
        with_weather(accepted(readings), weather)
        .filter(~F.col("has_weather"))
        .select(
            "message_id", "partition", "sequence_number", "id", "latitude", "longitude",
            F.lit("no_weather").alias("error"),
        )
    )


def with_driver(readings: DataFrame, drivers: DataFrame, *, id_col: str = "id") -> DataFrame:
    """Add ``driver_id`` of the car whose ``car_id`` equals the reading's id text exactly."""
    lookup = drivers.select(F.col("car_id").alias("_d_car"), "driver_id")
    return readings.join(lookup, readings[id_col] == lookup["_d_car"], "left").drop("_d_car")


def enrich_driver(enriched: DataFrame, drivers: DataFrame) -> DataFrame:
    """Weather-enriched readings with the driver of each car, NULL when the car has none."""
    return with_driver(enriched, drivers).select(*ENRICHED_COLUMNS, "driver_id")


def enriched_reading_messages(
    enriched: DataFrame, keep: Sequence[str] = ("message_id",)
) -> DataFrame:
    """Each enriched reading as one JSON message, next to the columns in ``keep``; ``driver_id`` is
    omitted when NULL."""
    payload = F.struct(
        "id", "latitude", "longitude", "tirePressure", "fuelEfficiencyPercentage",
        "temperature", "weatherCondition", "driver_id",
    )
    return enriched.select(*keep, F.to_json(payload).alias("value"))


def alarms_with_driver(alarms: DataFrame, drivers: DataFrame) -> DataFrame:
    """Alarms with the pressure and the driver of the car."""
    return with_driver(alarms, drivers, id_col="ID").select(
        "message_id", "ID", "Type", "tirePressure", "driver_id"
    )


def car_alarm_counts(readings: DataFrame, threshold: float = PRESSURE_THRESHOLD) -> DataFrame:
    """Accepted readings and alarms per car id text.

    Partial aggregation runs before the shuffle, so a car sending a large share of the readings
    adds one row per task to it.
    """
    return accepted(readings).groupBy("id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(is_low_pressure(threshold), True)).alias("alarms"),
    )


def cars_without_driver(readings: DataFrame, drivers: DataFrame) -> DataFrame:
    """Car ids with accepted readings and no driver, with their number of readings.

    Readings are counted per id first; only the distinct ids meet the driver table.
    """
    per_car = accepted(readings).groupBy("id").agg(F.count(F.lit(1)).alias("readings"))
    lookup = drivers.select(F.col("car_id").alias("_d_car"))
    return per_car.join(lookup, per_car["id"] == lookup["_d_car"], "left_anti").select(
        "id", "readings"
    )


def weather_alarm_rates(handled: DataFrame) -> DataFrame:
    """Per UTC hour and weather condition of the enriched readings: readings, low pressure
    alarms among them, and their share."""
    enriched = handled.filter(F.col("outcome") == "enriched") if "outcome" in handled.columns \
        else handled
    return (
        enriched.groupBy(F.date_trunc("hour", "enqueuedTime").alias("hour_start"), "weatherCondition")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count(F.when(is_low_pressure(), True)).alias("alarms"),
        )
        .withColumn("alarm_rate", F.col("alarms") / F.col("readings"))
    )


def driver_alarm_summary(alarms_with_drivers: DataFrame) -> DataFrame:
    """Low pressure alarms per driver and UTC day: alarms, distinct cars and the lowest
    pressure. ``alarms_with_drivers`` carries ``enqueuedTime`` next to the alarm columns; alarms
    of cars without a driver are left out."""
    return (
        alarms_with_drivers.filter(F.col("driver_id").isNotNull())
        .groupBy("driver_id", F.to_date("enqueuedTime").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("alarms"),
            F.countDistinct("ID").alias("cars"),
            F.min("tirePressure").alias("lowest_pressure"),
        )
    )
