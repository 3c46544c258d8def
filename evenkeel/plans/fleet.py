"""Fleet jobs over a folder of tables: each takes ``(spark, tables)`` and returns a DataFrame.

``tables`` is a folder holding ``fleet_messages``, ``enriched_messages``, ``weather_cells`` and
``car_drivers`` as Parquet datasets.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.operators import fuel, incidents, lookup, summaries, telemetry
from evenkeel.operators.arrivals import hub_redeliveries as _hub_redeliveries
from evenkeel.operators.arrivals import late_arrivals as _late_arrivals
from evenkeel.operators.joins import materialize
from evenkeel.plans.workspace import run_folder
from evenkeel.sinks.messages import publish_json, publish_records, write_table
from evenkeel.sources.hub import read_messages, read_stored_hub
from evenkeel.sources.tables import read_table


def _decoded(spark: SparkSession, tables: str) -> DataFrame:
    return telemetry.decode_telemetry(read_table(spark, tables, "fleet_messages"))


def _enriched_readings(spark: SparkSession, tables: str) -> DataFrame:
    return fuel.parse_enriched(read_table(spark, tables, "enriched_messages"))


# --- sensor handler steps -------------------------------------------------------------------


def decode_telemetry(spark: SparkSession, tables: str) -> DataFrame:
    """Every fleet hub message strictly decoded, or kept with its rejection reason."""
    return _decoded(spark, tables)


def low_pressure_alarms(spark: SparkSession, tables: str) -> DataFrame:
    """One alarm per accepted reading with pressure under 2.0 bar."""
    return telemetry.low_pressure_alarms(_decoded(spark, tables))


def _published(messages: DataFrame, output: str) -> DataFrame:
    """Write messages to a new folder of this output and return the same rows."""
    messages = materialize(messages)
    publish_json(messages, run_folder(messages.sparkSession, output))
    return messages


def alarm_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Low pressure alarms as keyless ``{"ID","Type"}`` JSON messages, written to the alarm
    output and returned."""
    return _published(telemetry.alarm_messages(low_pressure_alarms(spark, tables)), "alarms")


def enrich_weather(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted readings with the weather of their exact position."""
    return telemetry.enrich_weather(
        _decoded(spark, tables), read_table(spark, tables, "weather_cells")
    )


def weather_lookup_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted readings whose position has no weather."""
    return telemetry.weather_lookup_rejects(
        _decoded(spark, tables), read_table(spark, tables, "weather_cells")
    )


def enrich_driver(spark: SparkSession, tables: str) -> DataFrame:
    """Weather-enriched readings with their car's driver."""
    return telemetry.enrich_driver(
        enrich_weather(spark, tables), read_table(spark, tables, "car_drivers")
    )


def enriched_reading_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Enriched readings as JSON messages, written to the enriched output and returned."""
    return _published(
        telemetry.enriched_reading_messages(enrich_driver(spark, tables)), "enriched-readings"
    )


def alarms_with_driver(spark: SparkSession, tables: str) -> DataFrame:
    """Alarms with their pressure and the car's driver."""
    return telemetry.alarms_with_driver(
        low_pressure_alarms(spark, tables), read_table(spark, tables, "car_drivers")
    )


def car_alarm_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted readings and alarms per car id text."""
    return telemetry.car_alarm_counts(_decoded(spark, tables))


def cars_without_driver(spark: SparkSession, tables: str) -> DataFrame:
    """Car ids with accepted readings but no driver."""
    return telemetry.cars_without_driver(
        _decoded(spark, tables), read_table(spark, tables, "car_drivers")
    )


def enrich_via_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted readings with the weather a service replies for their position; the service here
    is the table of stored replies. A failed call or bad reply fails only its readings."""
    readings = telemetry.accepted(_decoded(spark, tables)).withColumn(
        "position", F.concat("latitude", F.lit(","), "longitude")
    )
    found = lookup.enrich_via_lookup(
        readings, ["position"], lookup.stored_replies(read_table(spark, tables, "weather_replies")),
        {"temperature": "bigint", "weatherCondition": "string"},
    )
    return found.select(
        "message_id", "partition", "sequence_number", "id", "latitude", "longitude",
        "temperature", "weatherCondition", "error",
    )


def late_arrivals(spark: SparkSession, tables: str) -> DataFrame:
    """Messages enqueued over a minute behind an earlier arrival in their partition."""
    return _late_arrivals(
        {
            "fleet": read_table(spark, tables, "fleet_messages", spread_rows=False),
            "enriched": read_table(spark, tables, "enriched_messages", spread_rows=False),
        }
    )


def hub_redeliveries(spark: SparkSession, tables: str) -> DataFrame:
    """Messages of either hub delivered more than once."""
    return _hub_redeliveries(
        {
            "fleet": read_table(spark, tables, "fleet_messages", spread_rows=False),
            "enriched": read_table(spark, tables, "enriched_messages", spread_rows=False),
        }
    )


def driver_alarm_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Low pressure alarms per driver and day, with the cars involved."""
    alarms = telemetry.accepted(_decoded(spark, tables)).filter(telemetry.is_low_pressure()).select(
        "message_id", F.col("id").alias("ID"), "tirePressure", "enqueuedTime"
    )
    return telemetry.driver_alarm_summary(
        telemetry.with_driver(alarms, read_table(spark, tables, "car_drivers"), id_col="ID")
    )


def low_pressure_incidents(spark: SparkSession, tables: str) -> DataFrame:
    """Unbroken runs of low pressure readings per car: one row per leak, with its recovery."""
    return incidents.low_pressure_incidents(_decoded(spark, tables))


def weather_alarm_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Alarm share of enriched readings per hour and weather condition."""
    return telemetry.weather_alarm_rates(enrich_weather(spark, tables))


# --- analytics job steps --------------------------------------------------------------------


def parse_enriched(spark: SparkSession, tables: str) -> DataFrame:
    """Enriched hub messages parsed leniently, timed to the second."""
    return _enriched_readings(spark, tables)


def fuel_stats_by_weather(spark: SparkSession, tables: str) -> DataFrame:
    """Fuel efficiency mean and deviation per 10-second window and weather."""
    return fuel.fuel_stats_by_weather(_enriched_readings(spark, tables))


def fuel_above_mean(spark: SparkSession, tables: str) -> DataFrame:
    """Readings above the mean of their own window and weather."""
    return fuel.fuel_above_mean(_enriched_readings(spark, tables))


def fuel_above_mean_all_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Each reading against the mean of every window of its weather."""
    return fuel.fuel_above_mean_all_windows(_enriched_readings(spark, tables))


def fuel_below_mean_alarms(spark: SparkSession, tables: str) -> DataFrame:
    """Low fuel efficiency alarms: readings below their group's mean."""
    return fuel.fuel_below_mean_alarms(_enriched_readings(spark, tables))


def fuel_comparison_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Readings above, below and equal to the mean, per window and weather."""
    return fuel.fuel_comparison_counts(_enriched_readings(spark, tables))


def fuel_quantiles_by_weather(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median and 90th percentile of efficiency per weather."""
    return fuel.fuel_quantiles_by_weather(_enriched_readings(spark, tables))


def hourly_active_cars(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate distinct cars per hour and weather condition."""
    return fuel.hourly_active_cars(_enriched_readings(spark, tables))


def driver_fuel_report(spark: SparkSession, tables: str) -> DataFrame:
    """Each driver's fuel efficiency against what all cars reached in the same conditions."""
    return fuel.driver_fuel_report(
        _enriched_readings(spark, tables), read_table(spark, tables, "car_drivers")
    )


def summarise_hours(readings: DataFrame, path: str) -> None:
    """Add the hourly summaries of ``readings`` to the table at ``path``. Call it for readings that
    arrive late as well; each reading must be added once."""
    write_table(summaries.hourly_summaries(readings), path, mode="append")


def rolling_day_fuel_report(
    spark: SparkSession, tables: str, path: str | None = None, hours: int = 24
) -> DataFrame:
    """Active cars and efficiency quantiles of the last ``hours`` hours, every hour. The hub is
    summarised by the hour in a new table (at ``path`` when given), which alone is read for it."""
    path = path or run_folder(spark, "hourly-summaries")
    summarise_hours(_enriched_readings(spark, tables), path)
    stored = spark.read.schema(summaries.SUMMARY).parquet(path)
    return summaries.rolling_fuel_report(stored, hours)



# --- the sensor handler as one job ----------------------------------------------------------


@dataclass(frozen=True)
class SensorOutputs:
    """Where the sensor handler writes: per-message results and the three outputs.

    Each is a folder. With ``broker``, the options of a Kafka connection, ``alarms`` and
    ``enriched`` are topics instead.
    """

    handled: str
    alarms: str
    enriched: str
    rejects: str
    broker: Mapping[str, str] | None = None

    def publish(self, messages: DataFrame, to: str) -> None:
        """Write messages to one of the message outputs."""
        if self.broker is None:
            publish_json(messages, to)
        else:
            publish_json(messages, format="kafka", options={**self.broker, "topic": to})

    @classmethod
    def under(cls, folder: str) -> SensorOutputs:
        names = ("handled", "alarms", "enriched", "rejects")
        return cls(*(os.path.join(folder, n) for n in names))


HANDLER_COLUMNS = ("message_id", "partition", "sequence_number", "outcome", "alarm", "error")


def handle_messages(
    messages: DataFrame,
    weather: DataFrame,
    drivers: DataFrame,
    *,
    threshold: float = telemetry.PRESSURE_THRESHOLD,
    weather_checked: bool = False,
) -> DataFrame:
    """Decode, alarm and enrich every message: one row per message with ``outcome``
    (``rejected``, ``no_weather`` or ``enriched``), ``alarm``, ``error`` and the enriched fields.

    Weather and drivers are lookups: Spark broadcasts them while they are small, and the messages
    are not shuffled then.
    """
    decoded = telemetry.decode_telemetry(messages)
    with_lookups = telemetry.with_driver(
        telemetry.with_weather(decoded, weather, checked=weather_checked), drivers,
    )
    rejected = F.col("error").isNotNull()
    outcome = (
        F.when(rejected, F.lit("rejected"))
        .when(~F.col("has_weather"), F.lit("no_weather"))
        .otherwise(F.lit("enriched"))
    )
    alarm = F.coalesce(~rejected & telemetry.is_low_pressure(threshold), F.lit(False))
    return with_lookups.select(
        *telemetry.HUB_COLUMNS,
        *telemetry.READING_COLUMNS,
        "temperature",
        "weatherCondition",
        "driver_id",
        outcome.alias("outcome"),
        alarm.alias("alarm"),
        F.coalesce(F.col("error"), F.when(outcome == "no_weather", F.lit("no_weather"))).alias(
            "error"
        ),
    )


def write_sensor_outputs(handled: DataFrame, outputs: SensorOutputs) -> None:
    """Write the alarm, enriched and rejects outputs from the written per-message table."""
    alarms = handled.filter(F.col("alarm")).select(
        "message_id", F.col("id").alias("ID"), F.lit(telemetry.LOW_PRESSURE_TYPE).alias("Type"),
        "tirePressure",
    )
    outputs.publish(telemetry.alarm_messages(alarms), outputs.alarms)
    enriched = handled.filter(F.col("outcome") == "enriched")
    outputs.publish(telemetry.enriched_reading_messages(enriched), outputs.enriched)
    write_table(
        handled.filter(F.col("outcome") == "no_weather").select(
            "message_id", "partition", "sequence_number", "id", "latitude", "longitude", "error"
        ),
        outputs.rejects,
    )


def run_sensor_handler(
    messages: DataFrame,
    weather: DataFrame,
    drivers: DataFrame,
    outputs: SensorOutputs,
    *,
    threshold: float = telemetry.PRESSURE_THRESHOLD,
    weather_checked: bool = False,
) -> DataFrame:
    """Run the sensor handler: check the weather table, handle every message once, write the
    per-message table, then the three outputs from it. Returns the per-message results.

    Writing the handled table first cuts the lineage: the outputs read it back instead of
    decoding again, and an executor lost during the output writes costs only a re-read.
    """
    if not weather_checked:
        telemetry.check_weather_cells(weather)
    handled = handle_messages(
        messages, weather, drivers, threshold=threshold, weather_checked=True,
    )
    write_table(handled, outputs.handled)
    written = messages.sparkSession.read.parquet(outputs.handled)
    write_sensor_outputs(written, outputs)
    return written.select(*HANDLER_COLUMNS)


def fleet_sensor_handler(spark: SparkSession, tables: str) -> DataFrame:
    outputs = SensorOutputs.under(run_folder(spark, "fleet_sensor_handler"))
    return run_sensor_handler(
        read_table(spark, tables, "fleet_messages"),
        read_table(spark, tables, "weather_cells"),
        read_table(spark, tables, "car_drivers"),
        outputs,
    )


# --- both jobs, linked by the enriched hub --------------------------------------------------


@dataclass(frozen=True)
class DetectionOutputs:
    """Where alarm detection writes: per-message results, the enriched hub, readings set aside, the
    alarms as a table, and the alarm hub. Each is a folder that does not exist yet; with ``broker``,
    the options of a Kafka connection, ``enriched`` and ``messages`` are topics."""

    handled: str
    enriched: str
    rejects: str
    alarms: str
    messages: str
    broker: Mapping[str, str] | None = None

    @classmethod
    def under(cls, folder: str) -> DetectionOutputs:
        names = ("handled", "enriched", "rejects", "alarms", "messages")
        return cls(*(os.path.join(folder, n) for n in names))


def detect_alarms(
    messages: DataFrame,
    weather: DataFrame,
    drivers: DataFrame,
    outputs: DetectionOutputs,
    *,
    threshold: float = telemetry.PRESSURE_THRESHOLD,
    window: str = fuel.WINDOW,
) -> DataFrame:
    """From raw car messages to both kinds of alarm: ``message_id``, ``Type``, ``ID``,
    ``enqueuedTime`` (whole seconds), ``value`` and the ``threshold`` it is below.

    The sensor handler alarms on low pressure and publishes enriched readings to the enriched hub,
    with the id and time of their reading as headers. The analytics job reads that hub, whatever
    else it holds, and alarms on efficiency below the mean of the same window and weather. Messages
    that were rejected or have no weather are set aside; the latter can still raise a pressure
    alarm. All alarms are written as a table, and as messages to the alarm hub.
    """
    spark = messages.sparkSession
    telemetry.check_weather_cells(weather)
    write_table(
        handle_messages(messages, weather, drivers, threshold=threshold, weather_checked=True),
        outputs.handled, mode="errorifexists",
    )
    handled = spark.read.parquet(outputs.handled)
    enriched = F.col("outcome") == "enriched"
    write_table(
        handled.filter(~enriched).select(*telemetry.HUB_COLUMNS, "id", "latitude", "longitude", "error"),
        outputs.rejects, mode="errorifexists",
    )
    published = telemetry.enriched_reading_messages(handled.filter(enriched), telemetry.HUB_COLUMNS)
    publish_records(published, outputs.enriched, broker=outputs.broker)

    if outputs.broker is None:
        hub = read_stored_hub(spark, outputs.enriched)
    else:
        hub = read_messages(spark, "kafka", {**outputs.broker, "subscribe": outputs.enriched})
    thirsty = fuel.readings_below_mean(fuel.parse_enriched(hub), window)
    alarms = handled.filter("alarm").select(
        "message_id", F.lit(telemetry.LOW_PRESSURE_TYPE).alias("Type"), F.col("id").alias("ID"),
        F.date_trunc("second", "enqueuedTime").alias("enqueuedTime"),
        F.col("tirePressure").alias("value"), F.lit(threshold).cast("double").alias("threshold"),
    ).unionByName(thirsty.select(
        "message_id", F.lit(fuel.LOW_FUEL_TYPE).alias("Type"), F.col("id").cast("string").alias("ID"),
        "enqueuedTime", F.col("fuelEfficiencyPercentage").alias("value"), F.col("fuel_avg").alias("threshold"),
    ))
    write_table(alarms, outputs.alarms, mode="errorifexists")
    written = spark.read.parquet(outputs.alarms)
    if outputs.broker is None:
        publish_json(telemetry.alarm_messages(written), outputs.messages, mode="errorifexists")
    else:
        publish_json(telemetry.alarm_messages(written), format="kafka",
                     options={**outputs.broker, "topic": outputs.messages})
    return written


def fleet_alarm_detection(spark: SparkSession, tables: str) -> DataFrame:
    """The whole fleet scenario: low pressure and low fuel efficiency alarms from raw messages."""
    return detect_alarms(
        read_table(spark, tables, "fleet_messages"), read_table(spark, tables, "weather_cells"),
        read_table(spark, tables, "car_drivers"),
        DetectionOutputs.under(run_folder(spark, "fleet_alarm_detection")),
    )
