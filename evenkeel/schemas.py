"""Declared schemas of the input tables. Nothing is ever inferred."""

from __future__ import annotations

#: Raw hub message: the body is the producer's bytes, untouched.
HUB_MESSAGE = (
    "message_id BIGINT, partition INT, sequence_number BIGINT, enqueuedTime TIMESTAMP, body BINARY"
)

#: Weather per grid position (positions as text, matched exactly).
WEATHER_CELLS = (
    "cell_id BIGINT, latitude STRING, longitude STRING, temperature BIGINT, weatherCondition STRING"
)

#: What a weather service replied per position (``latitude,longitude`` as text).
WEATHER_REPLIES = "position STRING, status INT, body STRING"

#: Driver assigned to each car.
CAR_DRIVERS = "car_id STRING, driver_id STRING, driver_name STRING, assigned_at TIMESTAMP"

#: Bodies posted to the notification hook.
SNS_POSTS = "post_id BIGINT, received_at TIMESTAMP, body STRING"

#: Storage CloudEvents: ``ce_type`` is set for structured-mode deliveries.
CLOUD_EVENTS = "message_id BIGINT, ce_type STRING, received_at TIMESTAMP, body STRING"

#: Stored objects, keyed by location.
STORED_OBJECTS = (
    "location STRING, content BINARY, content_type STRING, last_modified TIMESTAMP"
)

#: A text file as numbered lines.
TEXT_LINES = "line_no BIGINT, line STRING"

TABLES = {
    "fleet_messages": HUB_MESSAGE,
    "enriched_messages": HUB_MESSAGE,
    "weather_cells": WEATHER_CELLS,
    "weather_replies": WEATHER_REPLIES,
    "car_drivers": CAR_DRIVERS,
    "sns_posts": SNS_POSTS,
    "cloud_events": CLOUD_EVENTS,
    "stored_objects": STORED_OBJECTS,
    "label_lines": TEXT_LINES,
    "class_map_lines": TEXT_LINES,
}
