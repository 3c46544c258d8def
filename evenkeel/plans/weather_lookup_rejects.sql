-- after telemetry
SELECT a.message_id, a."partition", a.sequence_number, a.id, a.latitude, a.longitude, 'no_weather' AS error
FROM accepted a WHERE NOT EXISTS (SELECT 1 FROM weather_cells w WHERE w.latitude = a.latitude AND w.longitude = a.longitude)
