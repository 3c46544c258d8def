-- after telemetry
SELECT id, count(*) AS readings, count(*) FILTER (WHERE tirePressure < CAST(2.0 AS FLOAT)) AS alarms FROM accepted GROUP BY id
