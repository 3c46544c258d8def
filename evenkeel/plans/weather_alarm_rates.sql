-- after telemetry
SELECT CAST(date_trunc('hour', enqueuedTime) AS TIMESTAMP) AS hour_start, weatherCondition,
       count(*) AS readings, count(*) FILTER (WHERE tirePressure < CAST(2.0 AS FLOAT)) AS alarms,
       count(*) FILTER (WHERE tirePressure < CAST(2.0 AS FLOAT)) / count(*) AS alarm_rate
FROM enriched GROUP BY 1, 2
