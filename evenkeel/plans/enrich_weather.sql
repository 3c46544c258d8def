-- after telemetry
SELECT * FROM enriched
