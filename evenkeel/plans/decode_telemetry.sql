-- after telemetry
SELECT * FROM decoded
