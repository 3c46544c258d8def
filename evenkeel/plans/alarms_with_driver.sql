-- after telemetry
SELECT a.*, d.driver_id FROM alarms a LEFT JOIN car_drivers d ON a."ID" = d.car_id
