-- after telemetry
SELECT e.*, d.driver_id FROM enriched e LEFT JOIN car_drivers d ON e.id = d.car_id
