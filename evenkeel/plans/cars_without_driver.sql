-- after telemetry
SELECT id, count(*) AS readings FROM accepted a WHERE NOT EXISTS (SELECT 1 FROM car_drivers d WHERE d.car_id = a.id) GROUP BY id
