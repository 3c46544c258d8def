-- after telemetry
SELECT d.driver_id, CAST(a.enqueuedTime AS DATE) AS day, count(*) AS alarms,
       count(DISTINCT a.id) AS cars, min(a.tirePressure) AS lowest_pressure
FROM accepted a JOIN car_drivers d ON a.id = d.car_id
WHERE a.tirePressure < CAST(2.0 AS FLOAT)
GROUP BY d.driver_id, CAST(a.enqueuedTime AS DATE)
