-- after fuel
SELECT d.driver_id, count(*) AS readings, avg(CAST(fuelEfficiencyPercentage AS DOUBLE)) AS fuel_avg,
       avg(j.fuel_avg) AS expected_avg,
       count(*) FILTER (WHERE CAST(fuelEfficiencyPercentage AS DOUBLE) > j.fuel_avg) AS above
FROM joined j JOIN car_drivers d ON CAST(j.id AS VARCHAR) = d.car_id GROUP BY d.driver_id
