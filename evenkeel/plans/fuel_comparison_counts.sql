-- after fuel
SELECT window_start, weatherCondition,
       count(*) FILTER (WHERE CAST(fuelEfficiencyPercentage AS DOUBLE) > fuel_avg) AS above,
       count(*) FILTER (WHERE CAST(fuelEfficiencyPercentage AS DOUBLE) < fuel_avg) AS below,
       count(*) FILTER (WHERE CAST(fuelEfficiencyPercentage AS DOUBLE) = fuel_avg) AS equal
FROM joined GROUP BY window_start, weatherCondition
