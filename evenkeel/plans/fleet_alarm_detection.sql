-- after telemetry
, published AS (
  SELECT message_id, date_trunc('second', enqueuedTime) AS enqueuedTime, weatherCondition, fuelEfficiencyPercentage,
         CASE WHEN regexp_full_match(trim(id, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id, ' ') AS INTEGER) END AS id
  FROM enriched
),
compared AS (
  SELECT *, avg(CAST(fuelEfficiencyPercentage AS DOUBLE)) OVER (
           PARTITION BY weatherCondition, floor(epoch(enqueuedTime) / 10)) AS fuel_avg
  FROM published
)
SELECT message_id, 'LowTirePressue' AS "Type", id AS "ID", date_trunc('second', enqueuedTime) AS enqueuedTime,
       tirePressure AS value, CAST(2.0 AS DOUBLE) AS threshold
FROM accepted WHERE tirePressure < CAST(2.0 AS FLOAT)
UNION ALL
SELECT message_id, 'LowFuelEfficiency', CAST(id AS VARCHAR), enqueuedTime, fuelEfficiencyPercentage, fuel_avg
FROM compared WHERE CAST(fuelEfficiencyPercentage AS DOUBLE) < fuel_avg
