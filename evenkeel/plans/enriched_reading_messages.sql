-- after telemetry
SELECT e.message_id,
       '{"id":' || to_json(e.id) || ',"latitude":' || to_json(e.latitude) || ',"longitude":' || to_json(e.longitude)
       || ',"tirePressure":' || CAST(e.tirePressure AS VARCHAR)
       || ',"fuelEfficiencyPercentage":' || CAST(e.fuelEfficiencyPercentage AS VARCHAR)
       || ',"temperature":' || CAST(e.temperature AS VARCHAR)
       || ',"weatherCondition":' || to_json(e.weatherCondition)
       || CASE WHEN d.driver_id IS NULL THEN '' ELSE ',"driver_id":' || to_json(d.driver_id) END || '}' AS value
FROM enriched e LEFT JOIN car_drivers d ON e.id = d.car_id
