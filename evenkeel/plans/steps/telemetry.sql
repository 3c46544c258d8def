-- Decoded readings of the car hub, alarms on them, and their weather.
raw AS (
  SELECT message_id, "partition", sequence_number, CAST(enqueuedTime AS TIMESTAMP) AS enqueuedTime,
         decode(body) AS t
  FROM fleet_messages
),
valid AS (
  SELECT message_id, "partition", sequence_number, enqueuedTime,
         CASE WHEN json_valid(t) AND t NOT SIMILAR TO '.*[:,\[]\s*-?(NaN|Infinity).*' THEN t END AS v
  FROM raw
),
checked AS (
  SELECT message_id, "partition", sequence_number, enqueuedTime,
         coalesce(json_type(v) = 'OBJECT', false) AS obj,
         CASE WHEN json_type(v) = 'OBJECT' THEN v END AS t
  FROM valid
),
typed AS (
  SELECT *,
         CASE WHEN obj THEN json_type(t, '$.id') END AS t_id,
         CASE WHEN obj THEN json_type(t, '$.latitude') END AS t_lat,
         CASE WHEN obj THEN json_type(t, '$.longitude') END AS t_lon,
         CASE WHEN obj THEN json_type(t, '$.tirePressure') END AS t_tp,
         CASE WHEN obj THEN json_type(t, '$.fuelEfficiencyPercentage') END AS t_fe,
         CASE WHEN obj THEN TRY_CAST(TRY_CAST(json_extract(t, '$.tirePressure') AS DOUBLE) AS FLOAT) END AS x_tp,
         CASE WHEN obj THEN TRY_CAST(TRY_CAST(json_extract(t, '$.fuelEfficiencyPercentage') AS DOUBLE) AS FLOAT) END AS x_fe
  FROM checked
),
judged AS (
  SELECT *,
         CASE
           WHEN NOT obj THEN 'invalid_json'
           WHEN NOT (
             (t_id IS NULL OR t_id IN ('VARCHAR', 'NULL'))
             AND (t_lat IS NULL OR t_lat IN ('VARCHAR', 'NULL'))
             AND (t_lon IS NULL OR t_lon IN ('VARCHAR', 'NULL'))
             AND (t_tp IS NULL OR t_tp = 'NULL'
                  OR (t_tp IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND coalesce(isfinite(x_tp), false)))
             AND (t_fe IS NULL OR t_fe = 'NULL'
                  OR (t_fe IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND coalesce(isfinite(x_fe), false)))
           ) THEN 'wrong_type'
         END AS error
  FROM typed
),
decoded AS (
  SELECT message_id, "partition", sequence_number, enqueuedTime,
         CASE WHEN error IS NULL THEN coalesce(json_extract_string(t, '$.id'), '') END AS id,
         CASE WHEN error IS NULL THEN coalesce(json_extract_string(t, '$.latitude'), '') END AS latitude,
         CASE WHEN error IS NULL THEN coalesce(json_extract_string(t, '$.longitude'), '') END AS longitude,
         CASE WHEN error IS NULL THEN coalesce(x_tp, CAST(0 AS FLOAT)) END AS tirePressure,
         CASE WHEN error IS NULL THEN coalesce(x_fe, CAST(0 AS FLOAT)) END AS fuelEfficiencyPercentage,
         error
  FROM judged
),
accepted AS (SELECT * FROM decoded WHERE error IS NULL),
enriched AS (
  SELECT a.message_id, a."partition", a.sequence_number, a.enqueuedTime, a.id, a.latitude,
         a.longitude, a.tirePressure, a.fuelEfficiencyPercentage, w.temperature, w.weatherCondition
  FROM accepted a JOIN weather_cells w ON a.latitude = w.latitude AND a.longitude = w.longitude
),
alarms AS (
  SELECT message_id, id AS "ID", 'LowTirePressue' AS "Type", tirePressure
  FROM accepted WHERE tirePressure < CAST(2.0 AS FLOAT)
)
