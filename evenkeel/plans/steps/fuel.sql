-- Readings of the enriched hub and the means of their windows.
raw AS (
  SELECT message_id, CAST(date_trunc('second', CAST(enqueuedTime AS TIMESTAMP)) AS TIMESTAMP) AS enqueuedTime,
         decode(body) AS t
  FROM enriched_messages
),
valid AS (
  SELECT message_id, enqueuedTime,
         CASE WHEN json_valid(t) AND t NOT SIMILAR TO '.*[:,\[]\s*-?(NaN|Infinity).*' THEN t END AS v
  FROM raw
),
checked AS (
  SELECT message_id, enqueuedTime, coalesce(json_type(v) = 'OBJECT', false) AS obj,
         CASE WHEN json_type(v) = 'OBJECT' THEN v END AS t
  FROM valid
),
strs AS (
  SELECT message_id, enqueuedTime, obj, t,
         CASE WHEN obj AND json_type(t, '$.id') = 'VARCHAR' THEN trim(json_extract_string(t, '$.id'), ' ') END AS s_id,
         CASE WHEN obj AND json_type(t, '$.latitude') = 'VARCHAR' THEN trim(json_extract_string(t, '$.latitude'), ' ') END AS s_lat,
         CASE WHEN obj AND json_type(t, '$.longitude') = 'VARCHAR' THEN trim(json_extract_string(t, '$.longitude'), ' ') END AS s_lon
  FROM checked
),
parsed AS (
  SELECT message_id, enqueuedTime,
         CASE WHEN regexp_full_match(s_id, '[+-]?[0-9]+') THEN TRY_CAST(s_id AS INTEGER) END AS id,
         CASE WHEN regexp_full_match(s_lat, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(s_lat AS FLOAT) END AS latitude,
         CASE WHEN regexp_full_match(s_lon, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(s_lon AS FLOAT) END AS longitude,
         CASE WHEN obj AND json_type(t, '$.tirePressure') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              THEN TRY_CAST(TRY_CAST(json_extract(t, '$.tirePressure') AS DOUBLE) AS FLOAT) END AS tirePressure,
         CASE WHEN obj AND json_type(t, '$.fuelEfficiencyPercentage') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              THEN TRY_CAST(TRY_CAST(json_extract(t, '$.fuelEfficiencyPercentage') AS DOUBLE) AS FLOAT) END
           AS fuelEfficiencyPercentage,
         CASE WHEN obj AND json_type(t, '$.weatherCondition') = 'VARCHAR'
              THEN json_extract_string(t, '$.weatherCondition') END AS weatherCondition
  FROM strs
),
stats AS (
  SELECT CAST(to_timestamp(floor(epoch(enqueuedTime) / 10) * 10) AS TIMESTAMP) AS window_start,
         weatherCondition,
         avg(CAST(fuelEfficiencyPercentage AS DOUBLE)) AS fuel_avg,
         stddev_samp(CAST(fuelEfficiencyPercentage AS DOUBLE)) AS fuel_stddev
  FROM parsed
  GROUP BY 1, 2
),
facts AS (
  SELECT *, CAST(to_timestamp(floor(epoch(enqueuedTime) / 10) * 10) AS TIMESTAMP) AS window_start
  FROM parsed
  WHERE weatherCondition IS NOT NULL AND fuelEfficiencyPercentage IS NOT NULL
),
joined AS (
  SELECT f.*, s.fuel_avg
  FROM facts f JOIN stats s
    ON f.window_start = s.window_start AND f.weatherCondition = s.weatherCondition
  WHERE s.fuel_avg IS NOT NULL
),
final_watermark AS (SELECT max(enqueuedTime) - INTERVAL 1 MINUTE AS wm FROM parsed)
