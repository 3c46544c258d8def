-- after telemetry
, single AS (
  SELECT DISTINCT id, enqueuedTime, "partition", sequence_number, tirePressure,
         tirePressure < CAST(2.0 AS FLOAT) AS low
  FROM accepted
),
placed AS (
  SELECT *, lead(enqueuedTime) OVER car AS next_time,
         row_number() OVER car - row_number() OVER (PARTITION BY id, low ORDER BY enqueuedTime, "partition", sequence_number) AS run
  FROM single
  WINDOW car AS (PARTITION BY id ORDER BY enqueuedTime, "partition", sequence_number)
)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY run) AS incident, min(enqueuedTime) AS started_at,
       max(enqueuedTime) AS last_low_at, count(*) AS readings, min(tirePressure) AS lowest_pressure,
       arg_max_null(next_time, (enqueuedTime, "partition", sequence_number)) AS recovered_at
FROM placed WHERE low GROUP BY id, run
