-- late_arrivals
WITH hubs AS (
  SELECT 'fleet' AS hub, message_id, "partition", sequence_number, CAST(enqueuedTime AS TIMESTAMP) AS enqueuedTime FROM fleet_messages
  UNION ALL
  SELECT 'enriched', message_id, "partition", sequence_number, CAST(enqueuedTime AS TIMESTAMP) FROM enriched_messages
),
ahead AS (
  SELECT *, max(enqueuedTime) OVER (PARTITION BY hub, "partition" ORDER BY sequence_number
                                    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead
  FROM hubs
)
SELECT hub, message_id, "partition", sequence_number, enqueuedTime,
       (epoch_us(ahead) - epoch_us(enqueuedTime)) / 1000000.0 AS lag_seconds
FROM ahead WHERE (epoch_us(ahead) - epoch_us(enqueuedTime)) / 1000000.0 > 60
