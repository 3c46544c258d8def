-- hub_redeliveries
WITH hubs AS (
  SELECT 'fleet' AS hub, message_id, "partition", sequence_number, CAST(enqueuedTime AS TIMESTAMP) AS enqueuedTime FROM fleet_messages
  UNION ALL
  SELECT 'enriched', message_id, "partition", sequence_number, CAST(enqueuedTime AS TIMESTAMP) FROM enriched_messages
)
SELECT hub, message_id, count(*) AS deliveries, count(DISTINCT ("partition", sequence_number)) AS positions,
       min(enqueuedTime) AS first_enqueued, max(enqueuedTime) AS last_enqueued
FROM hubs GROUP BY hub, message_id HAVING count(*) > 1
