-- after notifications
SELECT bucket, "eventName", count(*) AS records, CAST(coalesce(sum(size), 0) AS BIGINT) AS total_size, count(DISTINCT object_key) AS keys
FROM events WHERE error IS NULL GROUP BY bucket, "eventName"
