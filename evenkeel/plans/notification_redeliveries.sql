-- after notifications
SELECT first("MessageId") AS "MessageId", count(*) AS deliveries, min(e.post_id) AS first_post_id,
       max(e.post_id) AS last_post_id, CAST(min(p.received_at) AS TIMESTAMP) AS first_received,
       CAST(max(p.received_at) AS TIMESTAMP) AS last_received
FROM envelopes e JOIN sns_posts p ON e.post_id = p.post_id
GROUP BY e.body HAVING count(*) > 1
