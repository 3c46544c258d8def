-- after classifier
SELECT g.first_message_id, g.last_message_id, n.event_type, g.deliveries
FROM (SELECT min(message_id) AS first_message_id, max(message_id) AS last_message_id, count(*) AS deliveries
      FROM cloud_events GROUP BY ce_type, body HAVING count(*) > 1) g
JOIN flat n ON n.message_id = g.first_message_id
