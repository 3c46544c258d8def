-- after classifier
SELECT min(e.message_id) AS first_message_id, count(*) AS deliveries, arg_min(outcome, e.message_id) AS outcome,
       count(DISTINCT (outcome, status, noun, percent)) = 1 AS same_outcome,
       count(DISTINCT row(caption)) = 1 AS same_caption
FROM cloud_events e JOIN answers a ON e.message_id = a.message_id GROUP BY ce_type, body HAVING count(*) > 1
