-- after classifier
SELECT message_id, rank, class_id, score, label, CASE WHEN unlabeled THEN 'inference_failed' END AS error FROM event_top
