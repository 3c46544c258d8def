-- after classifier
SELECT message_id, rank, class_id, score FROM event_top
