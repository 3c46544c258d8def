-- after classifier
SELECT message_id, class_id, label, score FROM best
