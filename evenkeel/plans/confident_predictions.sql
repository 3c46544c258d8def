-- after classifier
SELECT message_id, rank, class_id, score, label FROM confident
