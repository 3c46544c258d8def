-- after notifications
SELECT post_id, bucket, object_key, size FROM events WHERE error IS NULL AND record_index = 0
