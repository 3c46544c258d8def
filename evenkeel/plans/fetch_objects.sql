-- after classifier
SELECT message_id, url, location, size_bytes, error FROM fetched
