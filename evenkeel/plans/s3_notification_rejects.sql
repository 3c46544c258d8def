-- after notifications
SELECT post_id, error, body FROM outcomes WHERE outcome = 'rejected'
