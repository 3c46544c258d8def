-- after notifications
SELECT * FROM events
