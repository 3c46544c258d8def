-- after classifier
SELECT * FROM captions
