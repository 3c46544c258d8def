-- after classifier
SELECT * FROM flat
