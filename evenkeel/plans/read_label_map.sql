-- after classifier
SELECT * FROM label_map
