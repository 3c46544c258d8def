-- after classifier
SELECT * FROM class_map
