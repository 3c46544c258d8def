-- after classifier
SELECT * FROM class_labels
