-- after classifier
SELECT * FROM urls
