-- after classifier
SELECT outcome, status, count(*) AS events FROM answers GROUP BY outcome, status
