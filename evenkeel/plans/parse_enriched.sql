-- after fuel
SELECT * FROM parsed
