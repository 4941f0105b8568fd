SELECT program, age, count(*) AS students FROM conformed_students GROUP BY program, age
