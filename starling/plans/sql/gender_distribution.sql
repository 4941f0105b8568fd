SELECT gender, count(*) AS count FROM conformed_students GROUP BY gender
