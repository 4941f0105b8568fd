SELECT gender, count(*) AS count, CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share
FROM conformed_students GROUP BY gender
