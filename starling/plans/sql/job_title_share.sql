WITH t AS (SELECT job_title, count(*) AS count FROM conformed_employees GROUP BY job_title
           ORDER BY count DESC, job_title NULLS LAST LIMIT 8)
SELECT job_title, count, CAST(count AS DOUBLE) / sum(count) OVER () AS share FROM t
