SELECT job_title, count(*) AS count FROM conformed_employees GROUP BY job_title
ORDER BY count DESC, job_title NULLS LAST LIMIT 8
