SELECT e.job_title, c.year, c.quarter, count(*) AS reviews,
    CAST(sum(h.performance_rating) AS DOUBLE) / nullif(count(h.performance_rating), 0) AS avg_rating
FROM hr_rows h LEFT JOIN conformed_employees e ON h.employee_id = e.employee_id JOIN calendar_unique c ON h.date_key = c.date_key
GROUP BY 1, 2, 3
