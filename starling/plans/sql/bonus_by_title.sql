SELECT e.job_title, count(*) AS reviews, CAST(sum(h.bonus_amount) AS DECIMAL(25,2)) AS total_bonus,
    CAST(sum(h.performance_rating) AS DOUBLE) / nullif(count(h.performance_rating), 0) AS avg_rating
FROM hr_rows h LEFT JOIN conformed_employees e ON h.employee_id = e.employee_id GROUP BY 1
