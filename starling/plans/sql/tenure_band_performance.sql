SELECT CASE WHEN e.tenure_years >= 10 THEN '10 and over' WHEN e.tenure_years >= 5 THEN '5 to 10'
            WHEN e.tenure_years >= 2 THEN '2 to 5' ELSE 'under 2' END AS tenure_band,
    count(DISTINCT e.employee_id) AS employees,
    count(DISTINCT CASE WHEN h.review_id IS NOT NULL THEN e.employee_id END) AS rated,
    CAST(sum(h.performance_rating) AS DOUBLE) / nullif(count(h.performance_rating), 0) AS avg_rating
FROM conformed_employees e LEFT JOIN hr_rows h ON e.employee_id = h.employee_id GROUP BY 1
