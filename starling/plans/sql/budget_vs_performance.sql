SELECT d.department_name, d.budget,
    CAST(sum(h.performance_rating) AS DOUBLE) / nullif(count(h.performance_rating), 0) AS avg_performance,
    count(DISTINCT e.employee_id) AS employee_count
FROM conformed_departments d LEFT JOIN conformed_employees e ON d.department_id = e.department_id
LEFT JOIN hr_rows h ON e.employee_id = h.employee_id
GROUP BY d.department_name, d.budget HAVING count(h.performance_rating) > 0
