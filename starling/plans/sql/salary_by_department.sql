SELECT d.department_name, CAST(sum(e.salary) AS DOUBLE) / nullif(count(e.salary), 0) AS avg_salary, count(*) AS employee_count
FROM conformed_employees e JOIN departments_by_id d ON e.department_id = d.department_id
GROUP BY d.department_name ORDER BY avg_salary DESC NULLS LAST
