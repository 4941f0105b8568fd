SELECT f.department_id, d.department_name, c.semester,
    CAST(coalesce(sum(CASE WHEN f.transaction_type = 'Revenue' THEN f.amount END), 0) AS DECIMAL(25,2)) AS revenue,
    CAST(coalesce(sum(CASE WHEN f.transaction_type = 'Expense' THEN f.amount END), 0) AS DECIMAL(25,2)) AS expense
FROM finance_rows f JOIN calendar_unique c ON f.date_key = c.date_key LEFT JOIN departments_by_id d ON f.department_id = d.department_id
GROUP BY 1, 2, 3
