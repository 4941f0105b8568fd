WITH monthly AS (
    SELECT f.department_id, c.year, c.month, CAST(coalesce(sum(f.amount), 0) AS DECIMAL(25,2)) AS expense
    FROM finance_rows f JOIN calendar_unique c ON f.date_key = c.date_key
    WHERE f.transaction_type = 'Expense' GROUP BY f.department_id, c.year, c.month
)
SELECT m.department_id, d.department_name, CAST(m.year AS INTEGER) AS year, CAST(m.month AS INTEGER) AS month, m.expense,
    CAST(sum(m.expense) OVER (PARTITION BY m.department_id, m.year ORDER BY m.month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(25,2)) AS expense_to_date
FROM monthly m LEFT JOIN departments_by_id d ON m.department_id = d.department_id
