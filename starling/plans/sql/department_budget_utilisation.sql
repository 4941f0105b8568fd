WITH s AS (
    SELECT department_id, sum(amount) AS spend FROM finance_rows
    WHERE transaction_type = 'Expense' AND date_key BETWEEN 20250101 AND 20251231 GROUP BY department_id)
SELECT d.department_id, d.department_name, d.budget, CAST(coalesce(s.spend, 0) AS DECIMAL(25,2)) AS expense_2025,
    CASE WHEN d.budget IS NULL OR d.budget = 0 THEN NULL ELSE CAST(coalesce(s.spend, 0) AS DOUBLE) / CAST(d.budget AS DOUBLE) END AS utilisation
FROM conformed_departments d LEFT JOIN s ON d.department_id = s.department_id
