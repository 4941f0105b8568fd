WITH m AS (
    SELECT c.year, c.month,
        CAST(coalesce(sum(CASE WHEN f.transaction_type = 'Revenue' THEN f.amount END), 0) AS DECIMAL(25,2)) AS revenue,
        CAST(coalesce(sum(CASE WHEN f.transaction_type = 'Expense' THEN f.amount END), 0) AS DECIMAL(25,2)) AS expense
    FROM finance_rows f JOIN calendar_unique c ON f.date_key = c.date_key GROUP BY c.year, c.month
    ORDER BY c.year ASC, c.month ASC LIMIT 12)
SELECT CAST(month AS INTEGER) AS month, CAST(year AS INTEGER) AS year, revenue, expense,
    CAST(month AS VARCHAR) || '-' || CAST(year AS VARCHAR) AS period
FROM m ORDER BY year, month
