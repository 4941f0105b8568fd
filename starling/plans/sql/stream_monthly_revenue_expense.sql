SELECT CAST(date_key // 10000 AS INTEGER) AS year, CAST((date_key // 100) % 100 AS INTEGER) AS month,
    CAST(coalesce(sum(CASE WHEN transaction_type = 'Revenue' THEN amount END), 0) AS DECIMAL(25,2)) AS revenue,
    CAST(coalesce(sum(CASE WHEN transaction_type = 'Expense' THEN amount END), 0) AS DECIMAL(25,2)) AS expense
FROM finance_rows WHERE date_key >= 20200101 GROUP BY 1, 2
