SELECT transaction_type, CAST(sum(amount) AS DECIMAL(25,2)) AS total_amount FROM finance_rows GROUP BY 1
