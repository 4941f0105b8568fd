SELECT transaction_type, CAST(sum(amount) AS DECIMAL(25,2)) AS total_amount,
    CAST(sum(amount) AS DOUBLE) / nullif(CAST(sum(sum(amount)) OVER () AS DOUBLE), 0) AS share
FROM finance_rows GROUP BY 1
