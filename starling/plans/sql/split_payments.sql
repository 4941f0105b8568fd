WITH payments AS (
    SELECT p.vendor_id, p.department_id, p.base_amount, CAST(try_strptime(lpad(CAST(p.date_key AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) AS paid
    FROM unique_postings p JOIN conformed_accounts a ON p.account_id = a.account_id
    WHERE a.account_type = 'Expense' AND p.vendor_id IS NOT NULL AND p.base_amount > 0 AND p.base_amount <= 20000
)
SELECT e.vendor_id, e.paid AS window_end, count(*) AS payments, count(DISTINCT p.department_id) AS departments, CAST(sum(p.base_amount) AS DECIMAL(25,2)) AS total
FROM (SELECT DISTINCT vendor_id, paid FROM payments WHERE paid IS NOT NULL) e
JOIN payments p ON p.vendor_id = e.vendor_id AND p.paid BETWEEN e.paid - 6 AND e.paid
GROUP BY 1, 2 HAVING sum(p.base_amount) > 20000
