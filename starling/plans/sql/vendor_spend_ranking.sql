WITH s AS (
    SELECT vendor_id, CAST(sum(amount) AS DECIMAL(25,2)) AS expense_total, count(*) AS postings FROM finance_rows
    WHERE transaction_type = 'Expense' AND vendor_id IS NOT NULL AND amount IS NOT NULL GROUP BY vendor_id),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY expense_total DESC, vendor_id) AS INTEGER) AS rank FROM s)
SELECT r.rank, r.vendor_id, v.vendor_name, r.expense_total, r.postings
FROM r LEFT JOIN vendors_by_id v ON r.vendor_id = v.vendor_id WHERE r.rank <= 20 ORDER BY r.rank
