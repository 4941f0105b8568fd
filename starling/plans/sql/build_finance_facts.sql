SELECT CAST(row_number() OVER (ORDER BY posting_id) AS BIGINT) AS record_id, date_key, account_id, department_id, vendor_id,
    transaction_type, amount, description, reference_number
FROM finance_rows
