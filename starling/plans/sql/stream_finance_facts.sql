SELECT posting_id, date_key, account_id, department_id, vendor_id, transaction_type, amount, description, reference_number
FROM finance_rows WHERE date_key >= 20200101
