SELECT * FROM conformed_accounts
