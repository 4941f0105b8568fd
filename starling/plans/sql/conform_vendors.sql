SELECT * FROM conformed_vendors
