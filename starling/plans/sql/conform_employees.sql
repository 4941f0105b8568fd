SELECT * FROM conformed_employees
