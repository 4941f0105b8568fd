SELECT * FROM conformed_departments
