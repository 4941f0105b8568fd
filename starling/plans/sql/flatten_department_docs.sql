SELECT * FROM flat_departments
