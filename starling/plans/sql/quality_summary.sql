SELECT 'students' AS dimension, count(*) AS rows FROM conformed_students
UNION ALL SELECT 'employees', count(*) FROM conformed_employees
UNION ALL SELECT 'courses', count(*) FROM conformed_courses
UNION ALL SELECT 'departments', count(*) FROM conformed_departments
UNION ALL SELECT 'accounts', count(*) FROM conformed_accounts
UNION ALL SELECT 'vendors', count(*) FROM conformed_vendors
UNION ALL SELECT 'dates', count(*) FROM conformed_calendar
