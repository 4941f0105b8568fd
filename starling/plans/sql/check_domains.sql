WITH academic AS (SELECT * FROM academic_rows), hr AS (SELECT * FROM hr_rows), finance AS (SELECT * FROM finance_rows)
SELECT 'dim_date' AS table_name, 'too_long' AS rule, 'weekday' AS column_name, CAST(count(*) FILTER (WHERE length(weekday) > 10) AS BIGINT) AS violations FROM conformed_calendar
UNION ALL SELECT 'dim_date', 'too_long', 'semester', count(*) FILTER (WHERE length(semester) > 20) FROM conformed_calendar
UNION ALL SELECT 'dim_student', 'too_long', 'first_name', count(*) FILTER (WHERE length(first_name) > 100) FROM conformed_students
UNION ALL SELECT 'dim_student', 'too_long', 'last_name', count(*) FILTER (WHERE length(last_name) > 100) FROM conformed_students
UNION ALL SELECT 'dim_student', 'too_long', 'gender', count(*) FILTER (WHERE length(gender) > 10) FROM conformed_students
UNION ALL SELECT 'dim_student', 'too_long', 'program', count(*) FILTER (WHERE length(program) > 100) FROM conformed_students
UNION ALL SELECT 'dim_student', 'too_long', 'city', count(*) FILTER (WHERE length(city) > 100) FROM conformed_students
UNION ALL SELECT 'dim_student', 'too_long', 'country', count(*) FILTER (WHERE length(country) > 100) FROM conformed_students
UNION ALL SELECT 'dim_course', 'too_long', 'course_code', count(*) FILTER (WHERE length(course_code) > 20) FROM conformed_courses
UNION ALL SELECT 'dim_course', 'too_long', 'course_name', count(*) FILTER (WHERE length(course_name) > 200) FROM conformed_courses
UNION ALL SELECT 'dim_course', 'too_long', 'department', count(*) FILTER (WHERE length(department) > 100) FROM conformed_courses
UNION ALL SELECT 'dim_course', 'too_long', 'course_level', count(*) FILTER (WHERE length(course_level) > 20) FROM conformed_courses
UNION ALL SELECT 'dim_department', 'too_long', 'department_name', count(*) FILTER (WHERE length(department_name) > 100) FROM conformed_departments
UNION ALL SELECT 'dim_department', 'precision', 'budget', 0
UNION ALL SELECT 'dim_department', 'too_long', 'location', count(*) FILTER (WHERE length(location) > 100) FROM conformed_departments
UNION ALL SELECT 'dim_employee', 'too_long', 'first_name', count(*) FILTER (WHERE length(first_name) > 100) FROM conformed_employees
UNION ALL SELECT 'dim_employee', 'too_long', 'last_name', count(*) FILTER (WHERE length(last_name) > 100) FROM conformed_employees
UNION ALL SELECT 'dim_employee', 'too_long', 'email', count(*) FILTER (WHERE length(email) > 150) FROM conformed_employees
UNION ALL SELECT 'dim_employee', 'too_long', 'phone', count(*) FILTER (WHERE length(phone) > 20) FROM conformed_employees
UNION ALL SELECT 'dim_employee', 'too_long', 'job_title', count(*) FILTER (WHERE length(job_title) > 100) FROM conformed_employees
UNION ALL SELECT 'dim_employee', 'precision', 'salary', 0
UNION ALL SELECT 'dim_employee', 'too_long', 'employment_type', count(*) FILTER (WHERE length(employment_type) > 50) FROM conformed_employees
UNION ALL SELECT 'dim_employee', 'precision', 'tenure_years', 0
UNION ALL SELECT 'dim_account', 'too_long', 'account_code', count(*) FILTER (WHERE length(account_code) > 20) FROM conformed_accounts
UNION ALL SELECT 'dim_account', 'too_long', 'account_name', count(*) FILTER (WHERE length(account_name) > 100) FROM conformed_accounts
UNION ALL SELECT 'dim_account', 'too_long', 'account_type', count(*) FILTER (WHERE length(account_type) > 50) FROM conformed_accounts
UNION ALL SELECT 'dim_account', 'too_long', 'category', count(*) FILTER (WHERE length(category) > 50) FROM conformed_accounts
UNION ALL SELECT 'dim_vendor', 'too_long', 'vendor_name', count(*) FILTER (WHERE length(vendor_name) > 100) FROM conformed_vendors
UNION ALL SELECT 'dim_vendor', 'too_long', 'vendor_type', count(*) FILTER (WHERE length(vendor_type) > 50) FROM conformed_vendors
UNION ALL SELECT 'dim_vendor', 'too_long', 'contact_person', count(*) FILTER (WHERE length(contact_person) > 100) FROM conformed_vendors
UNION ALL SELECT 'dim_vendor', 'too_long', 'phone', count(*) FILTER (WHERE length(phone) > 20) FROM conformed_vendors
UNION ALL SELECT 'dim_vendor', 'too_long', 'email', count(*) FILTER (WHERE length(email) > 150) FROM conformed_vendors
UNION ALL SELECT 'fact_academics', 'precision', 'grade', 0
UNION ALL SELECT 'fact_academics', 'precision', 'attendance_percent', 0
UNION ALL SELECT 'fact_academics', 'precision', 'fee_paid', 0
UNION ALL SELECT 'fact_hr_metrics', 'precision', 'salary_amount', 0
UNION ALL SELECT 'fact_hr_metrics', 'precision', 'bonus_amount', 0
UNION ALL SELECT 'fact_hr_metrics', 'precision', 'overtime_hours', 0
UNION ALL SELECT 'fact_hr_metrics', 'precision', 'performance_rating', 0
UNION ALL SELECT 'fact_finance', 'outside_domain', 'transaction_type', count(*) FILTER (WHERE transaction_type NOT IN ('Revenue', 'Expense')) FROM finance
UNION ALL SELECT 'fact_finance', 'precision', 'amount', 0
UNION ALL SELECT 'fact_finance', 'too_long', 'description', count(*) FILTER (WHERE length(description) > 200) FROM finance
UNION ALL SELECT 'fact_finance', 'too_long', 'reference_number', count(*) FILTER (WHERE length(reference_number) > 50) FROM finance
