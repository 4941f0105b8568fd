WITH violations AS (
SELECT 'dim_student' AS table_name, 'pk_duplicate' AS rule, 'student_id' AS column_name, CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM conformed_students WHERE student_id IS NOT NULL GROUP BY student_id HAVING count(*) > 1)), 0) AS BIGINT) AS violations
UNION ALL SELECT 'dim_student', 'pk_null', 'student_id', CAST((SELECT count(*) FROM conformed_students WHERE student_id IS NULL) AS BIGINT)
UNION ALL SELECT 'dim_employee' AS table_name, 'pk_duplicate' AS rule, 'employee_id' AS column_name, CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM conformed_employees WHERE employee_id IS NOT NULL GROUP BY employee_id HAVING count(*) > 1)), 0) AS BIGINT) AS violations
UNION ALL SELECT 'dim_employee', 'pk_null', 'employee_id', CAST((SELECT count(*) FROM conformed_employees WHERE employee_id IS NULL) AS BIGINT)
UNION ALL SELECT 'dim_course' AS table_name, 'pk_duplicate' AS rule, 'course_id' AS column_name, CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM conformed_courses WHERE course_id IS NOT NULL GROUP BY course_id HAVING count(*) > 1)), 0) AS BIGINT) AS violations
UNION ALL SELECT 'dim_course', 'pk_null', 'course_id', CAST((SELECT count(*) FROM conformed_courses WHERE course_id IS NULL) AS BIGINT)
UNION ALL SELECT 'dim_department' AS table_name, 'pk_duplicate' AS rule, 'department_id' AS column_name, CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM conformed_departments WHERE department_id IS NOT NULL GROUP BY department_id HAVING count(*) > 1)), 0) AS BIGINT) AS violations
UNION ALL SELECT 'dim_department', 'pk_null', 'department_id', CAST((SELECT count(*) FROM conformed_departments WHERE department_id IS NULL) AS BIGINT)
UNION ALL SELECT 'dim_account' AS table_name, 'pk_duplicate' AS rule, 'account_id' AS column_name, CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM conformed_accounts WHERE account_id IS NOT NULL GROUP BY account_id HAVING count(*) > 1)), 0) AS BIGINT) AS violations
UNION ALL SELECT 'dim_account', 'pk_null', 'account_id', CAST((SELECT count(*) FROM conformed_accounts WHERE account_id IS NULL) AS BIGINT)
UNION ALL SELECT 'dim_vendor' AS table_name, 'pk_duplicate' AS rule, 'vendor_id' AS column_name, CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM conformed_vendors WHERE vendor_id IS NOT NULL GROUP BY vendor_id HAVING count(*) > 1)), 0) AS BIGINT) AS violations
UNION ALL SELECT 'dim_vendor', 'pk_null', 'vendor_id', CAST((SELECT count(*) FROM conformed_vendors WHERE vendor_id IS NULL) AS BIGINT)
UNION ALL SELECT 'dim_date' AS table_name, 'pk_duplicate' AS rule, 'date_key' AS column_name, CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM conformed_calendar WHERE date_key IS NOT NULL GROUP BY date_key HAVING count(*) > 1)), 0) AS BIGINT) AS violations
UNION ALL SELECT 'dim_date', 'pk_null', 'date_key', CAST((SELECT count(*) FROM conformed_calendar WHERE date_key IS NULL) AS BIGINT)
UNION ALL SELECT 'fact_academics' AS table_name, 'pk_duplicate' AS rule, 'record_id' AS column_name, CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM academic_rows WHERE enrolment_id IS NOT NULL GROUP BY enrolment_id HAVING count(*) > 1)), 0) AS BIGINT) AS violations
UNION ALL SELECT 'fact_academics', 'pk_null', 'record_id', CAST((SELECT count(*) FROM academic_rows WHERE enrolment_id IS NULL) AS BIGINT)
UNION ALL SELECT 'fact_hr_metrics' AS table_name, 'pk_duplicate' AS rule, 'record_id' AS column_name, CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM hr_rows WHERE review_id IS NOT NULL GROUP BY review_id HAVING count(*) > 1)), 0) AS BIGINT) AS violations
UNION ALL SELECT 'fact_hr_metrics', 'pk_null', 'record_id', CAST((SELECT count(*) FROM hr_rows WHERE review_id IS NULL) AS BIGINT)
UNION ALL SELECT 'fact_finance' AS table_name, 'pk_duplicate' AS rule, 'record_id' AS column_name, CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM finance_rows WHERE posting_id IS NOT NULL GROUP BY posting_id HAVING count(*) > 1)), 0) AS BIGINT) AS violations
UNION ALL SELECT 'fact_finance', 'pk_null', 'record_id', CAST((SELECT count(*) FROM finance_rows WHERE posting_id IS NULL) AS BIGINT)
UNION ALL SELECT 'dim_employee', 'fk_orphan', 'department_id', CAST((SELECT count(*) FROM conformed_employees WHERE department_id IS NOT NULL AND department_id NOT IN (SELECT department_id FROM conformed_departments WHERE department_id IS NOT NULL)) AS BIGINT)
UNION ALL SELECT 'fact_academics', 'fk_orphan', 'date_key', CAST((SELECT count(*) FROM academic_rows WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT date_key FROM conformed_calendar WHERE date_key IS NOT NULL)) AS BIGINT)
UNION ALL SELECT 'fact_academics', 'fk_orphan', 'student_id', CAST((SELECT count(*) FROM academic_rows WHERE student_id IS NOT NULL AND student_id NOT IN (SELECT student_id FROM conformed_students WHERE student_id IS NOT NULL)) AS BIGINT)
UNION ALL SELECT 'fact_academics', 'fk_orphan', 'course_id', CAST((SELECT count(*) FROM academic_rows WHERE course_id IS NOT NULL AND course_id NOT IN (SELECT course_id FROM conformed_courses WHERE course_id IS NOT NULL)) AS BIGINT)
UNION ALL SELECT 'fact_academics', 'fk_orphan', 'employee_id', CAST((SELECT count(*) FROM academic_rows WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM conformed_employees WHERE employee_id IS NOT NULL)) AS BIGINT)
UNION ALL SELECT 'fact_hr_metrics', 'fk_orphan', 'employee_id', CAST((SELECT count(*) FROM hr_rows WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM conformed_employees WHERE employee_id IS NOT NULL)) AS BIGINT)
UNION ALL SELECT 'fact_hr_metrics', 'fk_orphan', 'department_id', CAST((SELECT count(*) FROM hr_rows WHERE department_id IS NOT NULL AND department_id NOT IN (SELECT department_id FROM conformed_departments WHERE department_id IS NOT NULL)) AS BIGINT)
UNION ALL SELECT 'fact_hr_metrics', 'fk_orphan', 'date_key', CAST((SELECT count(*) FROM hr_rows WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT date_key FROM conformed_calendar WHERE date_key IS NOT NULL)) AS BIGINT)
UNION ALL SELECT 'fact_finance', 'fk_orphan', 'date_key', CAST((SELECT count(*) FROM finance_rows WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT date_key FROM conformed_calendar WHERE date_key IS NOT NULL)) AS BIGINT)
UNION ALL SELECT 'fact_finance', 'fk_orphan', 'account_id', CAST((SELECT count(*) FROM finance_rows WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM conformed_accounts WHERE account_id IS NOT NULL)) AS BIGINT)
UNION ALL SELECT 'fact_finance', 'fk_orphan', 'department_id', CAST((SELECT count(*) FROM finance_rows WHERE department_id IS NOT NULL AND department_id NOT IN (SELECT department_id FROM conformed_departments WHERE department_id IS NOT NULL)) AS BIGINT)
UNION ALL SELECT 'fact_finance', 'fk_orphan', 'vendor_id', CAST((SELECT count(*) FROM finance_rows WHERE vendor_id IS NOT NULL AND vendor_id NOT IN (SELECT vendor_id FROM conformed_vendors WHERE vendor_id IS NOT NULL)) AS BIGINT)
)
SELECT * FROM violations
