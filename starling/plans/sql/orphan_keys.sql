SELECT DISTINCT 'enrolments.student_id' AS relation, student_id AS key FROM enrolments WHERE student_id NOT IN (SELECT student_id FROM conformed_students)
UNION SELECT DISTINCT 'enrolments.course_id', course_id FROM enrolments WHERE course_id IS NOT NULL AND course_id NOT IN (SELECT course_id FROM course_raw)
UNION SELECT DISTINCT 'enrolments.employee_id', employee_id FROM enrolments WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM staff_raw)
UNION SELECT DISTINCT 'reviews.employee_id', employee_id FROM reviews WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM staff_raw)
UNION SELECT DISTINCT 'ledger.account_id', account_id FROM ledger WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM account_raw)
UNION SELECT DISTINCT 'ledger.vendor_id', vendor_id FROM ledger WHERE vendor_id IS NOT NULL AND vendor_id NOT IN (SELECT vendor_id FROM vendor_raw)
UNION SELECT DISTINCT 'ledger.department_id', department_id FROM ledger WHERE department_id IS NOT NULL AND department_id NOT IN (SELECT department_id FROM flat_departments WHERE department_id IS NOT NULL)
UNION SELECT DISTINCT 'staff_raw.department_id', department_id FROM staff_raw WHERE department_id IS NOT NULL AND department_id NOT IN (SELECT department_id FROM flat_departments WHERE department_id IS NOT NULL)
