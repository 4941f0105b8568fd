SELECT 'enrolments' AS feed, r.rule, r.n AS failing_rows FROM (
    SELECT unnest(['unknown_student', 'unknown_course', 'unknown_date', 'null_grade', 'null_employee']) AS rule,
           unnest([count(*) FILTER (WHERE student_id NOT IN (SELECT student_id FROM conformed_students)),
                   count(*) FILTER (WHERE course_id NOT IN (SELECT course_id FROM course_raw)),
                   count(*) FILTER (WHERE date_key NOT IN (SELECT date_key FROM calendar_raw)),
                   count(*) FILTER (WHERE base_grade IS NULL),
                   count(*) FILTER (WHERE employee_id IS NULL)]) AS n
    FROM enrolments) r
UNION ALL SELECT 'reviews', r.rule, r.n FROM (
    SELECT unnest(['unknown_employee', 'null_rating']) AS rule,
           unnest([count(*) FILTER (WHERE employee_id NOT IN (SELECT employee_id FROM staff_raw)),
                   count(*) FILTER (WHERE base_rating IS NULL)]) AS n
    FROM reviews) r
UNION ALL SELECT 'ledger', r.rule, r.n FROM (
    SELECT unnest(['unknown_account', 'unknown_vendor', 'null_vendor', 'null_amount', 'negative_amount']) AS rule,
           unnest([count(*) FILTER (WHERE account_id IS NULL OR account_id NOT IN (SELECT account_id FROM account_raw)),
                   count(*) FILTER (WHERE vendor_id IS NOT NULL AND vendor_id NOT IN (SELECT vendor_id FROM vendor_raw)),
                   count(*) FILTER (WHERE vendor_id IS NULL),
                   count(*) FILTER (WHERE base_amount IS NULL),
                   count(*) FILTER (WHERE base_amount < 0)]) AS n
    FROM ledger) r
