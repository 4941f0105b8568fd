-- Conformed dimensions and fact rows, restated in portable SQL over the staged tables.
-- Draws use the same hashed uniform numbers as the Spark jobs:
-- u = int(first 13 hex digits of md5('42|<purpose>|<key>')) / 2^52.
flat_departments AS (
    SELECT
        CAST(json_extract_string(doc, '$.department_id') AS BIGINT) AS department_id,
        json_extract_string(doc, '$.department_name') AS department_name,
        CAST(json_extract_string(doc, '$.manager_id') AS BIGINT) AS manager_id,
        CAST(json_extract_string(doc, '$.budget') AS DECIMAL(15,2)) AS budget,
        json_extract_string(doc, '$.location') AS location,
        json_extract_string(doc, '$.cost_center') AS cost_center
    FROM department_docs
),
conformed_departments AS (
    SELECT
        d.department_id,
        regexp_replace(d.department_name, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g') AS department_name,
        CAST(CASE WHEN d.manager_id IN (SELECT employee_id FROM staff_raw) THEN d.manager_id ELSE 0 END AS BIGINT) AS manager_id,
        d.budget,
        d.location
    FROM flat_departments d
),
departments_by_id AS (
    SELECT department_id, min(department_name) AS department_name, min(budget) AS budget
    FROM conformed_departments GROUP BY department_id
),
students_cleaned AS (
    SELECT
        student_id,
        CASE WHEN first_name IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(regexp_replace(first_name, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda p: upper(substring(p, 1, 1)) || lower(substring(p, 2))), '') END AS first_name,
        CASE WHEN last_name IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(regexp_replace(last_name, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda p: upper(substring(p, 1, 1)) || lower(substring(p, 2))), '') END AS last_name,
        gender,
        CAST(try_strptime(regexp_extract(birth_date, '^(\d{4}-\d{2}-\d{2})(?:[ T]\d{1,2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?$', 1), '%Y-%m-%d') AS DATE) AS birth_date,
        admission_year,
        program,
        CASE WHEN city IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(regexp_replace(city, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda p: upper(substring(p, 1, 1)) || lower(substring(p, 2))), '') END AS city,
        CASE WHEN country IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(regexp_replace(country, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda p: upper(substring(p, 1, 1)) || lower(substring(p, 2))), '') END AS country,
        CAST(try_strptime(regexp_extract(created_at, '^(\d{4}-\d{2}-\d{2})(?:[ T]\d{1,2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?$', 1), '%Y-%m-%d') AS DATE) AS created_at,
        line_no
    FROM student_raw
),
students_aged AS (
    SELECT *, coalesce(CAST(trunc(date_diff('day', birth_date, DATE '2025-12-31') / 365.25) AS INTEGER), 0) AS age
    FROM students_cleaned
),
conformed_students AS (
    SELECT
        student_id, first_name, last_name, gender, birth_date,
        CAST(CASE WHEN admission_year BETWEEN 2000 AND 2025 THEN admission_year
             ELSE 2019 + floor((('0x' || substring(md5('42|admission_year|' || CAST(student_id AS VARCHAR)), 1, 13))::BIGINT / 4503599627370496.0) * 7) END AS INTEGER) AS admission_year,
        CASE program WHEN 'BS Software Eng' THEN 'BS Software Engineering' WHEN 'BS Electrical' THEN 'BS Electrical Engineering' ELSE program END AS program,
        city, country, created_at, age
    FROM (
        SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY line_no) AS rn
        FROM students_aged WHERE age BETWEEN 16 AND 60
    ) WHERE rn = 1
),
valid_departments AS (
    SELECT department_id, row_number() OVER (ORDER BY department_id) AS idx, count(*) OVER () AS n
    FROM (SELECT DISTINCT department_id FROM flat_departments WHERE department_id IS NOT NULL)
),
staff_first AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY line_no) AS rn FROM staff_raw
    ) WHERE rn = 1
),
staff_banded AS (
    SELECT s.*,
        coalesce(CASE job_title
            WHEN 'Professor' THEN 70000 WHEN 'Associate Professor' THEN 60000 WHEN 'Assistant Professor' THEN 50000
            WHEN 'Lecturer' THEN 40000 WHEN 'HR Manager' THEN 55000 WHEN 'Finance Officer' THEN 45000
            WHEN 'Department Head' THEN 80000 WHEN 'Administrative Assistant' THEN 35000 WHEN 'IT Support' THEN 40000
            WHEN 'Research Assistant' THEN 30000 END, 30000) AS band_lo,
        coalesce(CASE job_title
            WHEN 'Professor' THEN 120000 WHEN 'Associate Professor' THEN 90000 WHEN 'Assistant Professor' THEN 75000
            WHEN 'Lecturer' THEN 60000 WHEN 'HR Manager' THEN 80000 WHEN 'Finance Officer' THEN 70000
            WHEN 'Department Head' THEN 130000 WHEN 'Administrative Assistant' THEN 50000 WHEN 'IT Support' THEN 65000
            WHEN 'Research Assistant' THEN 45000 END, 120000) AS band_hi,
        TRY_CAST(salary AS DECIMAL(30,6)) AS salary_value,
        CAST(try_strptime(regexp_extract(hire_date, '^(\d{4}-\d{2}-\d{2})(?:[ T]\d{1,2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?$', 1), '%Y-%m-%d') AS DATE) AS hire_day,
        ('0x' || substring(md5('42|salary|' || CAST(employee_id AS VARCHAR)), 1, 13))::BIGINT / 4503599627370496.0 AS u_salary,
        ('0x' || substring(md5('42|department|' || CAST(employee_id AS VARCHAR)), 1, 13))::BIGINT / 4503599627370496.0 AS u_department
    FROM staff_first s
),
conformed_employees AS (
    SELECT
        s.employee_id,
        CASE WHEN first_name IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(regexp_replace(first_name, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda p: upper(substring(p, 1, 1)) || lower(substring(p, 2))), '') END AS first_name,
        CASE WHEN last_name IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(regexp_replace(last_name, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda p: upper(substring(p, 1, 1)) || lower(substring(p, 2))), '') END AS last_name,
        lower(regexp_replace(email, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')) AS email,
        phone,
        hire_day AS hire_date,
        job_title,
        CAST(CASE
            WHEN salary IS NULL OR regexp_replace(salary, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g') = '' THEN NULL
            WHEN salary_value BETWEEN band_lo AND band_hi THEN round(salary_value, 2)
            ELSE CAST(CAST(band_lo * 100 + floor(u_salary * (band_hi * 100 - band_lo * 100 + 1)) AS BIGINT) AS DECIMAL(14,0)) / 100
        END AS DECIMAL(10,2)) AS salary,
        CAST(CASE WHEN s.department_id IN (SELECT department_id FROM valid_departments) THEN s.department_id
             ELSE (SELECT v.department_id FROM valid_departments v WHERE v.idx = 1 + floor(s.u_department * v.n)) END AS BIGINT) AS department_id,
        CAST(coalesce(TRY_CAST(trunc(TRY_CAST(manager_id AS DOUBLE)) AS BIGINT), 0) AS BIGINT) AS manager_id,
        employment_type,
        CASE WHEN lower(regexp_replace(benefits_eligible, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')) IN ('1', 'true') THEN TRUE
             WHEN lower(regexp_replace(benefits_eligible, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')) IN ('0', 'false') THEN FALSE END AS benefits_eligible,
        CAST(coalesce(round(CAST(date_diff('day', hire_day, DATE '2025-12-31') AS DECIMAL(18,6)) / 365.25, 1), 0) AS DECIMAL(4,1)) AS tenure_years
    FROM staff_banded s
),
conformed_courses AS (
    SELECT
        course_id,
        upper(regexp_replace(course_code, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')) AS course_code,
        course_name,
        department,
        CAST(CASE WHEN credit_hours IN (2, 3, 4) THEN credit_hours
             ELSE [2, 3, 4][1 + CAST(floor((('0x' || substring(md5('42|credit_hours|' || CAST(course_id AS VARCHAR)), 1, 13))::BIGINT / 4503599627370496.0) * 3) AS INTEGER)] END AS INTEGER) AS credit_hours,
        CASE
            WHEN TRY_CAST(regexp_extract(upper(regexp_replace(course_code, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')), '(\d+)', 1) AS DOUBLE) IS NULL THEN 'Unknown'
            WHEN TRY_CAST(regexp_extract(upper(regexp_replace(course_code, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')), '(\d+)', 1) AS DOUBLE) < 200 THEN 'Introductory'
            WHEN TRY_CAST(regexp_extract(upper(regexp_replace(course_code, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')), '(\d+)', 1) AS DOUBLE) < 400 THEN 'Intermediate'
            ELSE 'Advanced' END AS course_level
    FROM (SELECT *, row_number() OVER (PARTITION BY course_id ORDER BY line_no) AS rn FROM course_raw) WHERE rn = 1
),
conformed_accounts AS (
    SELECT account_id, account_code, account_name,
        CASE WHEN account_type IN ('Asset', 'Liability', 'Equity', 'Revenue', 'Expense') THEN account_type ELSE 'Expense' END AS account_type,
        category
    FROM account_raw
),
conformed_vendors AS (
    SELECT
        vendor_id,
        CASE WHEN vendor_name IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(regexp_replace(vendor_name, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda p: upper(substring(p, 1, 1)) || lower(substring(p, 2))), '') END AS vendor_name,
        vendor_type,
        CASE WHEN contact_person IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(regexp_replace(contact_person, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda p: upper(substring(p, 1, 1)) || lower(substring(p, 2))), '') END AS contact_person,
        phone,
        lower(regexp_replace(email, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')) AS email
    FROM vendor_raw
),
vendors_by_id AS (
    SELECT vendor_id, min(vendor_name) AS vendor_name FROM conformed_vendors GROUP BY vendor_id
),
calendar_dates AS (
    SELECT date_key, CAST(try_strptime(regexp_extract(date, '^(\d{4}-\d{2}-\d{2})(?:[ T]\d{1,2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?$', 1), '%Y-%m-%d') AS DATE) AS d
    FROM calendar_raw
),
conformed_calendar AS (
    SELECT
        CAST(date_key AS INTEGER) AS date_key,
        d AS date,
        CAST(year(d) AS INTEGER) AS year,
        CAST(quarter(d) AS INTEGER) AS quarter,
        CAST(month(d) AS INTEGER) AS month,
        CAST(weekofyear(d) AS INTEGER) AS week,
        CAST(day(d) AS INTEGER) AS day,
        dayname(d) AS weekday,
        coalesce(dayofweek(d) IN (0, 6), FALSE) AS is_weekend,
        CASE WHEN month(d) <= 4 THEN 'Spring' WHEN month(d) <= 8 THEN 'Summer' WHEN month(d) IS NOT NULL THEN 'Fall' END
            || ' ' || CAST(year(d) AS VARCHAR) AS semester
    FROM calendar_dates
),
calendar_unique AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY date_key ORDER BY date) AS rn FROM conformed_calendar) WHERE rn = 1
),
latest_enrolments AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY enrolment_id ORDER BY loaded_at DESC) AS rn FROM enrolments
    ) WHERE rn = 1
),
academic_base AS (
    SELECT e.*, c.course_level, c.credit_hours, s.age,
        CASE WHEN e.base_grade IS NULL THEN NULL ELSE least(greatest(
            e.base_grade + CASE c.course_level WHEN 'Advanced' THEN -5 WHEN 'Introductory' THEN 5 ELSE 0 END
                         + CASE WHEN s.age > 25 THEN 3 ELSE 0 END, 0), 100) END AS clamped
    FROM latest_enrolments e
    JOIN conformed_courses c ON e.course_id = c.course_id
    JOIN conformed_students s ON e.student_id = s.student_id
    WHERE e.date_key IN (SELECT date_key FROM conformed_calendar)
),
academic_rows AS (
    SELECT
        enrolment_id,
        CAST(date_key AS INTEGER) AS date_key,
        student_id, course_id, employee_id,
        CAST(round(clamped, 1) AS DECIMAL(5,2)) AS grade,
        CAST(round(CASE WHEN clamped IS NULL OR attendance_delta IS NULL THEN NULL
                        ELSE least(greatest(clamped + attendance_delta, 60), 100) END, 1) AS DECIMAL(5,2)) AS attendance_percent,
        CAST(credit_hours * 250 * CASE WHEN discounted THEN 0.8 ELSE 1 END AS DECIMAL(10,2)) AS fee_paid
    FROM academic_base
),
unique_reviews AS (
    SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY submitted_at) AS rn FROM reviews) WHERE rn = 1
),
chosen_reviews AS (
    SELECT * FROM unique_reviews
    WHERE (date_key >= 20231231 AND (date_key // 100) % 100 IN (3, 6, 9, 12))
       OR NOT EXISTS (SELECT 1 FROM unique_reviews WHERE date_key >= 20231231 AND (date_key // 100) % 100 IN (3, 6, 9, 12))
),
hr_base AS (
    SELECT r.*, e.department_id AS emp_department, e.salary AS emp_salary, e.tenure_years, e.job_title,
        CASE WHEN r.base_rating IS NULL THEN NULL ELSE least(greatest(
            r.base_rating + CASE WHEN e.tenure_years > 5 THEN 0.3 ELSE 0 END
                          + CASE WHEN e.job_title LIKE '%Professor%' THEN 0.2 ELSE 0 END, 1), 5) END AS rating
    FROM chosen_reviews r LEFT JOIN conformed_employees e ON r.employee_id = e.employee_id
),
hr_rows AS (
    SELECT
        review_id,
        employee_id,
        CAST(coalesce(emp_department, 0) AS BIGINT) AS department_id,
        CAST(date_key AS INTEGER) AS date_key,
        CAST(coalesce(emp_salary, 0) AS DECIMAL(10,2)) AS salary_amount,
        CAST(round(CAST(coalesce(emp_salary, 0) AS DECIMAL(10,2)) * rating / 20, 2) AS DECIMAL(10,2)) AS bonus_amount,
        overtime_hours,
        leave_days_taken,
        CAST(round(rating, 1) AS DECIMAL(3,2)) AS performance_rating
    FROM hr_base
),
unique_postings AS (
    SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY posting_id ORDER BY posted_at) AS rn FROM ledger) WHERE rn = 1
),
chosen_postings AS (
    SELECT * FROM unique_postings
    WHERE date_key >= 20200101 OR NOT EXISTS (SELECT 1 FROM unique_postings WHERE date_key >= 20200101)
),
finance_rows AS (
    SELECT
        p.posting_id,
        CAST(p.date_key AS INTEGER) AS date_key,
        p.account_id, p.department_id, p.vendor_id,
        CASE WHEN a.account_type = 'Expense' THEN 'Expense' ELSE 'Revenue' END AS transaction_type,
        CAST(round(p.base_amount * CASE WHEN d.department_name IN ('Finance', 'Administration') THEN 1.5 ELSE 1 END, 2) AS DECIMAL(15,2)) AS amount,
        CASE WHEN a.account_type = 'Expense' THEN 'Expense' ELSE 'Revenue' END || ' for ' || coalesce(a.category, '') || ' - ' || coalesce(v.vendor_name, '') AS description,
        'REF' || CAST(p.ref_no AS VARCHAR) AS reference_number
    FROM chosen_postings p
    JOIN conformed_accounts a ON p.account_id = a.account_id
    LEFT JOIN departments_by_id d ON p.department_id = d.department_id
    LEFT JOIN vendors_by_id v ON p.vendor_id = v.vendor_id
)
