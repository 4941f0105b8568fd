WITH numbered AS (
    SELECT CAST(row_number() OVER (ORDER BY enrolment_id) AS BIGINT) AS record_id, * FROM academic_rows
),
rows AS (
    SELECT f.record_id, f.grade FROM numbered f JOIN conformed_students s ON f.student_id = s.student_id
    WHERE f.grade IS NOT NULL AND f.attendance_percent IS NOT NULL AND f.fee_paid IS NOT NULL
)
SELECT record_id, CAST(grade >= 50 AS INTEGER) AS passed,
    (('0x' || substring(md5('42|test_split|' || CAST(record_id AS VARCHAR)), 1, 13))::BIGINT / 4503599627370496.0) < 0.3 AS is_test
FROM rows
