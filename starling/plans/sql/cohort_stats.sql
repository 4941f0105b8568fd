WITH rows AS (
    SELECT f.grade, f.attendance_percent FROM academic_rows f JOIN conformed_students s ON f.student_id = s.student_id
    WHERE f.grade IS NOT NULL AND f.attendance_percent IS NOT NULL AND f.fee_paid IS NOT NULL
)
SELECT count(*) AS rows, avg(CAST(grade >= 50 AS INTEGER)) * 100 AS pass_rate_percent,
    CAST(sum(grade) AS DOUBLE) / count(grade) AS avg_grade,
    CAST(sum(attendance_percent) AS DOUBLE) / count(attendance_percent) AS avg_attendance
FROM rows
