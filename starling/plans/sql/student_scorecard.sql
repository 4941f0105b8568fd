SELECT student_id, count(*) AS facts, count(DISTINCT course_id) AS courses,
    CAST(sum(grade) AS DOUBLE) / nullif(count(grade), 0) AS avg_grade,
    CAST(sum(attendance_percent) AS DOUBLE) / nullif(count(attendance_percent), 0) AS avg_attendance,
    CAST(sum(fee_paid) AS DECIMAL(20,2)) AS total_fees
FROM academic_rows GROUP BY student_id
