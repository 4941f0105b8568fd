SELECT f.employee_id, c.semester, count(*) AS facts, count(DISTINCT f.student_id) AS students,
    CAST(sum(f.grade) AS DOUBLE) / nullif(count(f.grade), 0) AS avg_grade
FROM academic_rows f JOIN calendar_unique c ON f.date_key = c.date_key
WHERE f.employee_id IS NOT NULL GROUP BY f.employee_id, c.semester
