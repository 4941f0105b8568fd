WITH per_student AS (
    SELECT c.semester, f.student_id, count(*) AS courses_taken
    FROM academic_rows f JOIN calendar_unique c ON f.date_key = c.date_key GROUP BY c.semester, f.student_id
)
SELECT semester, courses_taken, count(*) AS students FROM per_student GROUP BY semester, courses_taken
