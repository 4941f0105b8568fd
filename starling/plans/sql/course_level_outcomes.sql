SELECT c.course_level, count(*) AS facts, count(DISTINCT f.student_id) AS students,
    CAST(sum(f.grade) AS DOUBLE) / nullif(count(f.grade), 0) AS avg_grade,
    CAST(count(CASE WHEN f.grade >= 50 THEN 1 END) AS DOUBLE) / nullif(count(f.grade), 0) AS pass_rate
FROM academic_rows f JOIN conformed_courses c ON f.course_id = c.course_id GROUP BY c.course_level
