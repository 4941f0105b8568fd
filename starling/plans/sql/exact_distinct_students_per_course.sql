SELECT course_id, count(DISTINCT student_id) AS students, count(*) AS rows FROM enrolments GROUP BY course_id
