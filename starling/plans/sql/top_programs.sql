SELECT program, count(*) AS student_count FROM conformed_students GROUP BY program
ORDER BY student_count DESC, program NULLS LAST LIMIT 10
