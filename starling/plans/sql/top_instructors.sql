WITH staff AS (
    SELECT employee_id, first_name || ' ' || last_name AS instructor_name, job_title, department_id
    FROM conformed_employees WHERE lower(job_title) LIKE '%professor%' OR lower(job_title) LIKE '%instructor%'),
g AS (
    SELECT s.instructor_name, s.job_title, d.department_name,
        CAST(sum(f.grade) AS DOUBLE) / nullif(count(f.grade), 0) AS avg_grade, count(DISTINCT f.student_id) AS students_taught
    FROM academic_rows f JOIN staff s ON f.employee_id = s.employee_id JOIN departments_by_id d ON s.department_id = d.department_id
    GROUP BY 1, 2, 3)
SELECT * FROM g WHERE avg_grade IS NOT NULL
ORDER BY avg_grade DESC, instructor_name NULLS LAST, job_title NULLS LAST, department_name NULLS LAST LIMIT 15
