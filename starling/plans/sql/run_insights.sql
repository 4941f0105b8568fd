SELECT 'academic' AS report_group, 'grade_distribution' AS report_name, CAST(count(*) AS BIGINT) AS rows FROM (
    SELECT grade, count(*) AS count FROM academic_rows WHERE grade IS NOT NULL GROUP BY grade ORDER BY grade
)
UNION ALL
SELECT 'academic' AS report_group, 'grade_by_semester' AS report_name, CAST(count(*) AS BIGINT) AS rows FROM (
    SELECT c.semester, CAST(sum(f.grade) AS DOUBLE) / count(f.grade) AS avg_grade, count(*) AS enrollment
    FROM academic_rows f JOIN calendar_unique c ON f.date_key = c.date_key
    WHERE f.grade IS NOT NULL GROUP BY c.semester ORDER BY c.semester
)
UNION ALL
SELECT 'demographics' AS report_group, 'gender_distribution' AS report_name, CAST(count(*) AS BIGINT) AS rows FROM (
    SELECT gender, count(*) AS count FROM conformed_students GROUP BY gender
)
UNION ALL
SELECT 'demographics' AS report_group, 'top_programs' AS report_name, CAST(count(*) AS BIGINT) AS rows FROM (
    SELECT program, count(*) AS student_count FROM conformed_students GROUP BY program
    ORDER BY student_count DESC, program NULLS LAST LIMIT 10
)
UNION ALL
SELECT 'hr' AS report_group, 'salary_by_department' AS report_name, CAST(count(*) AS BIGINT) AS rows FROM (
    SELECT d.department_name, CAST(sum(e.salary) AS DOUBLE) / nullif(count(e.salary), 0) AS avg_salary, count(*) AS employee_count
    FROM conformed_employees e JOIN departments_by_id d ON e.department_id = d.department_id
    GROUP BY d.department_name ORDER BY avg_salary DESC NULLS LAST
)
UNION ALL
SELECT 'hr' AS report_group, 'top_job_titles' AS report_name, CAST(count(*) AS BIGINT) AS rows FROM (
    SELECT job_title, count(*) AS count FROM conformed_employees GROUP BY job_title
    ORDER BY count DESC, job_title NULLS LAST LIMIT 8
)
UNION ALL
SELECT 'finance' AS report_group, 'monthly_revenue_expense' AS report_name, CAST(count(*) AS BIGINT) AS rows FROM (
    WITH m AS (
        SELECT c.year, c.month,
            CAST(coalesce(sum(CASE WHEN f.transaction_type = 'Revenue' THEN f.amount END), 0) AS DECIMAL(25,2)) AS revenue,
            CAST(coalesce(sum(CASE WHEN f.transaction_type = 'Expense' THEN f.amount END), 0) AS DECIMAL(25,2)) AS expense
        FROM finance_rows f JOIN calendar_unique c ON f.date_key = c.date_key GROUP BY c.year, c.month
        ORDER BY c.year ASC, c.month ASC LIMIT 12)
    SELECT CAST(month AS INTEGER) AS month, CAST(year AS INTEGER) AS year, revenue, expense,
        CAST(month AS VARCHAR) || '-' || CAST(year AS VARCHAR) AS period
    FROM m ORDER BY year, month
)
UNION ALL
SELECT 'finance' AS report_group, 'totals_by_type' AS report_name, CAST(count(*) AS BIGINT) AS rows FROM (
    SELECT transaction_type, CAST(sum(amount) AS DECIMAL(25,2)) AS total_amount FROM finance_rows GROUP BY 1
)
UNION ALL
SELECT 'department' AS report_group, 'budget_vs_performance' AS report_name, CAST(count(*) AS BIGINT) AS rows FROM (
    SELECT d.department_name, d.budget,
        CAST(sum(h.performance_rating) AS DOUBLE) / nullif(count(h.performance_rating), 0) AS avg_performance,
        count(DISTINCT e.employee_id) AS employee_count
    FROM conformed_departments d LEFT JOIN conformed_employees e ON d.department_id = e.department_id
    LEFT JOIN hr_rows h ON e.employee_id = h.employee_id
    GROUP BY d.department_name, d.budget HAVING count(h.performance_rating) > 0
)
UNION ALL
SELECT 'instructor' AS report_group, 'top_instructors' AS report_name, CAST(count(*) AS BIGINT) AS rows FROM (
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
)
