WITH counts AS (
    SELECT c.semester, f.course_id, count(*) AS facts
    FROM academic_rows f JOIN calendar_unique c ON f.date_key = c.date_key GROUP BY c.semester, f.course_id),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY semester ORDER BY facts DESC, course_id) AS INTEGER) AS rank FROM counts)
SELECT r.semester, r.rank, r.course_id, k.course_code, r.facts
FROM ranked r LEFT JOIN conformed_courses k ON r.course_id = k.course_id WHERE r.rank <= 5
