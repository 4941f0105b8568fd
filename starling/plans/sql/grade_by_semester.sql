SELECT c.semester, CAST(sum(f.grade) AS DOUBLE) / count(f.grade) AS avg_grade, count(*) AS enrollment
FROM academic_rows f JOIN calendar_unique c ON f.date_key = c.date_key
WHERE f.grade IS NOT NULL GROUP BY c.semester ORDER BY c.semester
