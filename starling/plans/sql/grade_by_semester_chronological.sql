SELECT c.year, CASE WHEN c.month <= 4 THEN 'Spring' WHEN c.month <= 8 THEN 'Summer' ELSE 'Fall' END AS season,
    CAST(c.year * 3 + CASE WHEN c.month <= 4 THEN 0 WHEN c.month <= 8 THEN 1 ELSE 2 END AS INTEGER) AS term,
    CAST(sum(f.grade) AS DOUBLE) / count(f.grade) AS avg_grade, count(*) AS enrollment
FROM academic_rows f JOIN calendar_unique c ON f.date_key = c.date_key
WHERE f.grade IS NOT NULL GROUP BY 1, 2, 3 ORDER BY term
