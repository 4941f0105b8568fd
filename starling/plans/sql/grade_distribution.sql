SELECT grade, count(*) AS count FROM academic_rows WHERE grade IS NOT NULL GROUP BY grade ORDER BY grade
