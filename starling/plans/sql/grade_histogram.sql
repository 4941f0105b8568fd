WITH bins AS (SELECT CAST(range AS INTEGER) AS b FROM range(20)),
counts AS (SELECT CAST(least(floor(grade * 20 / 100), 19) AS INTEGER) AS b, count(*) AS n
           FROM academic_rows WHERE grade IS NOT NULL AND grade BETWEEN 0 AND 100 GROUP BY 1)
SELECT CAST(bins.b * 5.0 AS DOUBLE) AS bin_lo, CAST((bins.b + 1) * 5.0 AS DOUBLE) AS bin_hi, coalesce(counts.n, 0) AS count
FROM bins LEFT JOIN counts ON bins.b = counts.b ORDER BY bin_lo
