SELECT 'enrolments' AS feed, CAST(date_key // 10000 AS INTEGER) AS year, CAST((date_key // 100) % 100 AS INTEGER) AS month,
    count(*) AS rows,
    count(*) FILTER (WHERE epoch(loaded_at) - epoch(CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS TIMESTAMP)) >= 8 * 86400) AS late_rows,
    CAST(floor(max(epoch(loaded_at) - epoch(CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS TIMESTAMP))) / 86400) AS INTEGER) AS max_delay_days
FROM enrolments GROUP BY 1, 2, 3
UNION ALL
SELECT 'reviews' AS feed, CAST(date_key // 10000 AS INTEGER) AS year, CAST((date_key // 100) % 100 AS INTEGER) AS month,
    count(*) AS rows,
    count(*) FILTER (WHERE epoch(submitted_at) - epoch(CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS TIMESTAMP)) >= 8 * 86400) AS late_rows,
    CAST(floor(max(epoch(submitted_at) - epoch(CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS TIMESTAMP))) / 86400) AS INTEGER) AS max_delay_days
FROM reviews GROUP BY 1, 2, 3
UNION ALL
SELECT 'ledger' AS feed, CAST(date_key // 10000 AS INTEGER) AS year, CAST((date_key // 100) % 100 AS INTEGER) AS month,
    count(*) AS rows,
    count(*) FILTER (WHERE epoch(posted_at) - epoch(CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS TIMESTAMP)) >= 8 * 86400) AS late_rows,
    CAST(floor(max(epoch(posted_at) - epoch(CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS TIMESTAMP))) / 86400) AS INTEGER) AS max_delay_days
FROM ledger GROUP BY 1, 2, 3
