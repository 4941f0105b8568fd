WITH bounds AS (SELECT min(date) AS lo, max(date) AS hi FROM conformed_calendar),
spine AS (SELECT CAST(d AS DATE) AS date FROM bounds, generate_series(bounds.lo, bounds.hi, INTERVAL 1 DAY) AS t(d))
SELECT CAST(year(date) * 10000 + month(date) * 100 + day(date) AS INTEGER) AS date_key, date, dayname(date) AS weekday
FROM spine WHERE date NOT IN (SELECT date FROM conformed_calendar WHERE date IS NOT NULL)
