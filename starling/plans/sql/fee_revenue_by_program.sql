SELECT s.program, CAST(f.date_key // 10000 AS INTEGER) AS year, count(*) AS facts, CAST(sum(f.fee_paid) AS DECIMAL(20,2)) AS total_fees
FROM academic_rows f JOIN conformed_students s ON f.student_id = s.student_id GROUP BY 1, 2
