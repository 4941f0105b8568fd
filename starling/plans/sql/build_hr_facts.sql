SELECT CAST(row_number() OVER (ORDER BY review_id) AS BIGINT) AS record_id, employee_id, department_id, date_key,
    salary_amount, bonus_amount, overtime_hours, leave_days_taken, performance_rating
FROM hr_rows
