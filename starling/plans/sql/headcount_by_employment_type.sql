SELECT employment_type, benefits_eligible, count(*) AS employees,
    CAST(sum(tenure_years) AS DOUBLE) / count(tenure_years) AS avg_tenure
FROM conformed_employees GROUP BY 1, 2
