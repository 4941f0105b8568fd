WITH per_id AS (
    SELECT enrolment_id, count(DISTINCT loaded_at) AS versions,
        arg_min_null(base_grade, loaded_at) AS first_grade, arg_max_null(base_grade, loaded_at) AS latest_grade,
        arg_max_null(course_id, loaded_at) AS course_id
    FROM enrolments GROUP BY enrolment_id
),
shifted AS (SELECT *, latest_grade - first_grade AS shift FROM per_id WHERE versions > 1)
SELECT c.course_level, count(*) AS corrected_enrolments,
    CAST(sum(s.shift) AS DOUBLE) / nullif(count(s.shift), 0) AS avg_shift,
    CAST(max(abs(s.shift)) AS DECIMAL(8,3)) AS max_abs_shift
FROM shifted s JOIN conformed_courses c ON s.course_id = c.course_id GROUP BY c.course_level
