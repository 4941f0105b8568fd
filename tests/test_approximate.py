"""Approximate aggregates against exact answers on the staged tables."""

from starling.plans import academic
from starling.plans.sql import query_sql
from tests.compare import duck_connection
from tests.conftest import data_dir


def test_distinct_students_within_five_percent(spark):
    source = data_dir("sf0.01")
    exact = {r[0]: (r[1], r[2]) for r in duck_connection(source).execute(query_sql("exact_distinct_students_per_course")).fetchall()}
    approx = {r.course_id: (r.students, r.rows) for r in academic.approx_distinct_students_per_course(spark, source).collect()}
    assert set(exact) == set(approx)
    for course, (students, rows) in exact.items():
        est, n = approx[course]
        assert n == rows and est >= 1 and abs(est - students) <= round(0.05 * students)


def test_grade_quantiles_within_one_percent_of_rank(spark):
    source = data_dir("sf0.01")
    sql = query_sql("grade_distribution").split("SELECT grade, count(*)")[0]
    sql += (
        "SELECT c.course_level, f.grade FROM academic_rows f JOIN conformed_courses c ON f.course_id = c.course_id "
        "WHERE f.grade IS NOT NULL"
    )
    grades = {}
    for level, grade in duck_connection(source).execute(sql).fetchall():
        grades.setdefault(level, []).append(float(grade))
    for r in academic.approx_grade_quantiles_by_level(spark, source).collect():
        values = sorted(grades[r.course_level])
        n = len(values)
        assert r.graded == n
        for q, target in ((r.p50, 0.5), (r.p90, 0.9)):
            lo = sum(v < q for v in values) + 1
            hi = sum(v <= q for v in values)
            assert q in values and lo - 0.01 * n <= target * n <= hi + 0.01 * n
