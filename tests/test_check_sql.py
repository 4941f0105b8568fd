"""Every job with check SQL must return exactly the rows the SQL states."""

import pytest

from starling.plans.catalog import jobs
from starling.plans.sql import available, query_sql
from tests.compare import diff_rows, duck_connection
from tests.conftest import data_dir

CHECKED = [name for name in available() if name in jobs()]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CHECKED)
def test_matches_check_sql(spark, name, folder):
    source = data_dir(folder)
    expected = duck_connection(source).execute(query_sql(name)).fetchall()
    actual = [tuple(r) for r in jobs()[name](spark, source).collect()]
    assert diff_rows(actual, expected) == []


def test_every_check_statement_has_a_job():
    assert set(available()) - set(jobs()) == {"exact_distinct_students_per_course"}


def test_build_academic_facts_matches_except_load_time(spark):
    source = data_dir("sf0.001")
    sql = query_sql("grade_distribution").split("SELECT grade, count(*)")[0]
    sql += (
        "SELECT CAST(row_number() OVER (ORDER BY enrolment_id) AS BIGINT), date_key, student_id, course_id, "
        "employee_id, grade, attendance_percent, fee_paid FROM academic_rows"
    )
    expected = duck_connection(source).execute(sql).fetchall()
    facts = jobs()["build_academic_facts"](spark, source)
    assert facts.select("created_ts").distinct().count() == 1
    actual = [tuple(r) for r in facts.drop("created_ts").collect()]
    assert diff_rows(actual, expected) == []
