"""Physical plans: Python stays out of the non-model jobs and date windows reach the scan."""

import pytest

from starling.operators import reports as R
from starling.plans.catalog import jobs
from starling.plans.warehouse import Warehouse
from tests.conftest import data_dir

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "AggregateInPandas", "WindowInPandas")
MODEL_OR_STREAM = {
    "standardize_features", "student_clustering", "cluster_profile", "pass_prediction", "pass_accuracy",
    "feature_importance", "score_what_if_students", "finance_anomalies", "anomaly_summary", "spend_level_shifts",
    "stream_finance_facts", "stream_enrolment_merge", "stream_monthly_revenue_expense", "stream_semester_grades",
}


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(set(jobs()) - MODEL_OR_STREAM))
def test_no_python_in_plan(spark, name):
    plan = physical_plan(jobs()[name](spark, data_dir("sf0.001")))
    assert not [node for node in PYTHON_NODES if node in plan]


def test_date_windows_are_pushed_to_the_scan(spark):
    wh = Warehouse(spark, data_dir("sf0.001"))
    hr = physical_plan(wh.hr_rows)
    finance = physical_plan(wh.finance_rows)
    assert "GreaterThanOrEqual(date_key,20231231)" in hr
    assert "GreaterThanOrEqual(date_key,20200101)" in finance


def test_report_scans_read_only_needed_columns(spark):
    plan = physical_plan(jobs()["grade_by_semester"](spark, data_dir("sf0.001")))
    enrolment_scan = [line for line in plan.splitlines() if "enrolments.parquet" in line][0]
    assert "attendance_delta" not in enrolment_scan and "discounted" not in enrolment_scan


def test_groups_do_not_take_over_the_partitions_of_a_join(spark):
    facts = spark.range(40).selectExpr(
        "id % 3 student_id", "id % 5 course_id", "id % 2 employee_id", "cast(id as decimal(5,2)) grade",
        "cast(id as decimal(5,2)) attendance_percent", "cast(1 as decimal(10,2)) fee_paid",
    )
    facts = facts.join(spark.range(3).withColumnRenamed("id", "student_id").hint("merge"), "student_id")
    staff = spark.range(2).selectExpr("id employee_id", "'A' first_name", "'B' last_name", "'Professor' job_title", "1L department_id")
    departments = spark.createDataFrame([(1, "Arts")], "department_id long, department_name string")
    for found, rows in ((R.student_scorecard(facts), 3), (R.top_instructors(staff, facts, departments), 1)):
        assert "REBALANCE" in found._jdf.queryExecution().executedPlan().toString()
        assert found.count() == rows
