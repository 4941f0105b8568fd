"""Fact rules and report edge cases on hand-built rows (made up for the test)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starling.operators import reports as R
from starling.operators.facts import academic_fact_rows, finance_rules, hr_fact_rows
from starling.sources.staging import RAW_SCHEMAS

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def test_academic_rules(spark):
    enrol = spark.createDataFrame(
        [
            (1, 10, 100, 5, 20240115, Decimal("98"), Decimal("-50"), True, T0),
            (2, 10, 200, 5, 20240115, Decimal("50"), None, False, T0),
            (2, 10, 200, 5, 20240115, Decimal("60"), Decimal("1"), False, T0 + dt.timedelta(days=3)),
            (3, 10, 300, None, 20240115, None, Decimal("1"), False, T0),
            (4, 99, 100, 5, 20240115, Decimal("70"), Decimal("1"), False, T0),
            (5, 10, 100, 5, 20990101, Decimal("70"), Decimal("1"), False, T0),
        ],
        RAW_SCHEMAS["enrolments"],
    )
    students = spark.createDataFrame([(10, 26)], "student_id bigint, age int")
    courses = spark.createDataFrame(
        [(100, "Introductory", 3), (200, "Advanced", 4), (300, "Unknown", 2)], "course_id bigint, course_level string, credit_hours int"
    )
    calendar = spark.createDataFrame([(20240115,), (20240115,)], "date_key int")
    out = {r.enrolment_id: r for r in academic_fact_rows(enrol, students, courses, calendar).collect()}
    assert set(out) == {1, 2, 3}
    assert out[1].grade == Decimal("100.00") and out[1].attendance_percent == Decimal("60.00") and out[1].fee_paid == Decimal("600.00")
    assert out[2].grade == Decimal("58.00") and out[2].attendance_percent == Decimal("60.00") and out[2].fee_paid == Decimal("1000.00")
    assert out[3].grade is None and out[3].attendance_percent is None and out[3].employee_id is None


def test_hr_rules(spark):
    reviews = spark.createDataFrame(
        [
            (1, 7, 20241231, Decimal("3.54"), Decimal("1.00"), 2, T0),
            (1, 7, 20241231, Decimal("3.54"), Decimal("1.00"), 2, T0),
            (2, 8, 20240331, Decimal("4.9"), Decimal("0.00"), None, T0),
            (3, 7, 20240415, Decimal("3.0"), Decimal("0.00"), 1, T0),
            (4, 7, 20231231, None, Decimal("0.00"), 1, T0),
        ],
        RAW_SCHEMAS["reviews"],
    )
    employees = spark.createDataFrame(
        [(7, 3, Decimal("60000.00"), Decimal("5.0"), "Assistant Professor")],
        "employee_id bigint, department_id bigint, salary decimal(10,2), tenure_years decimal(4,1), job_title string",
    )
    out = {r.review_id: r for r in hr_fact_rows(reviews, employees, dt.date(2025, 12, 31)).collect()}
    assert set(out) == {1, 2, 4}
    assert out[1].performance_rating == Decimal("3.70") and out[1].bonus_amount == Decimal("11220.00")
    assert out[2].department_id == 0 and out[2].salary_amount == Decimal("0.00") and out[2].bonus_amount == Decimal("0.00")
    assert out[4].performance_rating is None and out[4].bonus_amount is None


def test_finance_rules(spark):
    postings = spark.createDataFrame(
        [(1, 20240101, 11, 6, None, Decimal("100.01"), 12345, T0), (2, 20240101, 12, 9, 4, Decimal("10.00"), 1, T0), (3, 20240101, None, 9, 4, Decimal("1"), 2, T0)],
        RAW_SCHEMAS["ledger"],
    )
    accounts = spark.createDataFrame([(11, "Asset", "Travel"), (12, "Expense", None)], "account_id bigint, account_type string, category string")
    departments = spark.createDataFrame([(6, "Finance", None), (6, "Finance", None), (9, "Library", None)], "department_id bigint, department_name string, budget decimal(15,2)")
    vendors = spark.createDataFrame([(4, "Acme"), (4, "Acme")], "vendor_id bigint, vendor_name string")
    out = {r.posting_id: r for r in finance_rules(postings, accounts, departments, vendors).collect()}
    assert set(out) == {1, 2}
    assert out[1].transaction_type == "Revenue" and out[1].amount == Decimal("150.02")
    assert out[1].description == "Revenue for Travel - " and out[1].reference_number == "REF12345"
    assert out[2].description == "Expense for  - Acme" and out[2].amount == Decimal("10.00")


def test_monthly_report_keeps_earliest_twelve(spark):
    calendar = spark.createDataFrame([(20200000 + m * 100 + 1, 2020 + (m - 1) // 12, (m - 1) % 12 + 1) for m in range(1, 14)], "date_key int, year int, month int")
    finance = spark.createDataFrame(
        [(20200101, "Revenue", Decimal("5"))] + [(20200000 + m * 100 + 1, "Expense", Decimal("1")) for m in range(2, 14)],
        "date_key int, transaction_type string, amount decimal(15,2)",
    )
    rows = R.monthly_revenue_expense(finance, calendar).collect()
    assert len(rows) == 12 and rows[0].expense == 0 and rows[0].revenue == 5 and rows[0].period == "1-2020"
    latest = R.monthly_revenue_expense(finance, calendar, latest=True).collect()
    assert len(latest) == 12 and latest[0].period == "2-2020"


def test_budget_vs_performance_counts_unrated(spark):
    departments = spark.createDataFrame([(1, "Art", Decimal("10")), (2, "Empty", Decimal("5"))], "department_id bigint, department_name string, budget decimal(15,2)")
    employees = spark.createDataFrame([(7, 1), (8, 1), (9, 1)], "employee_id bigint, department_id bigint")
    facts = spark.createDataFrame([(7, Decimal("4")), (7, Decimal("4")), (8, Decimal("1"))], "employee_id bigint, performance_rating decimal(3,2)")
    rows = R.budget_vs_performance(departments, employees, facts).collect()
    assert [(r.department_name, r.avg_performance, r.employee_count) for r in rows] == [("Art", 3.0, 3)]


def test_top_instructors_merges_namesakes(spark):
    employees = spark.createDataFrame(
        [(1, "Ann", "Lee", "Professor", 1), (2, "Ann", "Lee", "Professor", 1), (3, "Bo", "Ray", "Lecturer", 1)],
        "employee_id bigint, first_name string, last_name string, job_title string, department_id bigint",
    )
    facts = spark.createDataFrame([(1, 10, Decimal("80")), (2, 11, Decimal("60")), (3, 12, Decimal("90"))], "employee_id bigint, student_id bigint, grade decimal(5,2)")
    departments = spark.createDataFrame([(1, "Art")], "department_id bigint, department_name string")
    rows = R.top_instructors(employees, facts, departments).collect()
    assert [(r.instructor_name, r.avg_grade, r.students_taught) for r in rows] == [("Ann Lee", 70.0, 2)]


def test_histogram_edges(spark):
    facts = spark.createDataFrame([(Decimal("0"),), (Decimal("100"),), (Decimal("4.99"),), (None,)], "grade decimal(5,2)")
    rows = R.grade_histogram(facts).collect()
    assert len(rows) == 20 and rows[0]["count"] == 2 and rows[19]["count"] == 1
    assert sum(r["count"] for r in rows) == 3 and rows[19].bin_hi == 100.0


def test_shares_sum_to_one(spark):
    report = spark.createDataFrame([("a", 1), (None, 3)], "g string, count bigint")
    shares = [r.share for r in R.share_of_total(report, "count").collect()]
    assert abs(sum(shares) - 1) < 1e-12
    zero = spark.createDataFrame([("a", 0)], "g string, v bigint")
    assert R.share_of_total(zero, "v").collect()[0].share is None


def test_results_do_not_depend_on_partitioning(spark):
    facts = spark.range(2000).select(
        (F.col("id") % 37).alias("student_id"), (F.col("id") % 11).alias("course_id"), (F.col("id") % 101).cast("decimal(5,2)").alias("grade"),
        F.lit(Decimal("70")).cast("decimal(5,2)").alias("attendance_percent"), F.lit(Decimal("750")).cast("decimal(10,2)").alias("fee_paid"),
    )
    a = sorted(R.student_scorecard(facts).collect())
    b = sorted(R.student_scorecard(facts.repartition(13)).collect())
    assert a == b
