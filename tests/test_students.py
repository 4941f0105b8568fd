"""Student results over time, date layouts and amounts too large to store, on small rows worked out by hand."""

import datetime as dt
import hashlib
import hmac
import os

import pytest
from pyspark.sql import functions as F

from starling.operators import cleanse, reports, students
from starling.operators.facts import finance_rules
from starling.plans import academic
from starling.sources.files import csv_header
from starling.sources.warehouse_tables import check_domains
from tests.conftest import data_dir

DAYS = "date_key int, year int, month int, semester string"


def days(spark):
    return spark.createDataFrame([(1, 2020, 1, "Spring 2020"), (2, 2020, 6, "Summer 2020"), (3, 2020, 9, "Fall 2020"), (4, 2021, 2, "Spring 2021")], DAYS)


def test_dates_by_layout(spark):
    texts = ["2021-03-04", " 03/04/2021\t", "13/04/2021", "2021-02-30", "2021-03-04 23:59:59", "2021-03-04 24:00:00", "2021-3-4", "N/A", "", None, "0000-01-01"]
    df = spark.createDataFrame(list(enumerate(texts)), "line_no long, day string")
    us = ["YYYY-MM-DD", "YYYY-MM-DD hh:mm:ss", "MM/DD/YYYY"]
    found = {r.line_no: (r.parsed_date, r.layout) for r in cleanse.dates_by_layout(df, "t", ["day"], us).collect()}
    expected = {i: (None, None) for i in range(len(texts))}
    expected |= {0: (dt.date(2021, 3, 4), us[0]), 1: (dt.date(2021, 3, 4), us[2]), 4: (dt.date(2021, 3, 4), us[1])}
    assert found == expected
    day_first = {r.line_no: r.day for r in cleanse.coerce_dates(df, ["day"], ["DD/MM/YYYY"]).collect() if r.day}
    assert day_first == {1: dt.date(2021, 4, 3), 2: dt.date(2021, 4, 13)}


def test_retention_lists_idle_terms(spark):
    facts = spark.createDataFrame([(1, 1), (1, 1), (1, 4), (2, 1), (3, 3), (4, 9)], "student_id long, date_key int")
    found = {tuple(r) for r in students.cohort_retention(facts, days(spark)).collect()}
    assert found == {(6060, 0, 2, 2, 1.0), (6060, 1, 2, 0, 0.0), (6060, 2, 2, 0, 0.0), (6060, 3, 2, 1, 0.5), (6062, 0, 1, 1, 1.0), (6062, 1, 1, 0, 0.0)}


def test_transcripts_keep_repeated_courses_in_order(spark):
    rows = [(3, 1, 2, 10, 80), (1, 1, 2, 10, 40), (2, 1, 1, 11, None), (4, 2, 1, 11, 49)]
    facts = spark.createDataFrame(rows, "enrolment_id long, student_id long, date_key int, course_id long, grade int")
    people = spark.createDataFrame([(1, "A", None, "P"), (2, "B", "C", None), (3, "D", "E", "P")], "student_id long, first_name string, last_name string, program string")
    courses = spark.createDataFrame([(10, "X1", "Ten"), (11, None, "Eleven")], "course_id long, course_code string, course_name string")
    found = {r.student_id: r for r in students.student_transcripts(facts, people, courses).collect()}
    assert [tuple(x) for x in found[1].results] == [(1, None, "Eleven", None), (2, "X1", "Ten", 40), (2, "X1", "Ten", 80)]
    assert (found[1].courses_passed, found[1].avg_grade) == (1, 60.0)
    assert (found[2].courses_passed, found[2].avg_grade, found[2].program) == (0, 49.0, None) and len(found) == 2


def test_transcripts_are_written_one_document_per_student(spark, scratch_dir):
    written = academic.student_transcripts(spark, data_dir("odd"), os.path.join(scratch_dir, "transcripts"))
    facts = academic.Warehouse(spark, data_dir("odd")).academic_rows
    assert written.count() == spark.read.text(os.path.join(scratch_dir, "transcripts")).count() == facts.select("student_id").distinct().count()
    assert written.agg(F.sum(F.size("results"))).first()[0] == facts.count()


def test_small_groups_are_withheld(spark):
    people = [(i, "P", [" Female", "female "][i % 2], 20) for i in range(3)] + [(3, "P", "female", 21), (4, None, None, 60), (5, None, None, 56), (6, "P", "female", 16)]
    people = spark.createDataFrame(people, "student_id long, program string, gender string, age int")
    facts = spark.createDataFrame([(i, 1, 1, None, 70) for i in [0, 0, 1, 2, 3, 4, 5]], "student_id long, course_id long, date_key int, grade int, attendance_percent int")
    courses = spark.createDataFrame([(1, "Advanced")], "course_id long, course_level string")

    def publish(k):
        return students.research_extract(facts, people, courses, days(spark), b"made up for this test", k).collect()

    name = {hmac.new(b"made up for this test", str(i).encode(), hashlib.sha256).hexdigest(): i for i in range(7)}
    assert sorted(name[r.pseudonym] for r in publish(3)) == [0, 0, 1, 2]
    assert {(name[r.pseudonym], r.program, r.gender, r.age_band) for r in publish(2)} == {(i, "P", "female", "16-20") for i in range(3)} | {(i, None, None, "56-60") for i in (4, 5)}


def test_the_key_of_an_extract_is_in_no_plan(spark, capsys):
    key = b"made up for this test"
    spark.range(3).select(students.keyed_pseudonym("id", key)).explain("extended")
    shown = capsys.readouterr().out
    assert "Physical Plan" in shown
    padded = [bytes(b ^ pad for b in key.ljust(64, b"\0")) for pad in (0, 0x36, 0x5C)]
    assert not any(text in shown.lower() for k in (key, *padded) for text in (k[:8].hex(), k[:8].decode("latin1").lower()))


def test_warnings_learn_from_earlier_terms_only(spark):
    rows = [(i, i % 50, 1 + i % 2, 1 + i % 3, 40 if i % 10 == 1 else 70) for i in range(600)]
    rows += [(1000 + i, i, 1 + i % 2, 4, 30) for i in range(60)] + [(2000, 1, 1, 4, None)]
    facts = spark.createDataFrame(rows, "record_id long, student_id long, course_id long, date_key int, grade int")
    people = spark.createDataFrame([(i, 20 + i % 10) for i in range(60)], "student_id long, age int")
    courses = spark.createDataFrame([(1, "Introductory"), (2, "Advanced")], "course_id long, course_level string")

    def warn(facts):
        return {r.record_id: (r.failed, r.fail_probability) for r in students.early_failure_warning(facts, people, courses, days(spark)).collect()}

    found = warn(facts)
    assert set(found) == set(range(1000, 1060)) and all(failed == 1 and 0 <= p <= 1 for failed, p in found.values())
    assert sum(p for i, (_, p) in found.items() if i % 2) > sum(p for i, (_, p) in found.items() if not i % 2)
    better = warn(facts.withColumn("grade", F.when((F.col("date_key") == 4) & F.col("grade").isNotNull(), F.lit(90)).otherwise(F.col("grade"))))
    assert {i: p for i, (_, p) in better.items()} == {i: p for i, (_, p) in found.items()}
    assert warn(facts.where("date_key = 4")) == {}


def test_amounts_too_large_to_store_are_counted(spark):
    postings = spark.createDataFrame([(1, 20240101, 1, 1, None, "9999999999999.99", 1), (2, 20240101, 1, 1, None, "5.00", 1)], "posting_id long, date_key int, account_id long, department_id long, vendor_id long, amount string, ref_no int")
    accounts = spark.createDataFrame([(1, "Expense", "c")], "account_id long, account_type string, category string")
    departments = spark.createDataFrame([(1, "Finance", None)], "department_id long, department_name string, budget int")
    vendors = spark.createDataFrame([], "vendor_id long, vendor_name string")
    rows = finance_rules(postings.withColumn("base_amount", F.col("amount").cast("decimal(15,2)")), accounts, departments, vendors, "decimal(20,2)")
    found = {(r.rule, r.column_name): r.violations for r in check_domains({"fact_finance": rows}).collect()}
    assert found["precision", "amount"] == 1


def test_staff_of_twice_listed_departments_count_once(spark):
    departments = spark.createDataFrame([(1, "A", 5), (1, "A", 5), (2, "A", 5), (3, "B", 5)], "department_id long, department_name string, budget int")
    staff = spark.createDataFrame([(10, 1), (11, 1), (12, 2), (13, 3)], "employee_id long, department_id long")
    reviews = spark.createDataFrame([(10, 4), (10, 2), (12, 5)], "employee_id long, performance_rating int")
    found = [tuple(r) for r in reports.budget_vs_performance(departments, staff, reviews).collect()]
    assert found == [("A", 5, 17 / 5, 3)]


def test_only_a_missing_extract_has_no_header(spark, scratch_dir):
    assert csv_header(spark, os.path.join(scratch_dir, "none")) is None
    with pytest.raises(Exception):
        csv_header(spark, "unknown-store://folder")
