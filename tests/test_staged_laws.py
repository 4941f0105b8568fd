"""Queries without check SQL, tested on the staged tables against brute force or their stated laws."""

import math
import os

from pyspark.sql import functions as F

from starling.plans import facts, quality
from starling.plans.warehouse import Warehouse
from tests.conftest import data_dir


def python_chain(managers: dict, start):
    seen, node, depth = {start}, start, 0
    while True:
        boss = managers[node]
        if boss == 0 or boss not in managers:
            return node, depth, False
        if boss in seen:
            return None, None, True
        seen.add(boss)
        node, depth = boss, depth + 1


def test_manager_chains_match_a_plain_walk(spark):
    source = data_dir("odd")
    employees = {r.employee_id: r.manager_id for r in Warehouse(spark, source).dim_employee.collect()}
    got = {r.employee_id: r for r in quality.manager_hierarchy_depth(spark, source).collect()}
    assert set(got) == set(employees)
    reports = {}
    for boss in employees.values():
        reports[boss] = reports.get(boss, 0) + 1
    for emp in employees:
        top, depth, cyclic = python_chain(employees, emp)
        row = got[emp]
        assert (row.top_manager_id, row.depth, row.cyclic) == (top, depth, cyclic)
        assert row.direct_reports == reports.get(emp, 0)


def test_review_dates_are_distinct_eligible_days(spark):
    source = data_dir("sf0.01")
    wh = Warehouse(spark, source)
    eligible = {
        r.date_key for r in wh.dim_date_unique.collect()
        if r.date_key >= 20231231 and (r.date_key // 100) % 100 in (3, 6, 9, 12)
    }
    picks = facts.sample_review_dates(spark, source).collect()
    per = {}
    for r in picks:
        per.setdefault(r.employee_id, []).append(r.date_key)
    assert set(per) == {r.employee_id for r in wh.dim_employee.select("employee_id").collect()}
    for days in per.values():
        assert len(days) == min(8, len(eligible)) == len(set(days)) and set(days) <= eligible


def test_missing_instructors_come_from_the_teaching_pool(spark):
    source = data_dir("sf0.01")
    wh = Warehouse(spark, source)
    pool = {r.employee_id for r in wh.dim_employee.where(F.col("job_title").rlike("Professor|Lecturer")).collect()}
    rows = facts.assign_missing_instructors(spark, source).collect()
    enrolments = wh.raw("enrolments")
    latest = enrolments.groupBy("enrolment_id").agg(F.max_by("employee_id", "loaded_at").alias("e"))
    missing = {r.enrolment_id for r in latest.where(F.col("e").isNull()).collect()}
    assert {r.enrolment_id for r in rows} == missing and len(rows) == len(missing)
    counts = {}
    for r in rows:
        assert r.employee_id in pool
        counts[r.employee_id] = counts.get(r.employee_id, 0) + 1
    m, p = len(rows), len(pool)
    assert max(counts.values()) <= m / p + 5 * math.sqrt(m / p) + 5


def test_distinct_student_sample(spark):
    source = data_dir("sf0.01")
    students = {r.student_id for r in Warehouse(spark, source).dim_student.select("student_id").collect()}
    drawn = [r.student_id for r in facts.sample_distinct_students(spark, source).collect()]
    assert len(drawn) == len(set(drawn)) and set(drawn) <= students
    n = len(students)
    expected = n * (1 - (1 - 1 / n) ** 5000)
    tolerance = 0.03 * expected if expected > 1000 else 5 * math.sqrt(expected)
    assert abs(len(drawn) - expected) <= tolerance


def test_quarantine_and_passed_rows_split_each_feed(spark, scratch_dir):
    source = data_dir("odd")
    counts = {(r.feed, r.rule): r.failing_rows for r in quality.validate_feeds(spark, source, scratch_dir).collect()}
    for feed in ("enrolments", "reviews", "ledger"):
        total = spark.read.parquet(os.path.join(source, f"{feed}.parquet")).count()
        bad = spark.read.parquet(os.path.join(scratch_dir, f"{feed}_quarantine"))
        good = spark.read.parquet(os.path.join(scratch_dir, f"{feed}_passed"))
        assert bad.count() + good.count() == total
        exploded = bad.select(F.explode("failed_rules").alias("rule")).groupBy("rule").count().collect()
        for r in exploded:
            assert counts[(feed, r.rule)] == r["count"]
