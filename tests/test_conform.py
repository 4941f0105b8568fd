"""Dimension rules on hand-built staging rows (made up for the test)."""

import datetime as dt

from starling.operators.conform import (
    conform_accounts,
    conform_courses,
    conform_departments,
    conform_employees,
    conform_students,
)
from starling.sources.documents import flatten_department_docs
from starling.sources.staging import RAW_SCHEMAS

import pytest


def students(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["student_raw"])


def test_age_filter_then_first_line(spark):
    rows = [
        (1, "a", "b", "Male", "2010-06-01", 2020, "BS Software Eng", "x", "y", "2020-01-01 00:00:00", 1),
        (1, "c", "d", "Male", "2000-06-01", 1999, "BS Electrical", "x", "y", "2020-01-01 00:00:00", 2),
        (2, "e", "f", None, "2009-12-31", None, None, None, None, "2020-01-01 00:00:00", 3),
        (3, "g", "h", None, "2010-01-01", 2021, None, None, None, "2020-01-01 00:00:00", 4),
        (4, "i", "j", None, "1964-12-31", 2021, None, None, None, "2020-01-01 00:00:00", 5),
        (5, "k", "l", None, "1964-12-30", 2021, None, None, None, "2020-01-01 00:00:00", 6),
        (6, "m", "n", None, None, 2021, None, None, None, "2020-01-01 00:00:00", 7),
    ]
    out = {r.student_id: r for r in conform_students(students(spark, rows)).collect()}
    assert set(out) == {1, 2, 4}
    assert out[1].first_name == "C" and out[1].program == "BS Electrical Engineering"
    assert 2019 <= out[1].admission_year <= 2025
    assert out[2].age == 16 and out[4].age == 60
    assert 2019 <= out[2].admission_year <= 2025
    assert out[1].created_at == dt.date(2020, 1, 1)


def test_courses(spark):
    rows = [(1, " abc150 ", "n", "d", 5, 2), (1, "x", "n", "d", 3, 1), (2, "LIN-SEM", "n", "d", None, 3), (3, "ABC450", "n", "d", 4, 4)]
    df = spark.createDataFrame(rows, RAW_SCHEMAS["course_raw"])
    out = {r.course_id: r for r in conform_courses(df).collect()}
    assert out[1].course_code == "X" and out[1].credit_hours == 3
    assert out[2].course_level == "Unknown" and out[2].credit_hours in (2, 3, 4)
    assert out[3].course_level == "Advanced" and out[3].credit_hours == 4


def test_accounts(spark):
    rows = [(1, "A1", "n", "Asset", "c"), (2, "A2", "n", "asset", None), (3, "A3", "n", None, "c"), (4, "A4", "n", " Revenue", "c")]
    df = spark.createDataFrame(rows, RAW_SCHEMAS["account_raw"])
    assert [r.account_type for r in conform_accounts(df).orderBy("account_id").collect()] == ["Asset", "Expense", "Expense", "Expense"]


def docs(spark, texts):
    return spark.createDataFrame([(f"{i:024x}", t) for i, t in enumerate(texts)], RAW_SCHEMAS["department_docs"])


def test_flatten_union_of_keys_and_empty(spark):
    flat = flatten_department_docs(
        docs(spark, ['{"department_id": 1, "budget": 10.5, "department_name": " Finance "}', '{"location": "x", "department_id": 2, "manager_id": null, "cost_center": "CC-1"}'])
    )
    rows = {r.department_id: r for r in flat.collect()}
    assert rows[1].department_name == " Finance " and float(rows[1].budget) == 10.5 and rows[1].location is None
    assert rows[2].cost_center == "CC-1" and rows[2].manager_id is None
    with pytest.raises(ValueError):
        flatten_department_docs(docs(spark, []))


def staff(spark, rows):
    full = [(e, "a", "b", " X@Y.Z ", "1", "2020-12-31", t, s, d, m, "Full-time", b, ln) for (e, t, s, d, m, b, ln) in rows]
    return spark.createDataFrame(full, RAW_SCHEMAS["staff_raw"])


def test_departments_managers(spark):
    flat = flatten_department_docs(docs(spark, ['{"department_id": 1, "manager_id": 7}', '{"department_id": 2, "manager_id": 99}', '{"department_id": 3}']))
    employees = staff(spark, [(7, "Lecturer", "50000", 1, None, "1", 1)])
    out = {r.department_id: r.manager_id for r in conform_departments(flat, employees).collect()}
    assert out == {1: 7, 2: 0, 3: 0}


def test_employees(spark):
    flat = flatten_department_docs(docs(spark, ['{"department_id": 1}', '{"department_id": 2}']))
    rows = [(7, "Lecturer", "50000", 1, "36.0", "1", 2), (7, "Lecturer", "1", 1, None, "0", 1), (8, None, "n/a", 5, None, "True", 3), (9, "Professor", "", None, "abc", None, 4)]
    out = {r.employee_id: r for r in conform_employees(staff(spark, rows), flat).collect()}
    assert out[7].manager_id == 0 and out[7].benefits_eligible is False and 40000 <= float(out[7].salary) <= 60000
    assert out[8].department_id in (1, 2) and 30000 <= float(out[8].salary) <= 120000 and out[8].benefits_eligible is True
    assert out[9].department_id in (1, 2) and out[9].salary is None and out[9].manager_id == 0
    assert out[9].email == "x@y.z" and float(out[9].tenure_years) == 5.0


def test_scan_documents_from_json_lines(spark, scratch_dir):
    import os

    from starling.sources.documents import DEPARTMENT_FIELDS, scan_documents

    path = os.path.join(scratch_dir, "docs.jsonl")
    with open(path, "w", encoding="utf-8") as out:
        out.write('{"_id": "a1", "department_id": 3, "budget": 1.25, "extra": "x"}\n{"department_id": 4, "location": "Y"}\n')
    flat = scan_documents(path, DEPARTMENT_FIELDS, spark=spark)
    assert "_id" not in flat.columns and flat.columns[-1] == "extra"
    rows = {r.department_id: r for r in flat.collect()}
    assert float(rows[3].budget) == 1.25 and rows[4].location == "Y" and rows[4].extra is None
    with pytest.raises(ValueError):
        scan_documents(path, DEPARTMENT_FIELDS, spark=spark, strict=True)
