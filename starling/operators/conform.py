"""Conforming the seven dimensions from their staging tables.

Every repair that draws a value hashes it from the seed and the row's key
(``starling.functions.draws``), so a rerun gives the same dimension.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.functions.dates import calendar_columns
from starling.functions.text import strip_space
from starling.operators.cleanse import (
    classify_code,
    code_class,
    coerce_dates,
    dedup_first,
    default_domain,
    derive_age,
    derive_tenure,
    fill_nulls,
    filter_range,
    impute_domain,
    impute_range,
    normalize_names,
    normalize_text,
    remap_values,
    repair_by_band,
)
from starling.operators.integrity import repair_fk_reassign, repair_fk_sentinel

AS_OF = dt.date(2025, 12, 31)
SEED = 42

# Program names written short in the source, and their full names.
PROGRAM_NAMES = {
    "BS Software Eng": "BS Software Engineering",
    "BS Electrical": "BS Electrical Engineering",
}

# The five account types; anything else is filed as an expense.
ACCOUNT_TYPES = ["Asset", "Liability", "Equity", "Revenue", "Expense"]
DEFAULT_ACCOUNT_TYPE = "Expense"

# Valid credit hours per course.
CREDIT_HOURS = [2, 3, 4]

# Salary band per job title, in thousands, both ends included.
SALARY_BANDS = {
    "Professor": (70, 120),
    "Associate Professor": (60, 90),
    "Assistant Professor": (50, 75),
    "Lecturer": (40, 60),
    "HR Manager": (55, 80),
    "Finance Officer": (45, 70),
    "Department Head": (80, 130),
    "Administrative Assistant": (35, 50),
    "IT Support": (40, 65),
    "Research Assistant": (30, 45),
}
# Band for any other (or null) title, in thousands.
DEFAULT_SALARY_BAND = (30, 120)

# Course level by the first number in the course code: below 200, below 400, otherwise.
LEVEL_BOUNDS = [(200, "Introductory"), (400, "Intermediate")]
TOP_LEVEL = "Advanced"
UNKNOWN_LEVEL = "Unknown"

STUDENT_AGE_RANGE = (16, 60)
FIRST_ADMISSION_YEAR = 2000
REDRAWN_ADMISSION_FROM = 2019


def conform_students(raw: DataFrame, as_of: dt.date = AS_OF, seed: int = SEED) -> DataFrame:
    """Clean names and places, parse dates, derive age, keep ages 16-60, keep the
    first line per student, repair admission years and expand short programs.

    The age filter runs before the first-line rule, so a first line of an
    under-age duplicate gives way to the next line of that student.
    """
    df = normalize_names(raw, ["first_name", "last_name", "city", "country"])
    df = coerce_dates(df, ["birth_date", "created_at"])
    df = derive_age(df, "birth_date", as_of)
    df = filter_range(df, "age", *STUDENT_AGE_RANGE)
    df = dedup_first(df, ["student_id"], ["line_no"])
    df = impute_range(
        df, "admission_year", (FIRST_ADMISSION_YEAR, as_of.year), (REDRAWN_ADMISSION_FROM, as_of.year), "student_id", seed
    )
    df = remap_values(df, "program", PROGRAM_NAMES)
    return df.select(
        "student_id", "first_name", "last_name", "gender", "birth_date", "admission_year", "program", "city", "country",
        "created_at", "age",
    )


def parse_flag(c) -> F.Column:
    """1 or true gives true, 0 or false gives false, in any case; anything else null."""
    text = F.lower(strip_space(c))
    return F.when(text.isin("1", "true"), F.lit(True)).when(text.isin("0", "false"), F.lit(False))


def conform_employees(
    raw: DataFrame, departments: DataFrame, as_of: dt.date = AS_OF, seed: int = SEED
) -> DataFrame:
    """Keep the first line per employee and cleanse it: names, email, manager,
    department (unknown or null reassigned to a valid one by a hashed draw),
    hire date, tenure, salary band and benefits flag.

    ``departments`` supplies the valid ``department_id`` values.
    """
    df = dedup_first(raw, ["employee_id"], ["line_no"])
    df = normalize_names(df, ["first_name", "last_name"])
    df = normalize_text(df, {"email": "lower"})
    df = fill_nulls(df, "manager_id", 0)
    df = repair_fk_reassign(df, "department_id", departments, "department_id", "employee_id", seed, "department")
    df = coerce_dates(df, ["hire_date"])
    df = derive_tenure(df, "hire_date", as_of)
    bands = {title: (lo * 1000, hi * 1000) for title, (lo, hi) in SALARY_BANDS.items()}
    default = (DEFAULT_SALARY_BAND[0] * 1000, DEFAULT_SALARY_BAND[1] * 1000)
    df = repair_by_band(df, "salary", "job_title", bands, default, "employee_id", seed)
    return df.select(
        "employee_id", "first_name", "last_name", "email", "phone", "hire_date", "job_title", "salary", "department_id",
        "manager_id", "employment_type", parse_flag("benefits_eligible").alias("benefits_eligible"), "tenure_years",
    )


def course_level(code) -> F.Column:
    """Level from the first run of digits in a course code; no digits gives Unknown."""
    return code_class(code, LEVEL_BOUNDS, TOP_LEVEL, UNKNOWN_LEVEL)


def conform_courses(raw: DataFrame, seed: int = SEED) -> DataFrame:
    """Keep the first line per course, strip and upper-case the code, derive the
    level and redraw credit hours outside 2-4 (or null) uniformly from 2, 3, 4."""
    df = dedup_first(raw, ["course_id"], ["line_no"])
    df = normalize_text(df, {"course_code": "upper"})
    df = impute_domain(df, "credit_hours", CREDIT_HOURS, "course_id", seed)
    df = classify_code(df, "course_code", LEVEL_BOUNDS, TOP_LEVEL, UNKNOWN_LEVEL, "course_level")
    return df.select("course_id", "course_code", "course_name", "department", "credit_hours", "course_level")


def conform_departments(flat_departments: DataFrame, employee_ids: DataFrame) -> DataFrame:
    """Strip department names; a manager that is null, absent or not an
    employee becomes 0. Repeated department ids are kept.

    ``employee_ids`` is any table with an ``employee_id`` column.
    """
    df = normalize_text(flat_departments, {"department_name": "keep"})
    df = repair_fk_sentinel(df, "manager_id", employee_ids, "employee_id", 0)
    return df.select("department_id", "department_name", "manager_id", F.col("budget").cast("decimal(15,2)"), "location")


def conform_accounts(raw: DataFrame) -> DataFrame:
    """An account type outside the five allowed values (exact text), or null, becomes Expense."""
    return default_domain(raw, "account_type", ACCOUNT_TYPES, DEFAULT_ACCOUNT_TYPE).select(
        "account_id", "account_code", "account_name", "account_type", "category"
    )


def conform_vendors(raw: DataFrame) -> DataFrame:
    """Title-case vendor and contact names, lower-case emails; re-exported rows are kept."""
    df = normalize_names(raw, ["vendor_name", "contact_person"])
    df = normalize_text(df, {"email": "lower"})
    return df.select("vendor_id", "vendor_name", "vendor_type", "contact_person", "phone", "email")


def calendar_attributes(df: DataFrame, col: str = "date") -> DataFrame:
    """Replace (or add) year, quarter, month, ISO week, day, weekday, weekend flag
    and semester, all computed from the date column ``col``."""
    parts = calendar_columns(col)
    names = ["year", "quarter", "month", "week", "day", "weekday", "is_weekend", "semester"]
    kept = [parts[c].alias(c) if c in names else F.col(c) for c in df.columns]
    return df.select(*kept, *[parts[c].alias(c) for c in names if c not in df.columns])


def conform_calendar(raw: DataFrame) -> DataFrame:
    """Parse the date (time dropped) and recompute every calendar attribute from it."""
    df = calendar_attributes(coerce_dates(raw, ["date"]), "date")
    return df.select(
        F.col("date_key").cast("int").alias("date_key"), "date", "year", "quarter", "month", "week", "day", "weekday",
        "is_weekend", "semester",
    )


def one_department_per_id(departments: DataFrame) -> DataFrame:
    """One row per department id: the smallest stripped name and budget among its documents."""
    return departments.groupBy("department_id").agg(
        F.min("department_name").alias("department_name"), F.min("budget").alias("budget")
    )


def one_vendor_per_id(vendors: DataFrame) -> DataFrame:
    """One row per vendor id (re-exported rows are copies)."""
    return vendors.groupBy("vendor_id").agg(F.min("vendor_name").alias("vendor_name"))


def one_day_per_key(calendar: DataFrame) -> DataFrame:
    """One calendar row per date key (repeated days are copies)."""
    return calendar.dropDuplicates(["date_key"])
