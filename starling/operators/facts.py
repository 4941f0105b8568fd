"""Fact builders: business rules applied to activity feeds joined to dimensions.

Each builder returns the fact rows without record ids; ``with_record_ids``
numbers them densely in feed-id order (``starling.operators.ids``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.functions.dates import key_of
from starling.operators.conform import AS_OF, one_day_per_key, one_department_per_id, one_vendor_per_id
from starling.operators.ids import assign_dense_ids
from starling.operators.rows import keep_latest, one_per_key

# Grade adjustments by course level, and for mature students.
LEVEL_GRADE_ADJUSTMENT = {"Advanced": -5, "Introductory": 5}
MATURE_AGE = 25
MATURE_GRADE_BONUS = 3
GRADE_RANGE = (0, 100)
ATTENDANCE_RANGE = (60, 100)
FEE_PER_CREDIT_HOUR = 250
DISCOUNT_FACTOR = "0.8"

# Rating adjustments for long tenure and professorial titles; ratings lie in 1..5.
TENURE_BONUS_YEARS = 5
TENURE_RATING_BONUS = "0.3"
PROFESSOR_RATING_BONUS = "0.2"
RATING_RANGE = (1, 5)
BONUS_DIVISOR = 20
REVIEW_MONTHS = [3, 6, 9, 12]
REVIEW_LOOKBACK_MONTHS = 24

# Finance: postings from this year on; departments whose amounts are uplifted.
FIRST_FINANCE_YEAR = 2020
UPLIFT_DEPARTMENTS = ["Finance", "Administration"]
UPLIFT_FACTOR = "1.5"


def _clamp(value, lo, hi):
    """Clamp a column to [lo, hi]; null stays null (least/greatest skip nulls)."""
    return F.when(value.isNull(), F.lit(None)).otherwise(F.least(F.greatest(value, F.lit(lo)), F.lit(hi)))


def _dec(text: str):
    return F.lit(text).cast("decimal(4,2)")


def latest_enrolments(enrolments: DataFrame) -> DataFrame:
    """The current version of each enrolment: the row with the latest loaded_at."""
    return keep_latest(enrolments, ["enrolment_id"], "loaded_at")


def splittable(dimension: DataFrame) -> DataFrame:
    """A dimension dealt out evenly, for joins in which a key of the facts may be hot.

    A dimension fresh from a ranking window is partitioned by its key already. A join would
    reuse that, and adaptive execution can't split a hot key then. Behind this exchange the
    join shuffles both sides itself, and the hot key's partition can be split.
    """
    return dimension.hint("rebalance")


def academic_fact_rows(
    enrolments: DataFrame, students: DataFrame, courses: DataFrame, calendar: DataFrame, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Academic facts (without record ids) from the enrolment feed.

    Keeps the latest version of each enrolment, drops rows without a
    conformed student, course or calendar day, and applies the grade,
    attendance and fee rules. Calendar days (one row per day) are broadcast;
    the course and student joins are left to the planner, which broadcasts a
    side only when its measured size is under the broadcast threshold and
    otherwise sort-merge joins, splitting a hot key (see ``splittable``).
    ``keep`` names feed columns to pass on with the facts.
    """
    return academic_rules(latest_enrolments(enrolments), students, courses, calendar, keep)


def academic_rules(
    current: DataFrame, students: DataFrame, courses: DataFrame, calendar: DataFrame, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Academic facts for enrolment rows that are already one version per id."""
    days = one_day_per_key(calendar).select("date_key")
    joined = (
        current.join(F.broadcast(days), "date_key", "left_semi")
        .join(splittable(courses.select("course_id", "course_level", "credit_hours")), "course_id")
        .join(splittable(students.select("student_id", "age")), "student_id")
    )
    level = F.col("course_level")
    adjustment = F.lit(0)
    for name, delta in LEVEL_GRADE_ADJUSTMENT.items():
        adjustment = F.when(level == name, F.lit(delta)).otherwise(adjustment)
    adjustment = adjustment + F.when(F.col("age") > MATURE_AGE, F.lit(MATURE_GRADE_BONUS)).otherwise(F.lit(0))
    clamped = _clamp(F.col("base_grade") + adjustment, *GRADE_RANGE)
    attendance = _clamp(clamped + F.col("attendance_delta"), *ATTENDANCE_RANGE)
    fee = F.col("credit_hours") * F.lit(FEE_PER_CREDIT_HOUR) * F.when(
        F.col("discounted"), F.lit(DISCOUNT_FACTOR).cast("decimal(3,2)")
    ).otherwise(F.lit(1))
    return joined.select(
        "enrolment_id",
        F.col("date_key").cast("int").alias("date_key"),
        "student_id",
        "course_id",
        "employee_id",
        F.round(clamped, 1).cast("decimal(5,2)").alias("grade"),
        F.round(attendance, 1).cast("decimal(5,2)").alias("attendance_percent"),
        fee.cast("decimal(10,2)").alias("fee_paid"),
        *keep,
    )


def review_window(reviews: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Reviews dated on or after ``as_of`` minus two years in a quarter-end month.

    Written on the integer date key, so the range test reaches the Parquet
    scan as a pushed filter.
    """
    leap_day = (as_of.month, as_of.day) == (2, 29)
    cutoff = as_of.replace(year=as_of.year - REVIEW_LOOKBACK_MONTHS // 12, day=28 if leap_day else as_of.day)
    month = (F.col("date_key") / 100).cast("int") % 100
    return reviews.where((F.col("date_key") >= key_of(cutoff)) & month.isin(*REVIEW_MONTHS))


def hr_fact_rows(reviews: DataFrame, employees: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """HR facts (without record ids) from the review feed.

    One row per review id, quarter-end reviews of the last two years (all
    reviews when none qualify), salary and department from the employee
    (0 when unknown), rating and bonus rules applied.
    """
    # Re-sent rows are copies, so the date window can run before the
    # deduplication and reach the Parquet scan as a pushed filter.
    recent = review_window(reviews, as_of)
    return hr_rules(one_per_key(reviews if recent.isEmpty() else recent, ["review_id"]), employees)


def hr_rules(chosen: DataFrame, employees: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """HR facts (keyed by review_id) for reviews already chosen; ``keep`` names feed columns to pass on."""
    staff = employees.select(
        "employee_id",
        F.col("department_id").alias("_emp_department"),
        F.col("salary").alias("_salary"),
        "tenure_years",
        "job_title",
    )
    joined = chosen.join(splittable(staff), "employee_id", "left")
    raw_rating = (
        F.col("base_rating")
        + F.when(F.col("tenure_years") > TENURE_BONUS_YEARS, _dec(TENURE_RATING_BONUS)).otherwise(F.lit(0))
        + F.when(F.col("job_title").contains("Professor"), _dec(PROFESSOR_RATING_BONUS)).otherwise(F.lit(0))
    )
    rating = _clamp(raw_rating, *RATING_RANGE)
    salary = F.coalesce(F.col("_salary"), F.lit(0).cast("decimal(10,2)")).cast("decimal(10,2)")
    return joined.select(
        "review_id",
        "employee_id",
        F.coalesce(F.col("_emp_department"), F.lit(0)).cast("bigint").alias("department_id"),
        F.col("date_key").cast("int").alias("date_key"),
        salary.alias("salary_amount"),
        F.round(salary * rating / F.lit(BONUS_DIVISOR), 2).cast("decimal(10,2)").alias("bonus_amount"),
        "overtime_hours",
        "leave_days_taken",
        F.round(rating, 1).cast("decimal(3,2)").alias("performance_rating"),
        *keep,
    )


def finance_window(ledger: DataFrame) -> DataFrame:
    """Postings dated in or after the first finance year (a pushed date-key filter)."""
    return ledger.where(F.col("date_key") >= FIRST_FINANCE_YEAR * 10000 + 101)


def finance_rules(
    postings: DataFrame,
    accounts: DataFrame,
    departments: DataFrame,
    vendors: DataFrame,
    amount_type: str = "decimal(15,2)",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Finance facts (keyed by posting_id) for postings already chosen.

    Accounts are inner-joined (null or unknown accounts drop out); departments
    and vendors are left-joined one row per id. The chart of accounts and the
    department list are small fixed tables and are broadcast; the vendor
    master grows with the data, so its join strategy is left to the planner.
    A wider ``amount_type`` keeps uplifted amounts that the stored type can't hold.
    ``keep`` names feed columns to pass on with the facts.
    """
    depts = one_department_per_id(departments).select(
        "department_id", F.col("department_name").alias("_department_name")
    )
    vends = one_vendor_per_id(vendors).select(F.col("vendor_id").alias("_vendor_id"), F.col("vendor_name").alias("_vendor_name"))
    joined = (
        postings.join(F.broadcast(accounts.select("account_id", "account_type", "category")), "account_id")
        .join(F.broadcast(depts), "department_id", "left")
        # Postings without a vendor match none; a key of their own spreads them over all tasks.
        .withColumn("_vendor", F.coalesce("vendor_id", F.xxhash64("posting_id")))
        .join(splittable(vends), (F.col("_vendor") == F.col("_vendor_id")) & F.col("vendor_id").isNotNull(), "left")
    )
    kind = F.when(F.col("account_type") == "Expense", F.lit("Expense")).otherwise(F.lit("Revenue"))
    factor = F.when(F.col("_department_name").isin(*UPLIFT_DEPARTMENTS), F.lit(UPLIFT_FACTOR).cast("decimal(2,1)")).otherwise(
        F.lit(1)
    )
    description = F.concat(
        kind, F.lit(" for "), F.coalesce(F.col("category"), F.lit("")), F.lit(" - "), F.coalesce(F.col("_vendor_name"), F.lit(""))
    )
    return joined.select(
        "posting_id",
        F.col("date_key").cast("int").alias("date_key"),
        "account_id",
        "department_id",
        "vendor_id",
        kind.alias("transaction_type"),
        F.round(F.col("base_amount") * factor, 2).cast(amount_type).alias("amount"),
        description.alias("description"),
        F.concat(F.lit("REF"), F.col("ref_no").cast("string")).alias("reference_number"),
        *keep,
    )


def finance_fact_rows(
    ledger: DataFrame, accounts: DataFrame, departments: DataFrame, vendors: DataFrame, amount_type: str = "decimal(15,2)"
) -> DataFrame:
    """Finance facts (without record ids): one row per posting id, postings from
    2020 on (all when none qualify), account, department and vendor rules applied."""
    recent = finance_window(ledger)
    chosen = one_per_key(ledger if recent.isEmpty() else recent, ["posting_id"])
    return finance_rules(chosen, accounts, departments, vendors, amount_type)


def with_record_ids(rows: DataFrame, feed_key: str, name: str) -> DataFrame:
    """Number fact rows 1..n densely in ``feed_key`` order and drop the feed key."""
    numbered = assign_dense_ids(rows, [feed_key], "record_id", name=name)
    return numbered.drop(feed_key)
