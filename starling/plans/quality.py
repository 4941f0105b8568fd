"""Data-quality jobs: constraints, orphans, feed validation, duplicates, lateness, hierarchy."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators.calendar import calendar_gaps as missing_days
from starling.operators.cleanse import dates_by_layout
from starling.operators.facts import finance_fact_rows, splittable
from starling.operators.feeds import duplicate_stats, late_arrivals, union_all, watermark_lag
from starling.operators.hierarchy import manager_chains
from starling.operators.integrity import check_constraints as constraint_counts
from starling.operators.integrity import flag_rules, orphan_keys as find_orphans, rule_counts
from starling.plans.warehouse import Warehouse
from starling.session import run_folder
from starling.sources.warehouse_tables import check_domains as domain_counts

FEEDS = [("enrolments", "enrolment_id", "loaded_at"), ("reviews", "review_id", "submitted_at"), ("ledger", "posting_id", "posted_at")]

# The layouts of text dates in the extracts.
DATE_LAYOUTS = ["YYYY-MM-DD", "YYYY-MM-DD hh:mm:ss", "MM/DD/YYYY"]


def check_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Primary- and foreign-key violations of the warehouse as built, before loading."""
    wh = Warehouse(spark, source_dir).materialize_dimensions()
    return constraint_counts({**wh.dimensions(), **wh.facts()})


def orphan_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct child keys in the feeds and the staff extract that have no parent row."""
    wh = Warehouse(spark, source_dir)
    staff, depts = wh.raw("staff_raw"), wh.department_docs_flat
    enr, rev, led = wh.raw("enrolments"), wh.raw("reviews"), wh.raw("ledger")
    return find_orphans(
        [
            ("enrolments.student_id", enr, "student_id", wh.dim_student, "student_id"),
            ("enrolments.course_id", enr, "course_id", wh.raw("course_raw"), "course_id"),
            ("enrolments.employee_id", enr, "employee_id", staff, "employee_id"),
            ("reviews.employee_id", rev, "employee_id", staff, "employee_id"),
            ("ledger.account_id", led, "account_id", wh.raw("account_raw"), "account_id"),
            ("ledger.vendor_id", led, "vendor_id", wh.raw("vendor_raw"), "vendor_id"),
            ("ledger.department_id", led, "department_id", depts, "department_id"),
            ("staff_raw.department_id", staff, "department_id", depts, "department_id"),
        ]
    )


def _known(df: DataFrame, key: str, marker: str) -> DataFrame:
    return df.select(F.col(key)).where(F.col(key).isNotNull()).distinct().withColumn(marker, F.lit(True))


def feed_rules(wh: Warehouse) -> dict[str, tuple[DataFrame, dict]]:
    """Each feed with its rule columns: (flagged feed, rule names)."""
    enr = (
        wh.raw("enrolments")
        .join(splittable(_known(wh.dim_student, "student_id", "_student")), "student_id", "left")
        .join(splittable(_known(wh.raw("course_raw"), "course_id", "_course")), "course_id", "left")
        .join(F.broadcast(_known(wh.raw("calendar_raw"), "date_key", "_day")), "date_key", "left")
    )
    rev = wh.raw("reviews").join(splittable(_known(wh.raw("staff_raw"), "employee_id", "_employee")), "employee_id", "left")
    led = (
        wh.raw("ledger")
        .join(F.broadcast(_known(wh.raw("account_raw"), "account_id", "_account")), "account_id", "left")
        .join(splittable(_known(wh.raw("vendor_raw"), "vendor_id", "_vendor")), "vendor_id", "left")
    )
    return {
        "enrolments": (
            enr,
            {
                "unknown_student": F.col("_student").isNull(),
                "unknown_course": F.col("_course").isNull(),
                "unknown_date": F.col("_day").isNull(),
                "null_grade": F.col("base_grade").isNull(),
                "null_employee": F.col("employee_id").isNull(),
            },
        ),
        "reviews": (
            rev,
            {"unknown_employee": F.col("_employee").isNull(), "null_rating": F.col("base_rating").isNull()},
        ),
        "ledger": (
            led,
            {
                "unknown_account": F.col("_account").isNull(),
                "unknown_vendor": F.col("vendor_id").isNotNull() & F.col("_vendor").isNull(),
                "null_vendor": F.col("vendor_id").isNull(),
                "null_amount": F.col("base_amount").isNull(),
                "negative_amount": F.col("base_amount") < 0,
            },
        ),
    }


def validate_feeds(spark: SparkSession, source_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Count rows failing each feed rule and quarantine them.

    Failing rows, with the names of the rules they break, are written to
    ``<quarantine_dir>/<feed>_quarantine``; rows that pass are written
    unchanged to ``<quarantine_dir>/<feed>_passed``. Each feed is flagged
    once, materialised, and the counts are read from the written rows.
    """
    wh = Warehouse(spark, source_dir)
    base = quarantine_dir or run_folder(spark, "feed_validation")
    counts = []
    for feed, (df, rules) in feed_rules(wh).items():
        columns = wh.raw(feed).columns
        flagged = flag_rules(df, rules).select(*columns, "failed_rules")
        flagged_path = os.path.join(base, f"{feed}_flagged")
        flagged.write.mode("overwrite").parquet(flagged_path)
        written = spark.read.parquet(flagged_path)
        failing = written.where(F.size("failed_rules") > 0)
        failing.write.mode("overwrite").parquet(os.path.join(base, f"{feed}_quarantine"))
        written.where(F.size("failed_rules") == 0).select(*columns).write.mode("overwrite").parquet(
            os.path.join(base, f"{feed}_passed")
        )
        counts.append(rule_counts(written, feed, list(rules)))
    return union_all(counts)


def duplicate_feed_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed: rows, distinct ids, exact re-sent rows and ids with differing versions."""
    wh = Warehouse(spark, source_dir)
    return union_all([duplicate_stats(wh.raw(feed), feed, key) for feed, key, _ in FEEDS])


def late_arrivals_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed and business month: rows, rows over a week late, longest delay in days."""
    wh = Warehouse(spark, source_dir)
    return union_all([late_arrivals(wh.raw(feed), feed, arrival) for feed, _, arrival in FEEDS])


def manager_hierarchy_depth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each employee's manager chain: top manager, depth, loops, direct reports."""
    return manager_chains(Warehouse(spark, source_dir).dim_employee)


def check_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values of the built warehouse that are too long for their column, outside
    their value domain, or too large for their decimal type, per table and column."""
    wh = Warehouse(spark, source_dir)
    # Amounts are kept wide here: as stored amounts, those too large would stop the job instead of being counted.
    finance = finance_fact_rows(wh.raw("ledger"), wh.dim_account, wh.dim_department, wh.dim_vendor, "decimal(20,2)")
    tables = {**wh.dimensions(), "fact_academics": wh.academic_rows, "fact_hr_metrics": wh.hr_rows, "fact_finance": finance}
    return domain_counts(tables)


def parse_dates_by_layout(spark: SparkSession, source_dir: str, layouts: list[str] | None = None) -> DataFrame:
    """The date in each text date of the staff and student extracts, and the declared layout it fits.

    Pass ``DD/MM/YYYY`` for day-first sources; the first layout that fits decides.
    """
    wh, wanted = Warehouse(spark, source_dir), layouts or DATE_LAYOUTS
    staff = dates_by_layout(wh.raw("staff_raw"), "staff_raw", ["hire_date"], wanted)
    return staff.unionByName(dates_by_layout(wh.raw("student_raw"), "student_raw", ["birth_date", "created_at"], wanted))


def calendar_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days between the first and last staged calendar day that the calendar lacks."""
    return missing_days(Warehouse(spark, source_dir).dim_date)


def feed_watermark_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed and hour of arrival, how far the business dates trail the arrival clock."""
    wh = Warehouse(spark, source_dir)
    return union_all([watermark_lag(wh.raw(feed), feed, arrival) for feed, _, arrival in FEEDS])
