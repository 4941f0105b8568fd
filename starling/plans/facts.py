"""Fact-table jobs, feed merges and pool draws."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators.feeds import merge_latest
from starling.operators.pool import assign_from_pool
from starling.operators.sampling import sample_distinct, sample_per_key
from starling.operators.facts import review_window
from starling.plans.warehouse import Warehouse
from starling.session import run_folder
from starling.streaming import snapshots

# Titles of teaching staff (exact case) who can be assigned to an enrolment.
TEACHING_TITLE_PATTERN = "Professor|Lecturer"


def _write_table(df: DataFrame, name: str, target_dir: str | None) -> DataFrame:
    spark = df.sparkSession
    path = os.path.join(target_dir, name) if target_dir else os.path.join(run_folder(spark, name), name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def build_academic_facts(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Academic facts with dense record ids, written as fact_academics."""
    return _write_table(Warehouse(spark, source_dir).fact_academics, "fact_academics", target_dir)


def build_hr_facts(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """HR facts for recent quarter-end reviews, written as fact_hr_metrics."""
    return _write_table(Warehouse(spark, source_dir).fact_hr_metrics, "fact_hr_metrics", target_dir)


def build_finance_facts(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Finance facts for postings from 2020 on, written as fact_finance."""
    return _write_table(Warehouse(spark, source_dir).fact_finance, "fact_finance", target_dir)


def merge_enrolment_corrections(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Upsert the enrolment feed into a current-state table (latest loaded_at per id).

    ``target`` is a versioned table (see ``starling.streaming.snapshots``): the
    feed is merged into its latest committed version and the result is
    written as the next version, so earlier versions stay readable and a
    merge of the same feed again gives an identical version. Without a
    target a new table is started under the shared working folder.
    """
    feed = Warehouse(spark, source_dir).raw("enrolments")
    root = target or run_folder(spark, "enrolments_current")
    versions = snapshots.committed_versions(spark, root)
    current = snapshots.read_latest(spark, root)
    merged = merge_latest(current, feed, "enrolment_id", "loaded_at").select(*feed.columns)
    version = versions[-1] + 1 if versions else 0
    snapshots.write_version(merged, root, version)
    return spark.read.parquet(snapshots.version_path(root, version))


def teaching_pool(employees: DataFrame) -> DataFrame:
    """Employees whose title contains Professor or Lecturer (exact case); all employees if none do."""
    teaching = employees.where(F.col("job_title").rlike(TEACHING_TITLE_PATTERN))
    return employees if teaching.isEmpty() else teaching


def assign_missing_instructors(spark: SparkSession, source_dir: str) -> DataFrame:
    """One uniformly drawn teaching employee for each current enrolment without an instructor."""
    wh = Warehouse(spark, source_dir)
    current = merge_latest(None, wh.raw("enrolments"), "enrolment_id", "loaded_at")
    missing = current.where(F.col("employee_id").isNull()).select("enrolment_id")
    return assign_from_pool(
        missing, teaching_pool(wh.dim_employee), "employee_id", "employee_id", wh.seed, "instructor", ["enrolment_id"]
    )


def sample_distinct_students(spark: SparkSession, source_dir: str, draws: int = 5000) -> DataFrame:
    """Draw 5,000 conformed student ids with replacement; keep each drawn id once."""
    wh = Warehouse(spark, source_dir)
    return sample_distinct(wh.dim_student, "student_id", draws, wh.seed, "student_draw")


def sample_review_dates(spark: SparkSession, source_dir: str, per_employee: int = 8, fallback: int = 4) -> DataFrame:
    """Up to eight distinct eligible review dates per employee, without replacement.

    Eligible days are calendar days of the last two years in quarter-end
    months; with none, up to four days of the whole calendar are drawn.
    """
    wh = Warehouse(spark, source_dir)
    days = wh.dim_date_unique.select("date_key").where(F.col("date_key").isNotNull())
    eligible = review_window(days, wh.as_of)
    employees = wh.dim_employee.select("employee_id")
    if eligible.isEmpty():
        return sample_per_key(employees, "employee_id", days, "date_key", fallback, wh.seed, "review_date")
    return sample_per_key(employees, "employee_id", eligible, "date_key", per_employee, wh.seed, "review_date")

