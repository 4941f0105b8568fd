"""Staged raw tables, read with declared schemas.

Each staged input is a Parquet table ``<folder>/<name>.parquet``. Reading with
a declared schema keeps the job independent of schema inference and lets the
scan prune columns and push filters down.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RAW_SCHEMAS = {
    "staff_raw": (
        "employee_id bigint, first_name string, last_name string, email string, phone string, hire_date string, "
        "job_title string, salary string, department_id bigint, manager_id string, employment_type string, "
        "benefits_eligible string, line_no bigint"
    ),
    "student_raw": (
        "student_id bigint, first_name string, last_name string, gender string, birth_date string, "
        "admission_year int, program string, city string, country string, created_at string, line_no bigint"
    ),
    "course_raw": (
        "course_id bigint, course_code string, course_name string, department string, credit_hours int, line_no bigint"
    ),
    "vendor_raw": (
        "vendor_id bigint, vendor_name string, vendor_type string, contact_person string, phone string, email string"
    ),
    "department_docs": "doc_id string, doc string",
    "account_raw": "account_id bigint, account_code string, account_name string, account_type string, category string",
    "calendar_raw": (
        "date_key int, date string, year int, quarter int, month int, week int, day int, weekday string, "
        "is_weekend boolean, semester string"
    ),
    "enrolments": (
        "enrolment_id bigint, student_id bigint, course_id bigint, employee_id bigint, date_key int, "
        "base_grade decimal(7,3), attendance_delta decimal(7,3), discounted boolean, loaded_at timestamp"
    ),
    "review_authors": "review_id bigint, reviewer_id bigint",
    "enrolment_status": "enrolment_id bigint, status string, changed_at timestamp",
    "reviews": (
        "review_id bigint, employee_id bigint, date_key int, base_rating decimal(5,3), overtime_hours decimal(5,2), "
        "leave_days_taken int, submitted_at timestamp"
    ),
    "ledger": (
        "posting_id bigint, date_key int, account_id bigint, department_id bigint, vendor_id bigint, "
        "base_amount decimal(15,2), ref_no int, posted_at timestamp"
    ),
}


def table_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def read_staged(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one staged table with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(source_dir, name))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a directory, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_staged_stream(spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one staged table as a stream: each new Parquet file is new input.

    A staged table may be a folder of files (a growing feed) or one file;
    a single file is read through a one-file pattern.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(source_dir, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("basePath", source_dir).parquet(path[:-1] + "[" + path[-1] + "]")
