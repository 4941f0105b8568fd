"""Conformed dimension jobs and the department document export."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from starling.operators.integrity import count_rows
from starling.plans.warehouse import Warehouse
from starling.session import run_folder
from starling.sources.files import write_csv


def conform_students(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed students aged 16 to 60, first line per id."""
    return Warehouse(spark, source_dir).dim_student


def conform_employees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed employees, first line per id, with tenure and banded salaries."""
    return Warehouse(spark, source_dir).dim_employee


def conform_courses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed course catalogue with course levels and repaired credit hours."""
    return Warehouse(spark, source_dir).dim_course


def conform_departments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Department documents with stripped names and checked managers."""
    return Warehouse(spark, source_dir).dim_department


def conform_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chart of accounts with account types inside the five allowed values."""
    return Warehouse(spark, source_dir).dim_account


def conform_vendors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vendor master with title-cased names and lower-cased emails."""
    return Warehouse(spark, source_dir).dim_vendor


def conform_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar with every attribute recomputed from the parsed date."""
    return Warehouse(spark, source_dir).dim_date


def quality_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows that survive cleansing in each of the seven conformed dimensions."""
    wh = Warehouse(spark, source_dir)
    return count_rows(
        {
            "students": wh.dim_student,
            "employees": wh.dim_employee,
            "courses": wh.dim_course,
            "departments": wh.dim_department,
            "accounts": wh.dim_account,
            "vendors": wh.dim_vendor,
            "dates": wh.dim_date,
        }
    )


def flatten_department_docs(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Flatten the department collection and write it as the department staging CSV.

    Writes a headed CSV folder (overwriting) at ``target``, by default a new
    folder under the shared working folder, and returns the flat table.
    """
    flat = Warehouse(spark, source_dir).department_docs_flat
    path = target or os.path.join(run_folder(spark, "department_staging"), "dim_department")
    write_csv(flat, path)
    return flat
