"""Source extraction jobs: employees and students to headed CSV folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starling.session import run_folder
from starling.sources.extract import extract_tables, reconcile_extract as reconcile, staged_source

# Requested table names and the source tables they are read from.
SOURCE_TABLES = {"employees": "staff_raw", "students": "student_raw"}


def _target(spark: SparkSession, target_dir: str | None) -> str:
    return target_dir or run_folder(spark, "extract")


def extract_source_tables(
    spark: SparkSession, source_dir: str, target_dir: str | None = None, tables: list[str] | None = None
) -> DataFrame:
    """Extract employees and students into headed CSV folders with a status per table."""
    source = staged_source(spark, source_dir, SOURCE_TABLES)
    return extract_tables(spark, source, tables or list(SOURCE_TABLES), _target(spark, target_dir))


def reconcile_extract(
    spark: SparkSession, source_dir: str, target_dir: str | None = None, tables: list[str] | None = None
) -> DataFrame:
    """Extract (when no extract folder is given), then compare source and extract
    row counts and headers per table."""
    requested = tables or list(SOURCE_TABLES)
    source = staged_source(spark, source_dir, SOURCE_TABLES)
    if target_dir is None:
        target_dir = _target(spark, None)
        extract_tables(spark, source, requested, target_dir)
    return reconcile(spark, source, requested, target_dir)
