"""Extracting source tables into headed CSV folders, and reconciling the extract."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starling.sources.files import csv_header, scan_csv, write_csv

STATUS_SCHEMA = "table_name string, status string, rows_written bigint"
RECONCILE_SCHEMA = "table_name string, source_rows bigint, extract_rows bigint, columns int, matches boolean"

# A source is a function giving the table as a DataFrame, or None when the
# source catalog has no such table.
Source = Callable[[str], DataFrame | None]


def extract_tables(spark: SparkSession, source: Source, tables: list[str], target_dir: str) -> DataFrame:
    """Write each present, non-empty table whole as ``<target_dir>/<name>`` (a headed
    CSV folder, overwritten), with a status row per requested table.

    A table missing from the source is skipped; an empty one writes nothing.
    Rows are never dropped or changed, repeated ids included.
    """
    status = []
    for name in tables:
        df = source(name)
        if df is None:
            status.append((name, "missing", 0))
            continue
        rows = df.count()
        if rows == 0:
            status.append((name, "empty", 0))
            continue
        write_csv(df, os.path.join(target_dir, name))
        status.append((name, "written", rows))
    return spark.createDataFrame(status, STATUS_SCHEMA)


def reconcile_extract(spark: SparkSession, source: Source, tables: list[str], target_dir: str) -> DataFrame:
    """Source and extract row counts and header columns per table, with ``matches``.

    Extract rows are data records read back from the CSV (a quoted field with
    a line break belongs to one record).
    """
    result = []
    for name in tables:
        df = source(name)
        source_rows = df.count() if df is not None else None
        path = os.path.join(target_dir, name)
        header = csv_header(spark, path) if path_exists(spark, path) else None
        if header is None:
            result.append((name, source_rows, 0, None, False))
            continue
        extract_rows = scan_csv(spark, path).count()
        matches = df is not None and source_rows == extract_rows and header == df.columns
        result.append((name, source_rows, extract_rows, len(header), bool(matches)))
    return spark.createDataFrame(result, RECONCILE_SCHEMA)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def staged_source(spark: SparkSession, source_dir: str, names: dict[str, str]) -> Source:
    """A source over a folder of staged Parquet tables; ``names`` maps requested
    names to staged table names. Absent tables are reported as missing."""
    from starling.sources.staging import read_staged

    def read(name: str) -> DataFrame | None:
        staged = names.get(name)
        if staged is None:
            return None
        try:
            return read_staged(spark, source_dir, staged)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    return read

