"""Headed CSV sources and sinks."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Quote with doubled quotes, allow line breaks inside quoted fields, and keep
# leading and trailing spaces (Spark's writer trims them by default).
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a headed CSV folder, keeping column order; fields with commas,
    quotes or line breaks are quoted with doubled quotes; null is an empty field."""
    df.write.mode(mode).options(**_CSV_OPTIONS).csv(path)


def scan_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read a headed CSV folder or file. Without a schema every column is a
    string; with one, each field is converted with ``try_cast`` so that a bad
    value becomes null instead of failing the job."""
    raw = spark.read.options(**_CSV_OPTIONS).csv(path)
    if schema is None:
        return raw
    target = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return raw.select(
        *[F.expr(f"try_cast(`{f.name}` as {f.dataType.simpleString()})").alias(f.name) for f in target.fields]
    )


def csv_header(spark: SparkSession, path: str) -> list[str] | None:
    """Column names of a headed CSV folder; None when it is missing or holds no CSV part.
    Any other failure, such as a refused permission, is raised."""
    try:
        return spark.read.options(**_CSV_OPTIONS).csv(path).columns
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
