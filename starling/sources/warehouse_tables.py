"""The ten typed warehouse tables: declared schemas, creation and loading.

Parquet tables do not enforce keys or lengths. Keys are checked by
``starling.operators.integrity.check_constraints`` before anything is loaded;
``check_domains`` reports on string lengths, value domains and precision.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Columns of each table in order: (name, Spark type, maximum text length or None).
WAREHOUSE_COLUMNS = {
    "dim_date": [
        ("date_key", "int", None), ("date", "date", None), ("year", "int", None), ("quarter", "int", None),
        ("month", "int", None), ("week", "int", None), ("day", "int", None), ("weekday", "string", 10),
        ("is_weekend", "boolean", None), ("semester", "string", 20),
    ],
    "dim_student": [
        ("student_id", "bigint", None), ("first_name", "string", 100), ("last_name", "string", 100), ("gender", "string", 10),
        ("birth_date", "date", None), ("admission_year", "int", None), ("program", "string", 100), ("city", "string", 100),
        ("country", "string", 100), ("created_at", "date", None), ("age", "int", None),
    ],
    "dim_course": [
        ("course_id", "bigint", None), ("course_code", "string", 20), ("course_name", "string", 200),
        ("department", "string", 100), ("credit_hours", "int", None), ("course_level", "string", 20),
    ],
    "dim_department": [
        ("department_id", "bigint", None), ("department_name", "string", 100), ("manager_id", "bigint", None),
        ("budget", "decimal(15,2)", None), ("location", "string", 100),
    ],
    "dim_employee": [
        ("employee_id", "bigint", None), ("first_name", "string", 100), ("last_name", "string", 100), ("email", "string", 150),
        ("phone", "string", 20), ("hire_date", "date", None), ("job_title", "string", 100), ("salary", "decimal(10,2)", None),
        ("department_id", "bigint", None), ("manager_id", "bigint", None), ("employment_type", "string", 50),
        ("benefits_eligible", "boolean", None), ("tenure_years", "decimal(4,1)", None),
    ],
    "dim_account": [
        ("account_id", "bigint", None), ("account_code", "string", 20), ("account_name", "string", 100),
        ("account_type", "string", 50), ("category", "string", 50),
    ],
    "dim_vendor": [
        ("vendor_id", "bigint", None), ("vendor_name", "string", 100), ("vendor_type", "string", 50),
        ("contact_person", "string", 100), ("phone", "string", 20), ("email", "string", 150),
    ],
    "fact_academics": [
        ("record_id", "bigint", None), ("date_key", "int", None), ("student_id", "bigint", None), ("course_id", "bigint", None),
        ("employee_id", "bigint", None), ("grade", "decimal(5,2)", None), ("attendance_percent", "decimal(5,2)", None),
        ("fee_paid", "decimal(10,2)", None), ("created_ts", "timestamp", None),
    ],
    "fact_hr_metrics": [
        ("record_id", "bigint", None), ("employee_id", "bigint", None), ("department_id", "bigint", None), ("date_key", "int", None),
        ("salary_amount", "decimal(10,2)", None), ("bonus_amount", "decimal(10,2)", None), ("overtime_hours", "decimal(5,2)", None),
        ("leave_days_taken", "int", None), ("performance_rating", "decimal(3,2)", None),
    ],
    "fact_finance": [
        ("record_id", "bigint", None), ("date_key", "int", None), ("account_id", "bigint", None), ("department_id", "bigint", None),
        ("vendor_id", "bigint", None), ("transaction_type", "string", None), ("amount", "decimal(15,2)", None),
        ("description", "string", 200), ("reference_number", "string", 50),
    ],
}

# Columns restricted to a set of values.
VALUE_DOMAINS = {("fact_finance", "transaction_type"): ["Revenue", "Expense"]}


def table_schema(table: str) -> StructType:
    return StructType.fromDDL(", ".join(f"`{n}` {t}" for n, t, _ in WAREHOUSE_COLUMNS[table]))


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Columns by name, in declared order, cast to the declared types."""
    return df.select(*[F.col(n).cast(t).alias(n) for n, t, _ in WAREHOUSE_COLUMNS[table]])


def create_warehouse(spark: SparkSession, location: str) -> None:
    """Create (or replace) the ten tables, empty and typed, under ``location``."""
    for table in WAREHOUSE_COLUMNS:
        spark.createDataFrame([], table_schema(table)).write.mode("overwrite").parquet(os.path.join(location, table))


def load_table(df: DataFrame, table: str, location: str, mode: str = "overwrite") -> None:
    """Write ``df`` as ``table``: columns matched by name and cast to the declared types."""
    conform_to_schema(df, table).write.mode(mode).parquet(os.path.join(location, table))


def check_domains(tables: dict[str, DataFrame]) -> DataFrame:
    """Count values longer than their column allows, outside their domain, or
    too large for their decimal type: (table_name, rule, column_name, violations).

    One aggregate per table covers all of its columns.
    """
    parts = []
    for table, df in tables.items():
        checks = []
        for name, dtype, length in WAREHOUSE_COLUMNS.get(table, []):
            if name not in df.columns:
                continue
            col = F.col(name)
            if length is not None:
                checks.append(("too_long", name, F.count_if(F.length(col) > length)))
            if dtype.startswith("decimal"):
                checks.append(("precision", name, F.count_if(col.isNotNull() & col.try_cast(dtype).isNull())))
            if (table, name) in VALUE_DOMAINS:
                checks.append(("outside_domain", name, F.count_if(col.isNotNull() & ~col.isin(*VALUE_DOMAINS[(table, name)]))))
        if not checks:
            continue
        counts = df.agg(*[expr.alias(f"c{i}") for i, (_, _, expr) in enumerate(checks)])
        stack = ", ".join(f"'{rule}', '{col}', c{i}" for i, (rule, col, _) in enumerate(checks))
        parts.append(
            counts.selectExpr(f"'{table}' as table_name", f"stack({len(checks)}, {stack}) as (rule, column_name, violations)")
            .select("table_name", "rule", "column_name", F.col("violations").cast("bigint"))
        )
    return reduce(DataFrame.unionByName, parts)
