"""Full warehouse refresh and the dashboard's report groups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators import reports as R
from starling.operators.integrity import check_constraints, count_rows
from starling.operators.rows import materialize
from starling.plans.warehouse import Warehouse
from starling.session import run_folder
from starling.sources.warehouse_tables import load_table

# Tables in load order: departments before employees, facts last.
LOAD_ORDER = [
    "dim_date",
    "dim_department",
    "dim_employee",
    "dim_student",
    "dim_course",
    "dim_account",
    "dim_vendor",
    "fact_academics",
    "fact_hr_metrics",
    "fact_finance",
]


def refresh_warehouse(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Build all ten tables, validate every constraint, and write only if all pass.

    Returns one row per table: rows as built, its constraint violations, and
    whether it was written. When any violation exists nothing is written and
    the previous warehouse stays as it was. Tables are written in load
    order, each overwritten as a whole.
    """
    # The dimensions are written once, so that facts, counts, checks and writes share them.
    wh = Warehouse(spark, source_dir).materialize_dimensions()
    built = {**wh.dimensions(), **wh.facts()}
    violations = check_constraints(built).groupBy("table_name").agg(F.sum("violations").cast("bigint").alias("violations"))
    rows = count_rows(built, "table_name")
    report = rows.join(violations, "table_name", "left").select(
        "table_name", "rows", F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations")
    )
    summary = report.collect()
    clean = all(r["violations"] == 0 for r in summary)
    if clean:
        target = warehouse_dir or run_folder(spark, "warehouse")
        for name in LOAD_ORDER:
            load_table(built[name], name, target)
    return spark.createDataFrame(
        [(r["table_name"], r["rows"], r["violations"], clean) for r in summary],
        "table_name string, rows bigint, violations bigint, written boolean",
    )


def report_groups(wh: Warehouse) -> dict[str, dict[str, DataFrame]]:
    """The dashboard's report groups, each a dict of lazy reports."""
    return {
        "academic": {
            "grade_distribution": R.grade_distribution(wh.academic_rows),
            "grade_by_semester": R.grade_by_semester(wh.academic_rows, wh.dim_date_unique),
        },
        "demographics": {
            "gender_distribution": R.gender_distribution(wh.dim_student),
            "top_programs": R.top_programs(wh.dim_student),
        },
        "hr": {
            "salary_by_department": R.salary_by_department(wh.dim_employee, wh.departments_by_id),
            "top_job_titles": R.top_job_titles(wh.dim_employee),
        },
        "finance": {
            "monthly_revenue_expense": R.monthly_revenue_expense(wh.finance_rows, wh.dim_date_unique),
            "totals_by_type": R.totals_by_type(wh.finance_rows),
        },
        "department": {"budget_vs_performance": R.budget_vs_performance(wh.dim_department, wh.dim_employee, wh.hr_rows)},
        "instructor": {"top_instructors": R.top_instructors(wh.dim_employee, wh.academic_rows, wh.departments_by_id)},
    }


ALL_GROUPS = ["academic", "demographics", "hr", "finance", "department", "instructor"]


def run_insights(spark: SparkSession, source_dir: str, selected: list[str] | None = None) -> DataFrame:
    """Run only the chosen report groups (default all six) and give each report's row count.

    Unknown group names are ignored; an empty selection gives no rows. The
    counts of all chosen reports form one union, evaluated together.
    """
    chosen = ALL_GROUPS if selected is None else [g for g in selected if g in ALL_GROUPS]
    if not chosen:
        return spark.createDataFrame([], "report_group string, report_name string, rows bigint")
    wh = Warehouse(spark, source_dir)
    # Facts that several of the reports read are derived once.
    if {"academic", "instructor"} & set(chosen):
        wh.academic_rows = materialize(wh.academic_rows, "academic_rows")
    if "finance" in chosen:
        wh.finance_rows = materialize(wh.finance_rows, "finance_rows")
    groups = report_groups(wh)
    parts = [
        report.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
            F.lit(group).alias("report_group"), F.lit(name).alias("report_name"), "rows"
        )
        for group in chosen
        for name, report in groups[group].items()
    ]
    return reduce(DataFrame.unionByName, parts)

