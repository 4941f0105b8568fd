"""Finance reports: jobs of (spark, source_dir) over the staged tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starling.operators import conform as C
from starling.operators import reports as R
from starling.operators import spending
from starling.operators.rows import one_per_key
from starling.plans.warehouse import Warehouse


def monthly_revenue_expense(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and expense per month for the earliest twelve months with finance facts."""
    wh = Warehouse(spark, source_dir)
    return R.monthly_revenue_expense(wh.finance_rows, wh.dim_date_unique, 12, latest=False)


def monthly_revenue_expense_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and expense per month for the latest twelve months with finance facts."""
    wh = Warehouse(spark, source_dir)
    return R.monthly_revenue_expense(wh.finance_rows, wh.dim_date_unique, 12, latest=True)


def totals_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total finance amount per transaction type."""
    return R.totals_by_type(Warehouse(spark, source_dir).finance_rows)


def transaction_type_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue's and expense's share of the total finance amount."""
    return R.share_of_total(totals_by_type(spark, source_dir), "total_amount")


def department_spend_by_semester(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and expense per department and semester."""
    wh = Warehouse(spark, source_dir)
    return R.department_spend_by_semester(wh.finance_rows, wh.dim_date_unique, wh.departments_by_id)


def vendor_spend_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty vendors with the largest total expense."""
    wh = Warehouse(spark, source_dir)
    return R.vendor_spend_ranking(wh.finance_rows, C.one_vendor_per_id(wh.dim_vendor))


def department_budget_utilisation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each department document's budget against that department's 2025 expense."""
    wh = Warehouse(spark, source_dir)
    return R.department_budget_utilisation(wh.dim_department, wh.finance_rows, 2025)


def department_expense_running_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly expense per department with its year-to-date running total."""
    wh = Warehouse(spark, source_dir)
    return R.department_expense_running_total(wh.finance_rows, wh.dim_date_unique, wh.departments_by_id)


def vendor_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per department, the share of expense held by its top three vendors."""
    return R.vendor_concentration(Warehouse(spark, source_dir).finance_rows)


def suspected_duplicate_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expense postings that repeat an earlier one to the same vendor over the same amount."""
    wh = Warehouse(spark, source_dir)
    return R.suspected_duplicate_payments(one_per_key(wh.raw("ledger"), ["posting_id"]), wh.dim_account)


def month_close_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and expense per month as known when it was closed, beside today's figures."""
    wh = Warehouse(spark, source_dir)
    return R.month_close_restatement(wh.finance_rows, wh.raw("ledger").select("posting_id", "posted_at"))


def split_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vendors paid more than the approval limit within seven days through payments that each stay within it."""
    wh = Warehouse(spark, source_dir)
    return spending.split_payments(one_per_key(wh.raw("ledger"), ["posting_id"]), wh.dim_account)


def spend_level_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each department's monthly expense moved to a lasting new level, and by how much."""
    return spending.spend_level_shifts(Warehouse(spark, source_dir).finance_rows)
