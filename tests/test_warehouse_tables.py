"""Typed warehouse tables, domain checks and the calendar spine on rows built here."""

import datetime as dt
import os
from decimal import Decimal

from starling.operators.calendar import calendar_gaps, date_spine
from starling.sources.warehouse_tables import WAREHOUSE_COLUMNS, check_domains, create_warehouse, load_table, table_schema


def test_date_spine_covers_both_ends(spark):
    days = date_spine(spark, dt.date(2023, 12, 30), dt.date(2025, 1, 2)).orderBy("date").collect()
    assert len(days) == 370 and days[0].date_key == 20231230 and days[-1].date_key == 20250102
    dec30 = [d for d in days if d.date_key == 20241230][0]
    assert (dec30.week, dec30.year, dec30.semester, dec30.weekday) == (1, 2024, "Fall 2024", "Monday")


def test_calendar_gaps(spark):
    calendar = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 1, 4),), (None,), (dt.date(2024, 1, 4),)], "date date")
    assert [r.date_key for r in calendar_gaps(calendar).orderBy("date").collect()] == [20240102, 20240103]


def test_create_and_load_typed_tables(spark, scratch_dir):
    create_warehouse(spark, scratch_dir)
    for table in WAREHOUSE_COLUMNS:
        df = spark.read.parquet(os.path.join(scratch_dir, table))
        assert df.count() == 0 and [f.name for f in df.schema.fields] == [f.name for f in table_schema(table).fields]
    rows = spark.createDataFrame([("x", 7, 3)], "account_type string, account_id int, extra int")
    load_table(rows.selectExpr("account_id", "'A1' as account_code", "'n' as account_name", "account_type", "null as category"), "dim_account", scratch_dir)
    back = spark.read.parquet(os.path.join(scratch_dir, "dim_account"))
    assert back.schema == table_schema("dim_account") and back.collect()[0].account_id == 7


def test_check_domains(spark):
    vendors = spark.createDataFrame([(1, "x" * 101, "t", None, "1" * 21, "e")], "vendor_id bigint, vendor_name string, vendor_type string, contact_person string, phone string, email string")
    finance = spark.createDataFrame([("Refund", Decimal("1.00")), ("Revenue", None)], "transaction_type string, amount decimal(15,2)")
    found = {(r.table_name, r.rule, r.column_name): r.violations for r in check_domains({"dim_vendor": vendors, "fact_finance": finance}).collect()}
    assert found[("dim_vendor", "too_long", "vendor_name")] == 1 and found[("dim_vendor", "too_long", "phone")] == 1
    assert found[("dim_vendor", "too_long", "email")] == 0
    assert found[("fact_finance", "outside_domain", "transaction_type")] == 1 and found[("fact_finance", "precision", "amount")] == 0
