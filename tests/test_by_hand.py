"""Rules on small rows with results worked out by hand, and models whose results must not depend on the layout."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starling.operators import facts, feeds, integrity, ml, reports
from starling.operators.isolation_forest import flag_top
from starling.plans import analytics
from starling.plans.warehouse import Warehouse
from starling.sources.documents import flatten_department_docs
from tests.conftest import data_dir


def test_vendor_concentration(spark):
    rows = [(1, 7, "Expense", 50), (1, 7, "Expense", 10), (1, 8, "Expense", 60), (1, 9, "Expense", 20), (1, 4, "Expense", 10), (1, None, "Expense", 50)]
    rows += [(1, 8, "Revenue", 999), (1, 8, "Expense", None), (2, None, "Expense", 5), (3, 7, "Expense", -5), (4, 7, "Revenue", 5)]
    table = spark.createDataFrame(rows, "department_id long, vendor_id long, transaction_type string, amount int")
    found = {r.department_id: tuple(r)[1:] for r in reports.vendor_concentration(table.withColumn("amount", F.col("amount").cast("decimal(15,2)"))).collect()}
    assert found == {1: (200, 4, 7, 0.3, 0.7), 2: (5, 0, None, None, None), 3: (-5, 1, 7, None, None)}


def test_instructor_course_spread(spark):
    taught = spark.createDataFrame([(1, 1, 10), (1, 1, 10), (1, 1, 11), (1, 2, 12), (None, 1, 10)], "employee_id long, date_key int, course_id long")
    days = spark.createDataFrame([(1, "Fall"), (2, "Spring")], "date_key int, semester string")
    courses = spark.createDataFrame([(10, "Math"), (11, "Math"), (12, "Law")], "course_id long, department string")
    found = reports.instructor_course_spread(taught, days, courses).collect()
    assert {tuple(r) for r in found} == {(1, "Fall", 2, 1), (1, "Spring", 1, 1)}


def test_watermark_lag(spark):
    rows = [(20240102, "2024-01-02 10:59:59"), (20240102, "2024-01-02 10:00:00"), (20240103, "2024-01-02 11:00:00"), (20240230, "2024-01-02 12:00:00")]
    feed = spark.createDataFrame(rows, "date_key int, at string").withColumn("at", F.col("at").cast("timestamp"))
    found = feeds.watermark_lag(feed, "f", "at").select(F.hour("arrival_hour"), "rows", F.round("mean_lag_hours", 3), F.round("max_lag_hours", 3)).collect()
    assert {tuple(r) for r in found} == {(10, 2, 10.5, 11.0), (11, 1, -13.0, -13.0), (12, 1, None, None)}


def test_attendance_grade_correlation(spark):
    rows = [(1, 50, 60), (1, 60, 70), (1, 70, 80), (2, 50, 80), (2, 60, 70), (2, 70, None)]
    table = spark.createDataFrame(rows, "course_id long, grade int, attendance_percent int")
    courses = spark.createDataFrame([(1, "Intro"), (2, "Advanced")], "course_id long, course_level string")
    found = {r.course_level: r for r in reports.attendance_grade_correlation(table, courses).collect()}
    values = {level: [v for v in r if isinstance(v, float)][0] for level, r in found.items()}
    assert round(values["Intro"], 9) == 1 and round(values["Advanced"], 9) == -1


def test_constraints_count_each_broken_row(spark):
    parents = spark.createDataFrame([(1,), (2,), (2,), (None,)], "vendor_id long")
    children = spark.createDataFrame([(1, 1), (2, 9), (3, 9), (4, None)], "record_id long, vendor_id long")
    tables = {"dim_vendor": parents, "fact_finance": children}
    found = {(r.table_name, r.rule, r.column_name): r.violations for r in integrity.check_constraints(tables).collect()}
    assert found == {
        ("dim_vendor", "pk_duplicate", "vendor_id"): 2,
        ("dim_vendor", "pk_null", "vendor_id"): 1,
        ("fact_finance", "pk_duplicate", "record_id"): 0,
        ("fact_finance", "pk_null", "record_id"): 0,
        ("fact_finance", "fk_orphan", "vendor_id"): 2,
    }


def test_whole_numbers_may_have_a_fraction_part(spark):
    docs = spark.createDataFrame([('{"department_id": 3, "manager_id": 36.0, "budget": 1.5}',), ('{"department_id": 4.0, "manager_id": null}',)], "doc string")
    found = flatten_department_docs(docs).select("department_id", "manager_id", "budget").collect()
    assert {tuple(r) for r in found} == {(3, 36, Decimal("1.50")), (4, None, None)}


def test_reviews_can_be_windowed_from_a_leap_day(spark):
    reviews = spark.createDataFrame([(20220301,), (20220331,), (20211231,)], "date_key int")
    assert {r.date_key for r in facts.review_window(reviews, dt.date(2024, 2, 29)).collect()} == {20220301, 20220331}


def test_at_most_the_wanted_share_is_flagged(spark):
    scores = spark.createDataFrame([(float(x),) for x in [9, 8, 8, 8, *[1] * 36]], "anomaly_score double")
    assert flag_top(scores, contamination=0.05).where("is_anomaly").count() == 1
    assert flag_top(scores, contamination=0.1).where("is_anomaly").count() == 4
    summary = analytics.anomaly_summary(spark, data_dir("sf0.1")).first()
    assert 0.04 < summary.anomaly_count / summary.total_rows <= 0.05


def test_clusters_do_not_depend_on_partitions(spark):
    rows = analytics.standardize_features(spark, data_dir("odd")).cache()
    labels = [{r.record_id: r.cluster for r in ml.cluster_students(rows.repartition(n)).collect()} for n in (3, 7, 13)]
    assert labels[0] == labels[1] == labels[2] and len(set(labels[0].values())) == 3
    rows.unpersist()


def test_a_hot_course_is_split_when_facts_meet_courses(spark):
    wanted = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
        "spark.sql.shuffle.partitions": "30",
    }
    before = {k: spark.conf.get(k, None) for k in wanted}
    try:
        for k, v in wanted.items():
            spark.conf.set(k, v)
        rows = Warehouse(spark, data_dir("sf0.1")).academic_rows
        rows.collect()
        assert "skew=true" in rows._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v) if v is not None else spark.conf.unset(k)


def test_repeated_payments(spark):
    rows = [(3, 20240105, 1, 7, 5), (1, 20240101, 1, 7, 5), (2, 20240105, 1, 7, 5), (4, 20240106, 2, 7, 5), (5, 20240107, 1, None, 5)]
    rows += [(6, 20240230, 1, 7, 5), (7, 20240108, 1, 7, -5), (8, 20240109, 1, 7, -5)]
    postings = spark.createDataFrame(rows, "posting_id long, date_key int, account_id long, vendor_id long, base_amount int")
    accounts = spark.createDataFrame([(1, "Expense"), (2, "Revenue")], "account_id long, account_type string")
    found = reports.suspected_duplicate_payments(postings, accounts).select("posting_id", "previous_posting_id", "days_apart").collect()
    assert {tuple(r) for r in found} == {(2, 1, 4), (3, 2, 0)}


def test_late_postings_restate_a_closed_month(spark):
    rows = [(1, 20250131, "Revenue", 10), (2, 20250101, "Revenue", 5), (3, 20250110, "Expense", None), (4, 20250201, "Expense", -2)]
    table = spark.createDataFrame(rows, "posting_id long, date_key int, transaction_type string, amount int")
    at = [(1, "2025-02-05 23:59:59"), (1, "2025-02-05 23:59:59"), (2, "2025-02-06 00:00:00"), (3, "2025-03-01 00:00:00"), (4, "2025-02-02 00:00:00")]
    arrivals = spark.createDataFrame(at, "posting_id long, at string").select("posting_id", F.col("at").cast("timestamp").alias("posted_at"))
    found = reports.month_close_restatement(table.withColumn("amount", F.col("amount").cast("decimal(15,2)")), arrivals).collect()
    assert {tuple(r) for r in found} == {(2025, 1, 10, 0, 15, 0, 2), (2025, 2, 0, -2, 0, -2, 0)}


def test_the_latest_status_decides(spark):
    enrolments = spark.createDataFrame([(i, 9, 1) for i in range(1, 5)] + [(5, 9, 2), (6, 8, 1)], "enrolment_id long, course_id long, date_key int")
    days = spark.createDataFrame([(1, "Fall")], "date_key int, semester string")
    changes = [(1, "Completed ", "2024-01-02"), (1, "withdrawn", "2024-01-01"), (2, "\u00a0WITHDRAWN", "2024-01-01"), (3, None, "2024-01-01"), (4, "completed", "2024-01-01")]
    changes = spark.createDataFrame(changes, "enrolment_id long, status string, at string").withColumn("changed_at", F.col("at").cast("timestamp"))
    found = {r.course_id: tuple(r)[1:] for r in reports.course_completion_rates(enrolments, changes, days).collect()}
    assert found == {9: ("Fall", 4, 2, 1, 1, 2 / 3, 1 / 3), 8: ("Fall", 1, 0, 0, 1, None, None)}


def test_course_clashes(spark):
    taken = spark.createDataFrame([(1, 1, 3), (1, 1, 2), (1, 1, 3), (2, 1, 2), (2, 1, 3), (2, 1, 4), (3, 2, 2)], "student_id long, date_key int, course_id long")
    days = spark.createDataFrame([(1, "Fall"), (2, "Spring")], "date_key int, semester string")
    assert {tuple(r) for r in reports.course_clashes(taken, days).collect()} == {("Fall", 2, 3, 2), ("Fall", 2, 4, 1), ("Fall", 3, 4, 1)}
