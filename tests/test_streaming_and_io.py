"""Streams over a feed split into several files, with a stop and restart, and file round trips."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from starling.plans import extracts, facts, refresh
from starling.plans.sql import query_sql
from starling.plans.warehouse import Warehouse
from starling.sources.warehouse_tables import table_schema
from starling.streaming import jobs as streams
from starling.streaming import snapshots
from tests.compare import diff_rows, duck_connection
from tests.conftest import data_dir

STATIC = ["staff_raw", "student_raw", "course_raw", "vendor_raw", "department_docs", "account_raw", "calendar_raw"]


def staged_copy_with_split_feed(source: str, target: str, feed: str, parts: int) -> list[str]:
    """Copy the static tables and write ``feed`` as a folder of ``parts`` files in arrival order."""
    os.makedirs(target, exist_ok=True)
    for name in STATIC + [f for f in ("enrolments", "reviews", "ledger") if f != feed]:
        pq.write_table(pq.read_table(os.path.join(source, f"{name}.parquet")), os.path.join(target, f"{name}.parquet"))
    table = pq.read_table(os.path.join(source, f"{feed}.parquet"))
    order = {"enrolments": "loaded_at", "ledger": "posted_at", "reviews": "submitted_at"}[feed]
    table = table.sort_by(order)
    step = (table.num_rows + parts - 1) // parts
    folder = os.path.join(target, f"{feed}.parquet")
    os.makedirs(folder)
    chunks = [table.slice(i * step, step) for i in range(parts)]
    return folder, chunks


def test_finance_stream_survives_restart(spark, scratch_dir):
    source = data_dir("sf0.001")
    staged = os.path.join(scratch_dir, "staged")
    folder, chunks = staged_copy_with_split_feed(source, staged, "ledger", 4)
    out, cp = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "cp")
    for i, chunk in enumerate(chunks[:2]):
        pq.write_table(chunk, os.path.join(folder, f"part-{i}.parquet"))
    streams.run_finance_facts(Warehouse(spark, staged), out, cp, max_files_per_trigger=1)
    for i, chunk in enumerate(chunks[2:], start=2):
        pq.write_table(chunk, os.path.join(folder, f"part-{i}.parquet"))
    pq.write_table(chunks[0], os.path.join(folder, "part-resent.parquet"))
    streams.run_finance_facts(Warehouse(spark, staged), out, cp, max_files_per_trigger=1)
    actual = [tuple(r) for r in spark.read.parquet(out).collect()]
    expected = duck_connection(source).execute(query_sql("stream_finance_facts")).fetchall()
    assert diff_rows(actual, expected) == []


def test_monthly_totals_over_batches_and_a_restart(spark, scratch_dir):
    source = data_dir("sf0.001")
    staged = os.path.join(scratch_dir, "staged")
    folder, chunks = staged_copy_with_split_feed(source, staged, "ledger", 3)
    out, cp = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "cp")
    for arrived in (chunks[:2], [*chunks[2:], chunks[0]]):
        for chunk in arrived:
            pq.write_table(chunk, os.path.join(folder, f"part-{len(os.listdir(folder))}.parquet"))
        streams.run_monthly_revenue_expense(Warehouse(spark, staged), out, cp, max_files_per_trigger=1)
    actual = [tuple(r) for r in snapshots.read_latest(spark, out).collect()]
    expected = duck_connection(source).execute(query_sql("stream_monthly_revenue_expense")).fetchall()
    assert diff_rows(actual, expected) == []


def test_only_touched_ranges_are_rewritten(spark, scratch_dir):
    def ranges(version):
        return {n for n in os.listdir(snapshots.version_path(scratch_dir, version)) if n.startswith("range=")}

    table = snapshots.RangedTable(spark, scratch_dir, "id", width=10)
    for version, ids in enumerate([[1, 11, 21, None], [12], [13], [14]]):
        batch = spark.createDataFrame([(i, version) for i in ids], "id long, seen int")
        current = table.read_touched(batch, version)
        table.write(current.unionByName(batch) if current else batch, version)
    assert [ranges(v) for v in range(4)] == [{"range=0", "range=2", "range=__HIVE_DEFAULT_PARTITION__"}, set(), {"range=1"}, {"range=1"}]
    assert sorted(map(tuple, table.read().where("id is not null").collect())) == [(1, 0), (11, 0), (12, 1), (13, 2), (14, 3), (21, 0)]
    assert table.read().where("id is null").count() == 1


def test_extract_round_trip(spark, scratch_dir):
    source = data_dir("odd")
    status = {r.table_name: r for r in extracts.extract_source_tables(spark, source, scratch_dir).collect()}
    assert status["employees"].status == "written" and status["employees"].rows_written == pq.read_metadata(os.path.join(source, "staff_raw.parquet")).num_rows
    recon = {r.table_name: r for r in extracts.reconcile_extract(spark, source, scratch_dir).collect()}
    assert recon["employees"].matches and recon["students"].matches and recon["students"].columns == 11
    missing = extracts.extract_source_tables(spark, source, scratch_dir, ["employees", "payroll"]).collect()
    assert [(r.table_name, r.status) for r in missing] == [("employees", "written"), ("payroll", "missing")]
    back = spark.read.options(header="true", multiLine="true", escape='"').csv(os.path.join(scratch_dir, "employees"))
    original = spark.read.parquet(os.path.join(source, "staff_raw.parquet"))
    as_text = original.select(*[F.col(c).cast("string").alias(c) for c in original.columns])
    assert sorted(back.na.fill("").collect()) == sorted(as_text.na.fill("").collect())


def test_refresh_refuses_and_then_writes(spark, scratch_dir):
    source = data_dir("sf0.001")
    target = os.path.join(scratch_dir, "warehouse")
    report = {r.table_name: r for r in refresh.refresh_warehouse(spark, source, target).collect()}
    assert len(report) == 10 and not any(r.written for r in report.values())
    assert report["dim_date"].violations > 0 and not os.path.exists(target)
    clean = os.path.join(scratch_dir, "clean")
    os.makedirs(clean)
    for name in STATIC + ["enrolments", "reviews", "ledger"]:
        df = spark.read.parquet(os.path.join(source, f"{name}.parquet"))
        if name == "calendar_raw":
            df = df.dropDuplicates(["date_key"])
        if name == "vendor_raw":
            df = df.dropDuplicates(["vendor_id"])
        if name == "department_docs":
            first = F.get_json_object("doc", "$.department_id")
            df = df.withColumn("_d", first).dropDuplicates(["_d"]).drop("_d")
        if name == "ledger":
            df = df.where(F.col("account_id").isNull() | (F.col("account_id") <= 160))
        if name == "reviews":
            staff = spark.read.parquet(os.path.join(source, "staff_raw.parquet")).select("employee_id")
            df = df.join(staff.distinct(), "employee_id", "left_semi")
        df.write.parquet(os.path.join(clean, f"{name}.parquet"))
    report = {r.table_name: r for r in refresh.refresh_warehouse(spark, clean, target).collect()}
    assert {k: v.violations for k, v in report.items() if v.violations} == {}
    assert all(r.written for r in report.values())
    for name, row in report.items():
        written = spark.read.parquet(os.path.join(target, name))
        assert written.count() == row.rows and written.schema == table_schema(name)
    stored, staged = Warehouse.from_written(spark, target), Warehouse(spark, clean)
    for group, reports in refresh.report_groups(stored).items():
        again = refresh.report_groups(staged)[group]
        for name, df in reports.items():
            assert diff_rows([tuple(r) for r in df.collect()], [tuple(r) for r in again[name].collect()]) == [], name


def test_merge_job_rerun_changes_nothing(spark, scratch_dir):
    source = data_dir("sf0.001")
    root = os.path.join(scratch_dir, "current")
    first = facts.merge_enrolment_corrections(spark, source, root)
    again = facts.merge_enrolment_corrections(spark, source, root)
    assert sorted(first.collect()) == sorted(again.collect())
    assert snapshots.committed_versions(spark, root) == [0, 1]
