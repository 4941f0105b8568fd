"""Streaming jobs over the activity feeds.

- ``stream_finance_facts``: ledger postings become finance facts; re-sent
  postings are dropped by a keyed deduplication held in the state store
  (any lateness), and the facts are appended through the file sink, whose
  commit log makes the output exactly-once across restarts.
- ``stream_monthly_revenue_expense``: the same deduplicated facts feed a
  running aggregate per business month, rewritten in full (it is small) at
  each batch.
- ``stream_enrolment_merge``: each batch is upserted into a versioned
  current-state table (latest loaded_at per enrolment), of which only the
  ranges of ids that the batch touches are rewritten.
- ``stream_semester_grades``: per batch, the enrolments whose version
  changed are retracted from and re-added to per-semester running sums, so
  a correction replaces the grade it corrects without a full recount.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators.facts import academic_rules, finance_rules
from starling.operators.feeds import merge_latest
from starling.operators.rows import keep_latest
from starling.plans.warehouse import Warehouse
from starling.session import run_folder
from starling.sources.staging import read_staged_stream
from starling.streaming import snapshots

FINANCE_STREAM_COLUMNS = [
    "posting_id", "date_key", "account_id", "department_id", "vendor_id",
    "transaction_type", "amount", "description", "reference_number",
]


def _folders(spark: SparkSession, name: str, target: str | None) -> tuple[str, str]:
    base = target or run_folder(spark, name)
    return os.path.join(base, "output"), os.path.join(base, "checkpoint")


def finance_fact_stream(wh: Warehouse, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming finance facts keyed by posting_id: postings from 2020 on, one per id."""
    postings = read_staged_stream(wh.spark, wh.source_dir, "ledger", max_files_per_trigger)
    recent = postings.where(F.col("date_key") >= 20200101).dropDuplicates(["posting_id"])
    return finance_rules(recent, wh.dim_account, wh.dim_department, wh.dim_vendor).select(*FINANCE_STREAM_COLUMNS)


def run_finance_facts(wh: Warehouse, output: str, checkpoint: str, max_files_per_trigger: int | None = None):
    query = (
        finance_fact_stream(wh, max_files_per_trigger)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(output)
    )
    query.awaitTermination()
    return query


def stream_finance_facts(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Finance facts kept current from the ledger read as a stream; returns the fact table."""
    output, checkpoint = _folders(spark, "stream_finance_facts", target)
    run_finance_facts(Warehouse(spark, source_dir), output, checkpoint)
    return spark.read.parquet(output)


def run_monthly_revenue_expense(wh: Warehouse, output: str, checkpoint: str, max_files_per_trigger: int | None = None):
    facts = finance_fact_stream(wh, max_files_per_trigger)
    key = F.col("date_key")
    monthly = facts.groupBy(
        (key / 10000).cast("int").alias("year"), ((key / 100).cast("int") % 100).cast("int").alias("month")
    ).agg(
        F.coalesce(F.sum(F.when(F.col("transaction_type") == "Revenue", F.col("amount"))), F.lit(0)).cast("decimal(25,2)").alias("revenue"),
        F.coalesce(F.sum(F.when(F.col("transaction_type") == "Expense", F.col("amount"))), F.lit(0)).cast("decimal(25,2)").alias("expense"),
    )
    query = (
        monthly.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: snapshots.write_version(batch, output, batch_id))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def stream_monthly_revenue_expense(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Running revenue and expense per business month over the ledger stream."""
    output, checkpoint = _folders(spark, "stream_monthly_revenue_expense", target)
    run_monthly_revenue_expense(Warehouse(spark, source_dir), output, checkpoint)
    latest = snapshots.read_latest(spark, output)
    if latest is None:
        return spark.createDataFrame([], "year int, month int, revenue decimal(25,2), expense decimal(25,2)")
    return latest


def current_enrolments(spark: SparkSession, root: str, ids_per_range: int = snapshots.KEYS_PER_RANGE) -> snapshots.RangedTable:
    """The current-state enrolment table under ``root``."""
    return snapshots.RangedTable(spark, root, "enrolment_id", ids_per_range)


def _upsert_batch(state: snapshots.RangedTable):
    def upsert(batch: DataFrame, batch_id: int) -> None:
        current = state.read_touched(batch, batch_id)
        state.write(merge_latest(current, batch, "enrolment_id", "loaded_at").select(*batch.columns), batch_id)

    return upsert


def run_enrolment_merge(
    wh: Warehouse, output: str, checkpoint: str, max_files_per_trigger: int | None = None, ids_per_range: int = snapshots.KEYS_PER_RANGE
):
    feed = read_staged_stream(wh.spark, wh.source_dir, "enrolments", max_files_per_trigger)
    query = (
        feed.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(_upsert_batch(current_enrolments(wh.spark, output, ids_per_range)))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def stream_enrolment_merge(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Current-state enrolments (latest version per id) kept up to date from the stream."""
    output, checkpoint = _folders(spark, "stream_enrolment_merge", target)
    wh = Warehouse(spark, source_dir)
    run_enrolment_merge(wh, output, checkpoint)
    latest = current_enrolments(spark, output).read()
    return latest if latest is not None else wh.raw("enrolments").limit(0)


SEMESTER_STATE_SCHEMA = "semester string, grade_sum decimal(38,2), graded bigint"


def _semester_batch(wh: Warehouse, state: snapshots.RangedTable, totals_root: str):
    students, courses, calendar = wh.dim_student, wh.dim_course, wh.dim_date
    days = wh.dim_date_unique.select("date_key", "semester")

    def contributions(rows: DataFrame, sign: int) -> DataFrame:
        facts = academic_rules(rows, students, courses, calendar).where(F.col("grade").isNotNull())
        return facts.join(F.broadcast(days), "date_key").groupBy("semester").agg(
            (F.sum("grade") * sign).cast("decimal(38,2)").alias("grade_sum"), (F.count(F.lit(1)) * sign).alias("graded")
        )

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        current = state.read_touched(batch, batch_id)
        incoming = keep_latest(batch, ["enrolment_id"], "loaded_at")
        if current is None:
            changed, replaced = incoming, None
        else:
            versions = current.select("enrolment_id", F.col("loaded_at").alias("_current"))
            changed = incoming.join(versions, "enrolment_id", "left").where(
                F.col("_current").isNull() | (F.col("loaded_at") > F.col("_current"))
            ).drop("_current")
            replaced = current.join(changed.select("enrolment_id"), "enrolment_id", "left_semi")
        deltas = [contributions(changed, 1)]
        if replaced is not None:
            deltas.append(contributions(replaced, -1))
        previous = snapshots.read_before(spark, totals_root, batch_id)
        if previous is not None:
            deltas.append(previous)
        totals = reduce(DataFrame.unionByName, deltas).groupBy("semester").agg(
            F.sum("grade_sum").cast("decimal(38,2)").alias("grade_sum"), F.sum("graded").cast("bigint").alias("graded")
        )
        snapshots.write_version(totals, totals_root, batch_id)
        merged = merge_latest(current, batch, "enrolment_id", "loaded_at").select(*batch.columns)
        state.write(merged, batch_id)

    return update


def run_semester_grades(
    wh: Warehouse, output: str, checkpoint: str, max_files_per_trigger: int | None = None, ids_per_range: int = snapshots.KEYS_PER_RANGE
):
    feed = read_staged_stream(wh.spark, wh.source_dir, "enrolments", max_files_per_trigger)
    state = current_enrolments(wh.spark, os.path.join(output, "enrolments"), ids_per_range)
    query = (
        feed.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(_semester_batch(wh, state, os.path.join(output, "totals")))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def semester_grades_from(spark: SparkSession, output: str) -> DataFrame:
    totals = snapshots.read_latest(spark, os.path.join(output, "totals"))
    if totals is None:
        return spark.createDataFrame([], "semester string, avg_grade double, enrollment bigint")
    return totals.where(F.col("graded") > 0).select(
        "semester",
        (F.col("grade_sum").cast("double") / F.col("graded").cast("double")).alias("avg_grade"),
        F.col("graded").alias("enrollment"),
    )


def stream_semester_grades(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Mean grade and graded facts per semester, kept current from the enrolment stream."""
    output, checkpoint = _folders(spark, "stream_semester_grades", target)
    run_semester_grades(Warehouse(spark, source_dir), output, checkpoint)
    return semester_grades_from(spark, output)
