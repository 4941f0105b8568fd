"""Bring stored fact tables up to date with the feed rows that arrived since the last load."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators import facts as FX
from starling.operators import increments
from starling.operators.feeds import union_all
from starling.operators.rows import one_per_key
from starling.plans.warehouse import Warehouse
from starling.session import run_folder

CUT_OFF = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
#: Per fact table: its feed, the feed's key and its time of arrival.
FEEDS = {
    "fact_academics": ("enrolments", "enrolment_id", "loaded_at"),
    "fact_hr_metrics": ("reviews", "review_id", "submitted_at"),
    "fact_finance": ("ledger", "posting_id", "posted_at"),
}


def _windows(wh: Warehouse) -> dict:
    return {"fact_hr_metrics": lambda df: FX.review_window(df, wh.as_of), "fact_finance": FX.finance_window}


def _facts(wh: Warehouse, name: str, rows: DataFrame) -> DataFrame:
    """The facts of feed rows that are one for each id already, with their time of arrival."""
    keep = (FEEDS[name][2],)
    if name == "fact_academics":
        facts = FX.academic_rules(rows, wh.dim_student, wh.dim_course, wh.dim_date, keep)
        return facts.withColumn("created_ts", F.lit(wh.load_time).cast("timestamp"))
    if name == "fact_hr_metrics":
        return FX.hr_rules(rows, wh.dim_employee, keep)
    return FX.finance_rules(rows, wh.dim_account, wh.dim_department, wh.dim_vendor, keep=keep)


def start_facts(wh: Warehouse, feeds: dict[str, DataFrame], folder: str) -> None:
    """Store all three fact tables of these ``feeds`` (by feed name) under ``folder``."""
    for name, (feed, key, _) in FEEDS.items():
        rows = feeds[feed]
        if name == "fact_academics":
            chosen = FX.latest_enrolments(rows)
        else:
            recent = _windows(wh)[name](rows)
            chosen = one_per_key(rows if recent.isEmpty() else recent, [key])
        increments.start_table(_facts(wh, name, chosen), key, os.path.join(folder, name))


def add_feed_rows(wh: Warehouse, feeds: dict[str, DataFrame], folder: str) -> None:
    """Change the stored facts as far as these newly arrived feed rows demand it."""
    for name, (feed, key, arrival) in FEEDS.items():
        path = os.path.join(folder, name)
        changes = wh.spark.read.parquet(path)
        if name == "fact_academics":
            rows = FX.latest_enrolments(feeds[feed])
            arrived = rows.select(key, arrival)
        else:
            rows, arrived = increments.choose_window(changes, feeds[feed], key, arrival, _windows(wh)[name])
            rows = one_per_key(rows, [key])
        increments.append_changes(increments.find_changes(changes, arrived, _facts(wh, name, rows), key, arrival), key, path)


def load_feed_increment(spark: SparkSession, source_dir: str, folder: str | None = None, cut_off: dt.datetime = CUT_OFF) -> DataFrame:
    """Load the feeds as of ``cut_off``, then what arrived since, and tell what that changed in each fact table."""
    wh = Warehouse(spark, source_dir).materialize_dimensions()
    folder = folder or run_folder(spark, "facts")
    feeds = {feed: (wh.raw(feed), F.col(arrival) < F.lit(cut_off)) for feed, _, arrival in FEEDS.values()}
    start_facts(wh, {feed: rows.where(early) for feed, (rows, early) in feeds.items()}, folder)
    add_feed_rows(wh, {feed: rows.where(~early) for feed, (rows, early) in feeds.items()}, folder)
    return union_all([increments.change_report(spark, name, key, os.path.join(folder, name)) for name, (_, key, _) in FEEDS.items()])
