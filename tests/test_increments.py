"""Fact tables brought up to date step by step equal those built from the whole feeds."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from starling.operators import increments
from starling.plans import increments as plans
from starling.plans.warehouse import Warehouse
from tests.conftest import data_dir

WHOLE = {"fact_academics": "academic_rows", "fact_hr_metrics": "hr_rows", "fact_finance": "finance_rows"}


def stored(spark, folder, name):
    return increments.current_facts(spark.read.parquet(os.path.join(folder, name)), plans.FEEDS[name][1])


def rows_of(df, columns):
    return sorted(map(tuple, df.select(columns).collect()), key=str)


@pytest.mark.parametrize("source", ["sf0.001", "odd"])
def test_facts_after_an_increment_equal_a_full_build(spark, scratch_dir, source):
    folder = os.path.join(scratch_dir, "facts")
    report = {r.table_name: r for r in plans.load_feed_increment(spark, data_dir(source), folder).collect()}
    wh = Warehouse(spark, data_dir(source))
    for name, attribute in WHOLE.items():
        whole, found = getattr(wh, attribute), stored(spark, folder, name)
        assert rows_of(found, whole.columns) == rows_of(whole, whole.columns)
        assert found.select("record_id").distinct().count() == found.count() == report[name].facts_after
        assert report[name].facts_before + report[name].inserted - report[name].removed == report[name].facts_after
    assert sum(r.inserted for r in report.values()) > 0

    late = {feed: wh.raw(feed).where(F.col(arrival) >= F.lit(plans.CUT_OFF)) for feed, _, arrival in plans.FEEDS.values()}
    changes = lambda: {name: spark.read.parquet(os.path.join(folder, name)).count() for name in WHOLE}
    before = changes()
    plans.add_feed_rows(wh, late, folder)
    assert changes() == before


FACTS = "id long, value int, at int"


def change(spark, folder, arrived, facts):
    found = increments.find_changes(
        spark.read.parquet(folder), spark.createDataFrame(arrived, "id long, at int"), spark.createDataFrame(facts, FACTS), "id", "at"
    )
    increments.append_changes(found, "id", folder)
    return {r.id: (r.record_id, r.value) for r in increments.current_facts(spark.read.parquet(folder), "id").collect()}


def test_only_newer_rows_change_facts(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "t")
    increments.start_table(spark.createDataFrame([(1, 10, 5), (2, None, 5), (3, 30, 5)], FACTS), "id", folder)
    # 1 is altered, 2 sent again, 3 has no fact any more, 4 is new
    assert change(spark, folder, [(1, 6), (2, 6), (3, 6), (4, 6)], [(1, 11, 6), (2, None, 6), (4, 40, 6)]) == {1: (1, 11), 2: (2, None), 4: (4, 40)}
    assert spark.read.parquet(folder).where("load = 1").count() == 3
    # an older row of 1, and 3 comes back under its own record id
    assert change(spark, folder, [(1, 5), (3, 7)], [(1, 10, 5), (3, 33, 7)]) == {1: (1, 11), 2: (2, None), 3: (3, 33), 4: (4, 40)}


def test_the_first_row_in_the_window_drives_the_others_out(spark, scratch_dir):
    folder, window = os.path.join(scratch_dir, "t"), lambda df: df.where("value >= 100")
    increments.start_table(spark.createDataFrame([(1, 10, 5), (2, 20, 5)], FACTS), "id", folder)

    def load(rows):
        feed = spark.createDataFrame(rows, FACTS)
        chosen, arrived = increments.choose_window(spark.read.parquet(folder), feed, "id", "at", window)
        increments.append_changes(increments.find_changes(spark.read.parquet(folder), arrived, chosen, "id", "at"), "id", folder)
        return {r.id for r in increments.current_facts(spark.read.parquet(folder), "id").collect()}

    assert load([(3, 30, 6)]) == {1, 2, 3}
    assert load([(4, 100, 7), (5, 50, 7)]) == {4}
    assert load([(6, 60, 8)]) == {4}
