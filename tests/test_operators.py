"""Dense ids, pool draws, sampling, hierarchy and feed hygiene on rows built here."""

import datetime as dt
import glob
import math
import time

from pyspark.sql import functions as F

from starling.operators.feeds import duplicate_stats, late_arrivals, merge_latest
from starling.operators.hierarchy import manager_chains
from starling.operators.ids import assign_dense_ids
from starling.operators.pool import assign_from_pool
from starling.operators.rows import materialize
from starling.operators.sampling import sample_distinct, sample_per_key


def test_dense_ids_follow_key_order(spark):
    df = spark.range(0, 30000, 3).select((F.col("id") * 7 % 100003).alias("k"), F.lit("x").alias("v")).repartition(9)
    out = assign_dense_ids(df, ["k"]).collect()
    ids = sorted((r.k, r.record_id) for r in out)
    assert [i for _, i in ids] == list(range(1, len(ids) + 1))


def test_pool_draws_are_bounded_and_stable(spark):
    rows = spark.range(20000).select(F.col("id").alias("rid"))
    pool = spark.createDataFrame([(p,) for p in [5, 9, 13, 21]], "pid bigint")
    drawn = assign_from_pool(rows, pool, "pid", "pick", 42, "t", ["rid"])
    counts = {r.pick: r["count"] for r in drawn.groupBy("pick").count().collect()}
    assert set(counts) == {5, 9, 13, 21}
    m, p = 20000, 4
    assert max(counts.values()) <= m / p + 5 * math.sqrt(m / p) + 5
    again = assign_from_pool(rows.repartition(5), pool, "pid", "pick", 42, "t", ["rid"])
    assert sorted(drawn.collect()) == sorted(again.collect())


def test_sample_distinct_expectation(spark):
    keys = spark.range(1, 3001).select(F.col("id").alias("sid"))
    n = sample_distinct(keys, "sid", 5000, 42).count()
    expected = 3000 * (1 - (1 - 1 / 3000) ** 5000)
    assert abs(n - expected) <= 0.03 * expected


def test_sample_per_key_without_replacement(spark):
    rows = spark.range(1, 2001).select(F.col("id").alias("emp"))
    pool = spark.range(1, 11).select((F.col("id") * 10).alias("day"))
    picked = sample_per_key(rows, "emp", pool, "day", 8, 42)
    per = picked.groupBy("emp").agg(F.count("*").alias("n"), F.count_distinct("day").alias("d")).collect()
    assert len(per) == 2000 and all(r.n == 8 and r.d == 8 for r in per)
    shares = [r["count"] / 16000 for r in picked.groupBy("day").count().collect()]
    assert all(abs(s - 0.1) <= 0.025 for s in shares)
    few = sample_per_key(rows.limit(3), "emp", pool.limit(2), "day", 8, 42)
    assert few.count() == 6


def test_manager_chains(spark):
    employees = spark.createDataFrame(
        [(1, 0), (2, 1), (3, 2), (4, 3), (5, 5), (6, 7), (7, 6), (8, 6), (9, 999), (10, None)],
        "employee_id bigint, manager_id bigint",
    )
    out = {r.employee_id: r for r in manager_chains(employees).collect()}
    assert (out[4].top_manager_id, out[4].depth, out[4].cyclic) == (1, 3, False)
    assert (out[1].top_manager_id, out[1].depth) == (1, 0)
    assert out[5].cyclic and out[5].depth is None
    assert out[6].cyclic and out[7].cyclic and out[8].cyclic and out[8].top_manager_id is None
    assert (out[9].top_manager_id, out[9].depth, out[9].cyclic) == (9, 0, False)
    assert out[1].direct_reports == 1 and out[6].direct_reports == 2


def test_feed_statistics(spark):
    t = dt.datetime(2024, 1, 1)
    feed = spark.createDataFrame(
        [(1, 20240101, 1.0, t), (1, 20240101, 1.0, t), (2, 20240101, None, t), (2, 20240101, None, t), (3, 20240102, 1.0, t + dt.timedelta(days=9)), (3, 20240102, 2.0, t)],
        "id bigint, date_key int, v double, arrived timestamp",
    )
    stats = duplicate_stats(feed, "f", "id").collect()[0]
    assert (stats.rows, stats.distinct_ids, stats.exact_repeats, stats.changed_ids) == (6, 3, 2, 1)
    late = late_arrivals(feed, "f", "arrived").collect()[0]
    assert (late.rows, late.late_rows, late.max_delay_days) == (6, 1, 8)


def test_merge_latest_is_idempotent(spark):
    t = dt.datetime(2024, 1, 1)
    batch = spark.createDataFrame([(1, "a", t), (1, "b", t + dt.timedelta(hours=1)), (2, "c", t)], "id bigint, v string, ts timestamp")
    once = merge_latest(None, batch, "id", "ts")
    twice = merge_latest(once, batch, "id", "ts")
    assert sorted(once.collect()) == sorted(twice.collect()) and {r.v for r in once.collect()} == {"b", "c"}
    later = spark.createDataFrame([(2, "d", t + dt.timedelta(days=1)), (3, "e", t), (1, "old", t)], "id bigint, v string, ts timestamp")
    merged = {r.id: r.v for r in merge_latest(once, later, "id", "ts").collect()}
    assert merged == {1: "b", 2: "d", 3: "e"}


def test_a_written_table_leaves_no_shuffle_files(spark):
    local = spark.sparkContext.getConf().get("spark.local.dir")
    shuffled = lambda: set(glob.glob(f"{local}/**/shuffle_*", recursive=True))
    before = shuffled()
    found = materialize(spark.range(1000).groupBy((F.col("id") % 100).alias("k")).count(), "counts")
    deadline = time.monotonic() + 20
    while shuffled() - before and time.monotonic() < deadline:  # they are removed in the background
        time.sleep(0.2)
    assert not shuffled() - before
    assert found.count() == 100 and found.agg(F.sum("count")).first()[0] == 1000
