"""Models on planted structure built here, and on the staged tables."""

import numpy as np
from pyspark.sql import functions as F

from starling.operators import isolation_forest as IF
from starling.operators import ml
from starling.plans import analytics
from tests.conftest import data_dir


def test_kmeans_recovers_planted_clusters(spark):
    rng = np.random.default_rng(0)
    centres = [(-5, 0, 0), (0, 5, 0), (5, 0, 5)]
    rows = [(i, *[float(c + rng.normal(0, 0.3)) for c in centres[i % 3]]) for i in range(900)]
    df = spark.createDataFrame(rows, "record_id long, a double, b double, c double")
    out = ml.cluster(df, ["a", "b", "c"]).collect()
    by_truth = {}
    for r in out:
        by_truth.setdefault(r.record_id % 3, set()).add(r.cluster)
    assert all(len(v) == 1 for v in by_truth.values()) and len({next(iter(v)) for v in by_truth.values()}) == 3


def test_clustering_labels_are_nearest_means(spark):
    source = data_dir("sf0.001")
    z = {r.record_id: r for r in analytics.standardize_features(spark, source).collect()}
    labels = {r.record_id: r.cluster for r in analytics.student_clustering(spark, source).collect()}
    assert set(labels.values()) == {0, 1, 2} and set(labels) == set(z)
    vec = {k: np.array([r.grade_z, r.attendance_z, r.fee_z]) for k, r in z.items()}
    means = {c: np.mean([vec[k] for k in labels if labels[k] == c], axis=0) for c in range(3)}
    for k, c in labels.items():
        d = [np.sum((vec[k] - means[j]) ** 2) for j in range(3)]
        assert d[c] <= min(d) + 1e-9
    cols = np.array(list(vec.values()))
    assert np.allclose(cols.mean(axis=0), 0, atol=1e-9) and np.allclose(cols.std(axis=0), 1, atol=1e-9)


def test_cluster_profile_tiers(spark):
    profile = analytics.cluster_profile(spark, data_dir("sf0.001")).orderBy(F.col("avg_grade").desc()).collect()
    assert [r.tier for r in profile] == ["High performers", "Average performers", "Needs support"]


def test_pass_prediction_quality(spark):
    source = data_dir("sf0.001")
    split = analytics.split_train_test(spark, source)
    n = split.count()
    share = split.where("is_test").count() / n
    assert abs(share - 0.3) <= 3 / n**0.5
    acc = analytics.pass_accuracy(spark, source).collect()[0]
    assert acc.accuracy >= 0.95
    what_if = {(r.attendance_percent, r.grade): r.prediction for r in analytics.score_what_if_students(spark, source).collect()}
    assert what_if == {(95.0, 45.0): "FAIL", (60.0, 75.0): "PASS", (85.0, 65.0): "PASS"}
    importance = analytics.feature_importance(spark, source).collect()
    assert importance[0].feature == "grade" and importance[0].importance > 0.5


def test_isolation_forest_flags_planted_outliers(spark):
    rng = np.random.default_rng(1)
    rows = [(i, float(rng.normal(1000, 100)), i % 2) for i in range(3000)]
    rows += [(3000 + i, 5_000_000.0 + i * 1000.0, i % 2) for i in range(20)]
    df = spark.createDataFrame(rows, "record_id long, amount double, transaction_type int")
    forest, m = IF.fit_forest(df, ["amount", "transaction_type"], "record_id", trees=100, max_samples=256, seed=42)
    assert len(forest) == 100 and m == 256
    flagged = IF.flag_top(IF.score_forest(df, ["amount", "transaction_type"], forest, m))
    hits = {r.record_id for r in flagged.where("is_anomaly").collect()}
    assert set(range(3000, 3020)) <= hits
    assert 0.04 * 3020 <= len(hits) <= 0.05 * 3020
    again = IF.flag_top(IF.score_forest(df.repartition(7), ["amount", "transaction_type"], forest, m))
    assert {r.record_id for r in again.where("is_anomaly").collect()} == hits


def test_finance_anomalies_on_staged_tables(spark):
    source = data_dir("sf0.01")
    summary = analytics.anomaly_summary(spark, source).collect()[0]
    assert 4.0 <= summary.anomaly_percent <= 5.0
    flagged = analytics.finance_anomalies(spark, source)
    big = flagged.where(F.abs("amount") >= 5_000_000).count()
    wh_rows = analytics.finance_features(analytics.Warehouse(spark, source))
    assert big == wh_rows.where(F.abs("amount") >= 5_000_000).count()


def test_clustering_cost_is_near_the_best_of_ten_starts(spark):
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    source = data_dir("sf0.001")
    z = analytics.standardize_features(spark, source)
    cols = list(ml.Z_COLUMNS.values())
    labelled = analytics.student_clustering(spark, source).join(z, ["record_id", "student_id"])
    points = {r.record_id: np.array([r[c] for c in cols]) for r in labelled.collect()}
    labels = {r.record_id: r.cluster for r in labelled.collect()}
    means = {c: np.mean([points[k] for k in labels if labels[k] == c], axis=0) for c in set(labels.values())}
    cost = sum(float(np.sum((points[k] - means[labels[k]]) ** 2)) for k in labels)
    assembled = VectorAssembler(inputCols=cols, outputCol="f").transform(z)
    best = min(
        KMeans(k=3, seed=s, maxIter=300, tol=0.0, featuresCol="f").fit(assembled).summary.trainingCost for s in range(1, 11)
    )
    assert cost <= 1.02 * best


def test_models_see_equal_rows_once_with_their_number(spark):
    df = spark.range(5000).selectExpr("cast(id % 7 as double) a", "cast(id % 2 as double) b").repartition(5)
    points = ml.weighted_points(df, ["a", "b"]).collect()
    assert len(points) == len({(p.a, p.b) for p in points}) == 14
    assert sum(p._weight for p in points) == 5000 and {p._weight for p in points} <= {357.0, 358.0}


def test_no_task_of_the_forest_gets_more_rows_as_the_input_grows(spark, monkeypatch):
    monkeypatch.setattr(ml.RandomForestClassifier, "fit", lambda self, rows: rows)
    train = spark.range(90_000).selectExpr("id / 1000 as attendance_percent", "id % 101 as grade", "cast(id % 2 as int) as passed")
    parts = ml.fit_pass_model(train).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in parts) == 90_000 and max(r["count"] for r in parts) < 30_000
