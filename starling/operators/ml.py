"""Student clustering and pass prediction on MLlib.

Features stay distributed; only fitted parameters (means and deviations,
cluster centres, forest importances) reach the Spark driver.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.functions.draws import uniform
from starling.operators.reports import mean
from starling.operators.rows import materialize

SEED = 42
CLUSTER_FEATURES = ["grade", "attendance_percent", "fee_paid"]
Z_COLUMNS = {"grade": "grade_z", "attendance_percent": "attendance_z", "fee_paid": "fee_z"}
PASS_FEATURES = ["attendance_percent", "grade"]
PASS_GRADE = 50
# Rows in a partition when the layout must not depend on the input.
ROWS_PER_PART = 250_000
# A forest keeps a number for each of its trees with every row, and a task reads all that its partition keeps.
FOREST_ROWS_PER_PART = 25_000
TIERS = ["High performers", "Average performers", "Needs support"]


def student_features(facts: DataFrame, students: DataFrame, with_program: bool = True) -> DataFrame:
    """Academic facts joined to their students; rows with a null in any kept column drop."""
    cols = ["record_id", "student_id"] + (["program"] if with_program else []) + CLUSTER_FEATURES
    joined = facts.join(students.select("student_id", "program"), "student_id")
    return joined.select(*cols).dropna()


def standardize(df: DataFrame, columns: dict[str, str], keep: list[str]) -> DataFrame:
    """Z-score each column with the population deviation; a constant column gives 0.

    One aggregate computes all means and deviations; they come back to the
    driver as a single row and enter the projection as literals.
    """
    stats = df.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in columns],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in columns],
    ).first()
    out = []
    for c, z in columns.items():
        mu, sd = stats[f"m_{c}"], stats[f"s_{c}"]
        if mu is None or not sd:
            out.append(F.lit(0.0).alias(z))
        else:
            out.append(((F.col(c).cast("double") - F.lit(mu)) / F.lit(sd)).alias(z))
    return df.select(*keep, *out)


def weighted_points(df: DataFrame, columns: list[str], rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """Each different row of ``columns`` once, with the number of its copies as ``_weight``.

    Models that are fitted on these see every row, but their work follows the number of different
    rows. The points are dealt out and sorted by value, so it doesn't matter how ``df`` was split.
    """
    points = materialize(df.groupBy(*columns).agg(F.count(F.lit(1)).cast("double").alias("_weight")), "points")
    parts = max(1, math.ceil(points.count() / rows_per_part))
    return points.repartition(parts, *columns).sortWithinPartitions(*columns)


def cluster(df: DataFrame, features: list[str], k: int = 3, seed: int = SEED, max_iter: int = 300, starts: int = 3) -> DataFrame:
    """K-means with Euclidean distance, run to convergence; adds ``cluster``.

    The labels depend on the rows alone, not on how they were split, and clusters are numbered by
    their centres. Of several ``starts`` the cheapest solution counts.
    """
    assembler = VectorAssembler(inputCols=features, outputCol="_features")
    # All starts read the same prepared points; what a lost executor held of them is prepared again.
    points = assembler.transform(weighted_points(df, features)).select("_features", "_weight").persist()
    # Sums over several partitions differ in their last digits; a point that changes its cluster moves centres further.
    kmeans = KMeans(k=k, maxIter=max_iter, tol=1e-12, featuresCol="_features", predictionCol="_label", weightCol="_weight")
    models = [kmeans.copy({kmeans.seed: seed + i}).fit(points) for i in range(starts)]
    best = min(models, key=lambda model: round(model.summary.trainingCost, 6))
    points.unpersist()
    centres = [tuple(c) for c in best.clusterCenters()]
    number = F.array(*[F.lit(sorted(centres).index(c)) for c in centres])
    labelled = best.transform(assembler.transform(df)).withColumn("cluster", F.element_at(number, F.col("_label") + 1).cast("int"))
    return labelled.drop("_features", "_label")


def cluster_students(df: DataFrame, k: int = 3, seed: int = SEED) -> DataFrame:
    """K-means on the standardized grade, attendance and fee columns."""
    return cluster(df, list(Z_COLUMNS.values()), k, seed)


def cluster_profile(labelled: DataFrame, values: DataFrame) -> DataFrame:
    """Mean unscaled values per cluster and a tier named by rank of mean grade."""
    joined = labelled.select("record_id", "cluster").join(values, "record_id")
    profile = joined.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("rows"),
        mean("grade").alias("avg_grade"),
        mean("attendance_percent").alias("avg_attendance"),
        mean("fee_paid").alias("avg_fee"),
    )
    # One row per cluster: ranking k rows in one task is fine.
    rank = F.row_number().over(Window.orderBy(F.col("avg_grade").desc_nulls_last(), F.col("cluster")))
    tier = F.element_at(F.array(*[F.lit(t) for t in TIERS]), rank.cast("int"))
    return profile.withColumn("tier", F.coalesce(tier, F.lit(TIERS[-1])))


def label_pass(df: DataFrame, threshold: float = PASS_GRADE, col: str = "grade") -> DataFrame:
    """Adds ``passed``: 1 when ``col`` is at least ``threshold``, else 0."""
    return df.withColumn("passed", (F.col(col) >= threshold).cast("int"))


def pass_rows(facts: DataFrame, students: DataFrame) -> DataFrame:
    """Rows for pass prediction: non-null grade, attendance and fee, with the pass label."""
    return label_pass(student_features(facts, students, with_program=False))


def split_train_test(rows: DataFrame, test_fraction: float = 0.3, seed: int = SEED) -> DataFrame:
    """Adds ``is_test``: a hashed draw per record id, so membership is stable
    under any partitioning or row order."""
    return rows.withColumn("is_test", uniform(seed, "test_split", "record_id") < F.lit(test_fraction))


def fit_pass_model(train: DataFrame, features: list[str] = PASS_FEATURES, trees: int = 100, seed: int = SEED) -> RandomForestClassificationModel:
    """Random forest on the pass label."""
    rows = train.select(*features, F.col("passed").cast("double").alias("_label"))
    assembled = VectorAssembler(inputCols=features, outputCol="_features").transform(weighted_points(rows, rows.columns, FOREST_ROWS_PER_PART))
    forest = RandomForestClassifier(
        numTrees=trees, seed=seed, maxDepth=5, maxBins=64, featuresCol="_features", labelCol="_label", weightCol="_weight"
    )
    return forest.fit(assembled)


def score_pass(model: RandomForestClassificationModel, rows: DataFrame, features: list[str] = PASS_FEATURES) -> DataFrame:
    """Adds ``probability`` (of passing) and ``prediction`` (1 when it exceeds 0.5)."""
    assembled = VectorAssembler(inputCols=features, outputCol="_features").transform(rows)
    scored = model.transform(assembled)
    prob = vector_to_array(F.col("probability"))[1]
    return scored.select(*rows.columns, prob.alias("probability")).withColumn(
        "prediction", (F.col("probability") > 0.5).cast("int")
    )


def feature_importance(model: RandomForestClassificationModel, features: list[str] = PASS_FEATURES) -> list[tuple[str, float]]:
    """Impurity importance per feature, most important first."""
    values = model.featureImportances.toArray().tolist()
    return sorted(zip(features, [float(v) for v in values]), key=lambda p: (-p[1], p[0]))


def classification_accuracy(scored: DataFrame, label: str = "passed", prediction: str = "prediction") -> DataFrame:
    """One row: scored rows and the fraction predicted correctly."""
    return scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg((F.col(prediction) == F.col(label)).cast("double")).alias("accuracy"),
    )


def cohort_stats(rows: DataFrame) -> DataFrame:
    """One row: rows, pass rate in percent, mean grade and mean attendance."""
    return rows.agg(
        F.count(F.lit(1)).alias("rows"),
        (F.avg(F.col("passed").cast("double")) * 100).alias("pass_rate_percent"),
        mean("grade").alias("avg_grade"),
        mean("attendance_percent").alias("avg_attendance"),
    )
