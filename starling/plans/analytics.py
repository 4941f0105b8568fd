"""Machine-learning jobs: clustering, pass prediction and finance anomaly detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators import isolation_forest as IF
from starling.operators import ml
from starling.operators.rows import materialize
from starling.plans.warehouse import Warehouse

ANOMALY_FEATURES = ["amount", "transaction_type"]
WHAT_IF_STUDENTS = [(95.0, 45.0), (60.0, 75.0), (85.0, 65.0)]


def _features(wh: Warehouse) -> DataFrame:
    return materialize(ml.student_features(wh.fact_academics, wh.dim_student), "student_features")


def _standardized(rows: DataFrame) -> DataFrame:
    return ml.standardize(rows, ml.Z_COLUMNS, ["record_id", "student_id"])


def standardize_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Z-scored grade, attendance and fee of each academic fact joined to its student."""
    return _standardized(_features(Warehouse(spark, source_dir)))


def student_clustering(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three k-means clusters of academic facts on standardized grade, attendance and fee."""
    rows = _features(Warehouse(spark, source_dir))
    return ml.cluster_students(_standardized(rows)).select("record_id", "student_id", "cluster")


def cluster_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean unscaled grade, attendance and fee per cluster, with a tier by mean grade."""
    rows = _features(Warehouse(spark, source_dir))
    return ml.cluster_profile(ml.cluster_students(_standardized(rows)), rows.select("record_id", *ml.CLUSTER_FEATURES))


def _split(wh: Warehouse) -> DataFrame:
    return ml.split_train_test(ml.pass_rows(wh.fact_academics, wh.dim_student))


def split_train_test(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reproducible 70/30 train/test split of the pass-prediction rows."""
    return _split(Warehouse(spark, source_dir)).select("record_id", "passed", "is_test")


def _model_and_split(wh: Warehouse):
    rows = materialize(_split(wh), "pass_rows")
    model = ml.fit_pass_model(rows.where(~F.col("is_test")))
    return model, rows


def pass_prediction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Random-forest pass predictions for the test rows."""
    model, rows = _model_and_split(Warehouse(spark, source_dir))
    scored = ml.score_pass(model, rows.where(F.col("is_test")))
    return scored.select("record_id", "passed", "prediction", "probability")


def pass_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of test rows whose pass prediction is correct."""
    return ml.classification_accuracy(pass_prediction(spark, source_dir))


def feature_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Impurity importance of each pass-prediction feature, most important first."""
    model, _ = _model_and_split(Warehouse(spark, source_dir))
    pairs = ml.feature_importance(model)
    return spark.createDataFrame(pairs, "feature string, importance double").orderBy(F.col("importance").desc())


def cohort_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pass rate, mean grade and mean attendance over all pass-prediction rows."""
    return ml.cohort_stats(_split(Warehouse(spark, source_dir)))


def score_what_if_students(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score three stand-in students (attendance, grade) with the pass-prediction forest."""
    model, _ = _model_and_split(Warehouse(spark, source_dir))
    stand_ins = spark.createDataFrame(WHAT_IF_STUDENTS, "attendance_percent double, grade double")
    scored = ml.score_pass(model, stand_ins)
    return scored.select(
        "attendance_percent",
        "grade",
        F.when(F.col("prediction") == 1, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("prediction"),
        "probability",
    )


def finance_features(wh: Warehouse) -> DataFrame:
    """Finance facts with department names, complete rows only, type coded Revenue 1 / Expense 0."""
    names = wh.departments_by_id.select("department_id", "department_name")
    joined = wh.fact_finance.join(F.broadcast(names), "department_id")
    rows = joined.select("record_id", "department_name", "amount", "transaction_type").dropna()
    return rows.withColumn("transaction_type", F.when(F.col("transaction_type") == "Revenue", 1).otherwise(0).cast("int"))


def _scored_finance(wh: Warehouse) -> DataFrame:
    rows = materialize(finance_features(wh), "finance_features")
    return IF.detect_anomalies(rows, ANOMALY_FEATURES, "record_id", contamination=0.05, seed=wh.seed)


def finance_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five percent most isolated finance facts by amount and transaction type."""
    flagged = _scored_finance(Warehouse(spark, source_dir))
    return flagged.where("is_anomaly").select("record_id", "department_name", "amount", "transaction_type")


def anomaly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows analysed, anomalies, their share, mean and largest anomalous amount."""
    return IF.summarize_anomalies(_scored_finance(Warehouse(spark, source_dir)))
