"""How many students a department reached over spans of terms, from stored summaries.

A summary is a theta sketch: a small sample of hashed student ids that can be merged with and
intersected with others. It is exact up to 2**``LOG_ENTRIES`` students and off by about one percent
beyond. A new term only adds its own summaries; earlier results aren't read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.operators.students import with_terms

LOG_ENTRIES = 14


def summarize_terms(facts: DataFrame, courses: DataFrame, calendar_unique: DataFrame) -> DataFrame:
    """One summary for each department and term with facts: department, term, students (a sketch)."""
    named = with_terms(facts, calendar_unique).join(courses.select("course_id", "department"), "course_id")
    return named.groupBy("department", "term").agg(F.theta_sketch_agg("student_id", LOG_ENTRIES).alias("students"))


def store_terms(summaries: DataFrame, folder: str) -> None:
    """Write the summaries of their terms beside those of other terms; a term that is stored again is replaced."""
    writer = summaries.write.partitionBy("term").mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").parquet(folder)


def stored_terms(spark: SparkSession, folder: str) -> DataFrame:
    """All summaries stored in a folder."""
    return spark.read.schema("department string, students binary, term int").parquet(folder)


def student_reach(summaries: DataFrame) -> DataFrame:
    """Per department and span of terms: students reached, and those there both in its first and its last term.

    Spans begin and end with terms in which the department has results. There are at most as many rows as
    pairs of terms, whatever the number of students.
    """
    starts = summaries.select("department", F.col("term").alias("first_term"), F.col("students").alias("_first"))
    spans = starts.join(summaries, "department").where("first_term <= term")
    so_far = Window.partitionBy("department", "first_term").orderBy("term")
    union = F.theta_union_agg("students", LOG_ENTRIES).over(so_far)
    both = F.theta_sketch_estimate(F.theta_intersection("_first", "students"))
    counted = spans.select("department", "first_term", F.col("term").alias("last_term"), F.theta_sketch_estimate(union).alias("students"), both.alias("stayed"))
    same = F.col("first_term") == F.col("last_term")
    return counted.withColumn("stayed", F.when(same, F.col("students")).otherwise(F.least("stayed", "students")))
